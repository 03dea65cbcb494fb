"""Test near-duplicate detection against exact pairwise comparison."""

import random

import pytest

from palitan.llm import linking, queries
from palitan.llm.components import connected_components
from palitan.llm.minhash import MinHash
from palitan.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from palitan.llm.queries_sql import NEAR_DUPLICATE_GROUPS
from tests.llm import naive
from tests.llm.corpus import (
    LONG_TEXTS,
    EDGE_CASE_TEXTS,
    documents,
    prose,
    are_conflicting_columns_unchanged,
    add_conflicting_columns,
)
from tests.support.compare import collect_sorted_tuples


def make_numbered_words(prefix, start, end):
    return " ".join(f"{prefix}{n}" for n in range(start, end))


def apply_random_edits(text, seed, n_edits):
    words = text.split()
    for position in random.Random(seed).sample(range(0, len(words), 5), n_edits):
        words[position] = f"edit{seed}"
    return " ".join(words)


def assert_exact_groups(spark, texts):
    ids = random.Random(0).sample(range(-10_000, 10_000), len(texts))
    groups_df = near_duplicate_groups(documents(spark, texts, ids), MinHash(3, 0.85))
    assert collect_sorted_tuples(groups_df) == naive.find_near_duplicate_groups(
        dict(zip(ids, texts)), 3, 0.85
    )


def test_query_matches_reference_sql(spark, corpus_dir, corpus):
    expected = sorted(corpus.sql(NEAR_DUPLICATE_GROUPS).fetchall())
    assert collect_sorted_tuples(queries.near_duplicates(spark, corpus_dir)) == expected


def test_handles_edge_cases_transitive_matches_and_pairs_near_threshold(spark):
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *LONG_TEXTS,
        f"{LONG_TEXTS[1]} more",
        "a A",
        "a a a",
        "É",
        "é",
    ]
    for pair_id in range(40):
        texts += [
            make_numbered_words(f"p{pair_id}-", 0, 102),
            make_numbered_words(f"p{pair_id}-", 0, 86 + pair_id % 2),
        ]
    texts += [
        make_numbered_words("chain", 6 * step, 6 * step + 100) for step in range(25)
    ]
    assert_exact_groups(spark, texts)


def test_finds_all_matches_in_groups_exceeding_block_size(spark, monkeypatch):
    monkeypatch.setattr(linking, "BLOCK_MEMBERS", 16)
    cluster_text, hub_text, passage = (
        make_numbered_words(prefix, 0, 200) for prefix in ("tight", "hub", "passage")
    )
    texts = [
        apply_random_edits(cluster_text, seed, 1 if seed < 60 else 6)
        for seed in range(66)
    ]
    texts += [
        hub_text,
        *(apply_random_edits(hub_text, seed, 5) for seed in range(80)),
        *[cluster_text] * 40,
    ]
    overlapping_texts = [
        f"{passage} {make_numbered_words(f'own{page}-', 0, 30)}" for page in range(80)
    ]
    assert_exact_groups(
        spark,
        [
            *texts,
            *overlapping_texts,
            *(f"{text} again" for text in overlapping_texts[:10]),
        ],
    )


def test_shared_passage_does_not_trigger_all_pairs_comparison(spark, monkeypatch):
    monkeypatch.setattr(linking, "BLOCK_MEMBERS", 16)
    original_tile_roots = linking._tile_roots
    row_counts = []

    def spy_tile_roots(tiles, payloads, similarity):
        if similarity.threshold > 0.8:
            row_counts.append(tiles.count())
        return original_tile_roots(tiles, payloads, similarity)

    monkeypatch.setattr(linking, "_tile_roots", spy_tile_roots)
    texts = [
        f"{make_numbered_words('passage', 0, 100)} {make_numbered_words(f'own{i}-', 0, 15)}"
        for i in range(600)
    ]
    groups_df = near_duplicate_groups(documents(spark, texts), MinHash(3, 0.85))
    assert collect_sorted_tuples(groups_df, "kept") == [(True,)] * len(texts)
    assert sum(row_counts) < 2 * len(texts)


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    text = prose(1, 300)
    texts = [text, text, f"{text} more", prose(2), None, None, text]
    docs_df = documents(spark, texts, ids=[5, 5, 7, 1, 2, 3, None])
    deduplicated_df = drop_near_duplicates(
        add_conflicting_columns(docs_df, "kept", "node", "n_rows")
    )
    assert collect_sorted_tuples(deduplicated_df, "doc_id") == [
        (None,),
        (1,),
        (2,),
        (3,),
        (5,),
    ]
    assert deduplicated_df.columns[
        :5
    ] == docs_df.columns and are_conflicting_columns_unchanged(
        deduplicated_df, "kept", "node", "n_rows"
    )


def test_empty_input_returns_no_groups(spark):
    assert not collect_sorted_tuples(near_duplicate_groups(documents(spark, [])))


def test_connected_components_of_chain_star_and_random_graphs(spark):
    rng = random.Random(1)
    chain, star, random_nodes = (
        rng.sample(range(start, start + 100), 60) for start in (0, 100, 200)
    )
    edges = [*zip(chain, chain[1:]), *((max(star), node) for node in star)]
    edges += [(rng.choice(random_nodes), rng.choice(random_nodes)) for _ in range(40)]
    expected = naive.find_connected_components(chain + star + random_nodes, edges)
    components_df = connected_components(
        spark.createDataFrame([*edges, (1, None)], "a long, b long")
    )
    assert collect_sorted_tuples(components_df) == sorted(
        pair for pair in expected.items() if pair[0] != pair[1]
    )


def test_lsh_band_size_depends_on_threshold():
    assert [MinHash(threshold=t).band_rows for t in (0.5, 0.8, 0.85, 1)] == [
        2,
        6,
        7,
        256,
    ]
    with pytest.raises(ValueError, match="cannot find"):
        MinHash(threshold=0.01)
