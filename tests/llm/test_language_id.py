"""Test language identification: segmentation likelihoods, accuracy and edge cases."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from palitan.llm import queries
from palitan.llm.batches import byte_view
from palitan.llm.language_id import fit_languages, read_pieces, with_language
from palitan.llm.segmentations import Lattice, PieceTrie
from palitan.llm.settings import PIECE_TOKENIZER, get_tokenizer_path
from tests.llm import naive
from tests.llm.corpus import (
    LONG_TEXTS,
    EDGE_CASE_TEXTS,
    SYLLABLES,
    documents,
    prose,
    are_conflicting_columns_unchanged,
    add_conflicting_columns,
)
from tests.support.compare import collect_sorted_tuples

TRIE = PieceTrie([b"ab", b"ba", b"aab", b"abab", b"bbb"])


@pytest.fixture(scope="module")
def pieces():
    return read_pieces(get_tokenizer_path(PIECE_TOKENIZER))


@pytest.fixture(scope="module")
def models(spark, pieces):
    langs = [*SYLLABLES] * 12
    texts = [prose(seed, language=lang) for seed, lang in enumerate(langs)]
    docs_df = documents(
        spark, [*texts, None, "?", "no label"], langs=[*langs, "north", "mute", None]
    )
    return fit_languages(docs_df, pieces, docs_per_language=10)


def enumerate_segmentations(word):
    if not word:
        yield []
    for end in range(1, len(word) + 1):
        if word[:end] in TRIE.pieces:
            first = TRIE.pieces.index(word[:end])
            yield from ([first, *rest] for rest in enumerate_segmentations(word[end:]))


@settings(max_examples=100, deadline=None, derandomize=True)
@given(st.lists(st.text("ab", min_size=1, max_size=8), min_size=1, max_size=5))
def test_lattice_sums_over_all_segmentations(words):
    probs = np.random.default_rng(0).dirichlet(np.ones(len(TRIE.pieces)))
    likelihoods, piece_counts = [], Counter()
    for word in words:
        segmentations = [
            (piece_ids, probs[piece_ids].prod())
            for piece_ids in enumerate_segmentations(word.encode())
        ]
        likelihoods.append(sum(prob for _, prob in segmentations))
        for piece_ids, prob in segmentations:
            for piece_id in piece_ids:
                piece_counts[piece_id] += 2 * prob / likelihoods[-1]

    lattice = Lattice(TRIE, *byte_view(pa.array(words)))
    np.testing.assert_allclose(
        lattice.log_likelihoods(np.log(probs)), np.log(likelihoods)
    )
    expected = [piece_counts[piece_id] for piece_id in range(len(probs))]
    np.testing.assert_allclose(
        lattice.expected_counts(np.log(probs), [2] * len(words)), expected
    )


def test_query_predicts_language_of_held_out_documents(spark, corpus_dir, corpus):
    labels = dict(corpus.sql("SELECT doc_id, lang FROM documents").fetchall())
    rows = collect_sorted_tuples(queries.languages(spark, corpus_dir))
    assert [row[:2] for row in rows] == [
        (i, naive.fold(i, 4) == 2) for i in sorted(labels)
    ]
    assert (
        np.mean([lang == labels[i] for i, held_out, lang, _ in rows if held_out])
        >= 0.98
    )


def test_uses_full_text_ignores_case_and_scores_unknown_script_low(spark, models):
    mostly_east = f"{prose(1, 5_000, 'north')} {prose(2, 20_000, 'east')}"
    texts = [
        mostly_east,
        prose(3, language="north").upper(),
        "Αυτό είναι ένα άλλο αλφάβητο",
    ]
    predictions_df = with_language(documents(spark, texts), models)
    actual = collect_sorted_tuples(predictions_df, "doc_id", "lang_pred", "lang_score")
    assert models.languages == ["east", "north", "south"]
    assert actual[:2] == [(0, "east", 1), (1, "north", 1)]
    assert actual[2][2] < 0.01


def test_handles_edge_case_and_duplicate_rows(spark, models):
    texts = EDGE_CASE_TEXTS + LONG_TEXTS
    docs_df = add_conflicting_columns(
        documents(spark, texts * 2, ids=[None] * 2 * len(texts)), "lang_pred", "n"
    )
    predictions_df = with_language(docs_df, models)
    rows = collect_sorted_tuples(predictions_df, "text", "lang_pred", "lang_score")
    assert len(rows) == 2 * len(texts) and rows[::2] == rows[1::2]
    for text, language, score in rows:
        assert (language == "und") == (not any(map(str.isalpha, text or "")))
        assert 0 <= score <= (language != "und")
    assert are_conflicting_columns_unchanged(predictions_df, "n")


def test_breaks_ties_alphabetically(spark, pieces):
    docs_df = documents(spark, [prose(1)] * 2, langs=["b", "a"])
    predictions_df = with_language(docs_df, fit_languages(docs_df, pieces, passes=0))
    assert collect_sorted_tuples(predictions_df, "lang_pred") == [("a",), ("a",)]


def test_empty_training_set_predicts_undetermined_language(spark, pieces):
    empty_df = documents(spark, [])
    models = fit_languages(empty_df, pieces)
    assert not collect_sorted_tuples(with_language(empty_df, models))
    predictions_df = with_language(documents(spark, ["words"]), models)
    assert collect_sorted_tuples(predictions_df, "lang_pred", "lang_score") == [
        ("und", 0)
    ]
