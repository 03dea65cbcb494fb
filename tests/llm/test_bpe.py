"""Test byte-level BPE against the ``tokenizers`` library and naive pairwise merging."""

import hashlib
import json
import random
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from palitan.llm import bpe, chunks, queries
from palitan.llm.backtracking import BacktrackingEncoder
from palitan.llm.settings import BYTE_TOKENIZER, WORD_TOKENIZER, get_tokenizer_path
from tests.llm.corpus import (
    FRAGMENTS,
    LONG_TEXTS,
    EDGE_CASE_TEXTS,
    documents,
    are_conflicting_columns_unchanged,
    add_conflicting_columns,
)
from tests.support.compare import collect_sorted_tuples

EDGE_CASE_TEXT_STRATEGY = st.lists(
    st.sampled_from(FRAGMENTS) | st.text(max_size=2)
).map("".join)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(get_tokenizer_path(BYTE_TOKENIZER))


@pytest.fixture(scope="module")
def ours():
    return bpe.ByteBpe(get_tokenizer_path(BYTE_TOKENIZER))


@pytest.fixture(scope="module")
def encoder():
    return bpe.build_text_encoder(
        json.loads(Path(get_tokenizer_path(BYTE_TOKENIZER)).read_bytes())
    )


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_query_digests_match_reference_tokenizer(spark, corpus_dir, texts, library):
    encoded = library.encode_batch(list(texts.values()), add_special_tokens=False)
    expected = [
        (
            doc_id,
            len(ids),
            sha256(",".join(map(str, ids))),
            sha256(library.decode(ids, False)),
        )
        for doc_id, ids in zip(texts, (encoding.ids for encoding in encoded))
    ]
    assert (
        collect_sorted_tuples(queries.token_round_trips(spark, corpus_dir)) == expected
    )


@settings(max_examples=1_500, deadline=None, derandomize=True)
@given(st.lists(EDGE_CASE_TEXT_STRATEGY, min_size=1))
def test_encode_matches_reference_tokenizer(encoder, library, sample_texts):
    ids, offsets = encoder(pa.array(sample_texts))
    actual = [ids[start:end].tolist() for start, end in pairwise(offsets)]
    assert actual == [
        library.encode(text, add_special_tokens=False).ids for text in sample_texts
    ]


def test_chunk_cache_eviction_preserves_token_ids(encoder, monkeypatch):
    texts = pa.array(EDGE_CASE_TEXTS)
    expected_ids, _ = encoder(texts)
    monkeypatch.setattr(chunks, "_MAX_REMEMBERED_BYTES", 0)
    assert encoder(texts)[0].tolist() == expected_ids.tolist()


@pytest.mark.parametrize("seed", range(20))
def test_backtracking_matches_naive_bpe_for_random_merges(seed):
    rng = random.Random(seed)
    tokens = ["a", "b", "c"]
    merges = []
    while len(merges) < 25:
        pair = rng.choice(tokens), rng.choice(tokens)
        if "".join(pair) not in tokens and len("".join(pair)) < 7:
            merges.append(pair)
            tokens.append("".join(pair))
    encode = BacktrackingEncoder(
        {text: n for n, text in enumerate(tokens)}, merges
    ).encode
    for _ in range(200):
        parts = rng.choices("aaabc", k=rng.randint(1, 30))
        actual = [tokens[token_id] for token_id in encode("".join(parts))]
        while candidates := [
            (merges.index(p), i) for i, p in enumerate(pairwise(parts)) if p in merges
        ]:
            position = min(candidates)[1]
            parts[position : position + 2] = [parts[position] + parts[position + 1]]
        assert actual == parts


def test_round_trips_edge_case_and_duplicate_rows(spark, ours, library):
    texts = EDGE_CASE_TEXTS * 2 + LONG_TEXTS
    docs_df = add_conflicting_columns(
        documents(spark, texts, [None] * len(texts)), "ids", "decoded", "col"
    )
    result_df = ours.with_round_trip(docs_df)
    rows = collect_sorted_tuples(result_df, "text", "ids", "decoded")
    assert len(rows) == len(texts) and are_conflicting_columns_unchanged(
        result_df, "col"
    )
    for text, ids, decoded in rows:
        assert ids == library.encode(text or "", add_special_tokens=False).ids
        assert decoded == (text or "")


def test_decode_matches_reference_tokenizer(spark, ours, library):
    rng = random.Random(0)
    id_lists = [
        [],
        [50_256, 60_000],
        *(rng.choices(range(400), k=8) for _ in range(200)),
    ]
    ids_df = spark.createDataFrame(
        enumerate([*id_lists, None, [None, -1, 64]]), "n int, ids array<int>"
    )
    decoded = [
        text
        for _, text in collect_sorted_tuples(
            ids_df.select("n", ours.decode(col("ids")))
        )
    ]
    assert decoded == [
        *(library.decode(ids, skip_special_tokens=False) for ids in id_lists),
        "",
        "a",
    ]


def test_empty_input_returns_no_rows(spark, ours):
    assert not collect_sorted_tuples(
        documents(spark, []).select(ours.encode(col("text")))
    )


def test_rejects_unsupported_tokenizer():
    with pytest.raises(ValueError, match="not plain byte-level"):
        bpe.ByteBpe(get_tokenizer_path(WORD_TOKENIZER))
