"""Tests for sequence packing: each token is packed once, with no gaps and little padding."""

import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from palitan.llm import queries
from palitan.llm.packing import first_fit, pack_documents, sequences
from palitan.llm.settings import BYTE_TOKENIZER, WORD_TOKENIZER, get_tokenizer_path
from palitan.runtime import cached
from tests.llm.corpus import (
    FRAGMENTS,
    LONG_TEXTS,
    EDGE_CASE_TEXTS,
    documents,
    prose,
    add_conflicting_columns,
)
from tests.support.compare import dicts, collect_sorted_tuples


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(get_tokenizer_path(WORD_TOKENIZER))
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


def pack(docs_df, **options):
    return pack_documents(
        docs_df, get_tokenizer_path(WORD_TOKENIZER), end_id=2, **options
    )


def compute_packing_efficiency(pieces, capacity):
    """Return the fraction of non-padding tokens, asserting that no sequence has gaps or overflows."""
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        assert piece["offset"] == sequence_lengths[piece["sequence_id"]]
        sequence_lengths[piece["sequence_id"]] += piece["length"]
    assert max(sequence_lengths.values()) <= capacity
    return sum(sequence_lengths.values()) / (capacity * len(sequence_lengths))


def test_query_packs_each_token_once_with_little_padding(
    spark, corpus_dir, texts, ids_of
):
    pieces = dicts(queries.packed_pieces(spark, corpus_dir))
    token_ids = {i: np.array(ids_of(text), "<u4") for i, text in texts.items()}
    packed_counts = defaultdict(int)
    for doc_id, start, length, checksum, n_tokens, *_ in sorted(
        tuple(p.values()) for p in pieces
    ):
        assert (start, n_tokens) == (packed_counts[doc_id], len(token_ids[doc_id]))
        assert checksum == zlib.crc32(token_ids[doc_id][start : start + length])
        packed_counts[doc_id] += length
    assert packed_counts == {
        doc_id: len(doc_tokens) for doc_id, doc_tokens in token_ids.items()
    }
    assert compute_packing_efficiency(pieces, 4096) > 0.99


def test_edge_case_texts_round_trip_through_sequences(spark, ids_of):
    rng = random.Random(0)
    texts = (
        EDGE_CASE_TEXTS
        + LONG_TEXTS
        + ["".join(rng.choices(FRAGMENTS, k=12)) for _ in range(500)]
    )
    docs_df = add_conflicting_columns(
        documents(spark, texts), "ids", "group", "start", "offset"
    )
    with cached(pack(docs_df, capacity=512, group_bytes=200_000)) as packed_df:
        pieces = dicts(packed_df)
        sequences_by_id = {
            row["sequence_id"]: row
            for row in dicts(sequences(packed_df, 7, capacity=512))
        }
    assert compute_packing_efficiency(pieces, 512) > 0.99

    restored = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece["start"]):
        sequence = sequences_by_id[piece["sequence_id"]]
        token_ids = np.frombuffer(sequence["ids"], "<u4").tolist()
        assert token_ids[sequence["n_tokens"] :] == [7] * (512 - sequence["n_tokens"])
        assert (piece["doc_id"], piece["offset"]) in zip(
            sequence["doc_ids"], sequence["offsets"]
        )
        restored[piece["doc_id"]] += token_ids[piece["offset"] :][: piece["length"]]
    assert restored == dict(enumerate(map(ids_of, texts)))


def test_packing_with_ties_and_duplicates_is_independent_of_partitioning(spark):
    docs_df = documents(
        spark, [prose(n % 4, 10) for n in range(60)], ids=[None, *range(29)] * 2
    )
    baseline, repartitioned = (
        collect_sorted_tuples(pack(df, capacity=100))
        for df in (docs_df, docs_df.repartition(3))
    )
    assert len(baseline) == 60 and baseline == repartitioned


def test_empty_input_produces_no_pieces(spark):
    assert not collect_sorted_tuples(pack(documents(spark, [])))


def test_rejects_context_dependent_tokenizer(spark, tmp_path):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(BYTE_TOKENIZER))
    tokenizer.pre_tokenizer = ByteLevel(add_prefix_space=True)
    tokenizer.save(path := str(tmp_path / "tokenizer.json"))
    with pytest.raises(PythonException, match="depend on the text around"):
        pack_documents(documents(spark, ["text"]), path, end_id=2).count()


@settings(max_examples=200, deadline=None, derandomize=True)
@given(st.lists(st.integers(1, 20), min_size=1))
def test_first_fit_matches_linear_scan(lengths):
    bin_loads = [0] * len(lengths)
    for length, placement in zip(lengths, first_fit(lengths, 20), strict=True):
        expected_bin = next(
            n for n, load in enumerate(bin_loads) if load + length <= 20
        )
        assert placement == (expected_bin, bin_loads[expected_bin])
        bin_loads[expected_bin] += length
