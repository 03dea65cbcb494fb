"""Pack tokenized documents into fixed-length training sequences with little padding."""

import math
from collections.abc import Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    rpad,
    struct,
    xxhash64,
)

from palitan.llm import batches
from palitan.llm.chunks import ID_BYTES, ChunkedEncoder, build_hf_encoder

_PIECE_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary"
)
# Estimated per-row overhead, so that groups of empty documents are also bounded in size.
_ROW_BYTES = 64


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = 4096,
    group_bytes: int = 4 * 2**20,
    seed: int = 0,
) -> DataFrame:
    """Tokenize each full ``text``, append ``end_id`` and pack the token ids into sequences.

    Only documents longer than ``capacity`` are split, into full-length pieces and a remainder.
    Pieces are hash-partitioned into groups of about ``group_bytes`` of text, and each group is
    packed independently by first-fit decreasing. Ties are broken by ``doc_id`` and ``start``.

    Returns one row per piece: ``doc_id``, its ``start`` in the document, its ``length``, the
    document's ``doc_tokens``, its ``ids`` as little-endian 32-bit integers, its ``sequence_id`` and
    its ``offset`` in that sequence. Sequence ids are unique but not consecutive. Null or empty text
    yields only the end id, rows with a duplicate or null ``doc_id`` are packed normally, and extra
    columns are ignored. The tokenizer must encode words independently, or the job fails.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")

    def tokenize_and_split(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in rows:
            encoder = encoder or build_hf_encoder(tokenizer_json)
            for part in batches.iter_slices(batch["text"]):
                yield _split_into_pieces(batch[part], encoder, end_id, capacity)

    def pack(group: pa.Table) -> pa.Table:
        return _pack_group(group, capacity)

    texts = docs.select(col("doc_id").cast("bigint"), "text")
    n_bytes = texts.selectExpr(
        f"sum(coalesce(octet_length(text), 0) + {_ROW_BYTES})"
    ).first()[0]
    n_groups = math.ceil((n_bytes or 1) / group_bytes)
    group_id = pmod(xxhash64(lit(seed), "doc_id", "start", "ids"), lit(n_groups))
    grouped = (
        texts.mapInArrow(tokenize_and_split, _PIECE_SCHEMA)
        .withColumn("group", group_id)
        .groupBy("group")
    )
    return grouped.applyInArrow(
        pack, f"{_PIECE_SCHEMA}, sequence_id bigint, offset bigint"
    )


def sequences(pieces: DataFrame, pad_id: int, capacity: int = 4096) -> DataFrame:
    """Concatenate pieces into one row per ``sequence_id``, with ``ids`` padded to ``capacity``.

    ``doc_ids`` and ``offsets`` mark where each document starts; ``n_tokens`` excludes padding.
    """
    sorted_pieces = array_sort(collect_list(struct("offset", "doc_id", "ids")))
    aggregated = pieces.groupBy("sequence_id").agg(
        sorted_pieces.alias("pieces"), F.sum("length").alias("n_tokens")
    )
    token_ids = aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    padding = lit(pad_id.to_bytes(ID_BYTES, "little"))
    return aggregated.select(
        "sequence_id",
        "n_tokens",
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
        rpad(token_ids, capacity * ID_BYTES, padding).alias("ids"),
    )


def first_fit(lengths: Sequence[int], capacity: int) -> Iterator[tuple[int, int]]:
    """Yield each item's bin index and offset using first-fit bin packing.

    Bins are the leaves of a tournament tree whose nodes store the maximum remaining capacity in
    their subtree, so each item is placed in logarithmic time.
    """
    n_bins = 1 << (len(lengths) - 1).bit_length()
    remaining = [capacity] * (2 * n_bins)
    for length in lengths:
        node = 1
        while node < n_bins:
            node = 2 * node + (remaining[2 * node] < length)
        yield node - n_bins, capacity - remaining[node]
        remaining[node] -= length
        while node := node // 2:
            remaining[node] = max(remaining[2 * node], remaining[2 * node + 1])


def _split_into_pieces(
    docs: pa.RecordBatch, encoder: ChunkedEncoder, end_id: int, capacity: int
) -> pa.RecordBatch:
    ids, offsets = encoder(docs["text"])
    ids = np.insert(ids, offsets[1:], end_id)
    offsets = offsets + np.arange(len(offsets))
    piece_offsets, doc_idx = batches.split_segments(offsets, capacity)
    return pa.record_batch(
        {
            "doc_id": docs["doc_id"].take(doc_idx),
            "start": piece_offsets[:-1] - offsets[doc_idx],
            "length": np.diff(piece_offsets),
            "doc_tokens": np.diff(offsets)[doc_idx],
            "ids": batches.from_bytes(ids, ID_BYTES * piece_offsets),
        }
    )


def _pack_group(group: pa.Table, capacity: int) -> pa.Table:
    tie_breakers = [
        (name, "ascending") for name in ("doc_id", "start", "ids", "doc_tokens")
    ]
    pieces = group.sort_by([("length", "descending"), *tie_breakers])
    bins, offsets = np.array(list(first_fit(pieces["length"].to_pylist(), capacity))).T
    sequence_ids = (pieces["group"][0].as_py() << 32) + bins
    packed = pieces.drop_columns("group").append_column(
        "sequence_id", pa.array(sequence_ids)
    )
    return packed.append_column("offset", pa.array(offsets))
