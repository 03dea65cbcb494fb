"""Score text quality by comparing compressed sizes under dictionaries of good and bad text."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    octet_length,
    struct,
    when,
    xxhash64,
)

from palitan.llm import batches
from palitan.llm.calibration import Sigmoid, fit_sigmoid
from palitan.llm.frames import sample_per_class, with_fields
from palitan.runtime import cached, checkpoint_to_parquet

# Compress each block independently. In one long frame, back-references to the text itself would
# soon outperform both dictionaries and weaken the signal.
BLOCK_BYTES = 1024
DICTIONARY_BYTES = 110 * 1024

_COMPRESSION_LEVEL = 3
_N_FOLDS = 4
# Smooth each margin with a prior of this many bytes of typical text, so that a one-byte difference
# cannot dominate the score of a very short text.
_PRIOR_BYTES = 100


@dataclass(frozen=True)
class Dictionaries:
    """Zstandard dictionaries for ``good`` and ``bad`` text; empty for a class with no examples."""

    good: bytes
    bad: bytes

    def bytes_saved(self, text: Column) -> Column:
        """Return the bytes saved by compressing with the good dictionary instead of the bad one."""

        @arrow_udf("bigint")
        def compute_bytes_saved(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
            good = _build_compressor(self.good).compress
            bad = _build_compressor(self.bad).compress
            for batch in batches.iter_text_slices(texts):
                blocks, row_indices = _blocks(batch)
                saved = [
                    len(bad(block)) - len(good(block)) for block in blocks.to_pylist()
                ]
                yield pa.array(
                    np.bincount(row_indices, saved, len(batch)).astype(np.int64)
                )

        return compute_bytes_saved(text)


@dataclass(frozen=True)
class QualityModel:
    """Compression dictionaries, the median saving per byte, and the calibration sigmoid."""

    dictionaries: Dictionaries
    typical_saving: float
    sigmoid: Sigmoid

    @property
    def has_seen_both(self) -> bool:
        """Whether the training data contained both classes. Scores are meaningless otherwise."""
        return bool(self.dictionaries.good and self.dictionaries.bad)


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    docs_per_class: int = 3000,
    blocks_per_class: int = 6000,
) -> QualityModel:
    """Fit a model on the ``text`` in ``docs`` and ``quality`` in ``labels``, joined on ``doc_id``.

    Quality 1 is good and 0 is bad; other and null labels, null ids and empty texts are ignored. At
    most ``docs_per_class`` documents are sampled per class, and the dictionaries are trained on at
    most ``blocks_per_class`` of their blocks. Calibration uses out-of-fold scores of the full
    documents, with duplicate texts in the same fold. With no training examples every score is 0.5.
    """
    valid_labels = labels.filter("quality IN (0, 1)").selectExpr(
        "doc_id", "quality = 1 AS label"
    )
    sampled_labels = sample_per_class(
        valid_labels, "label", ["doc_id"], docs_per_class, 2
    )
    examples = checkpoint_to_parquet(
        docs.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .filter("text != ''")
        .selectExpr("label", f"pmod(xxhash64(text), {_N_FOLDS}) AS fold", "text")
    )
    all_blocks = examples.mapInArrow(
        _iter_labelled_blocks, "label boolean, fold bigint, block binary"
    )
    sampled_blocks = sample_per_class(
        all_blocks.distinct(), "label", ["block"], blocks_per_class, 2
    )
    blocks = sorted(
        sampled_blocks.select(xxhash64("block"), "fold", "label", "block").collect()
    )

    def score_fold(fold: int) -> DataFrame:
        dictionaries = _train_dictionaries([row for row in blocks if row.fold != fold])
        saved = dictionaries.bytes_saved(col("text"))
        size = octet_length("text")
        held_out = examples.filter(col("fold") == fold)
        return held_out.select("label", saved.alias("saved"), size.alias("size"))

    with cached(reduce(DataFrame.union, map(score_fold, range(_N_FOLDS)))) as scored:
        typical_saving = scored.selectExpr("coalesce(median(saved / size), 0)").first()[
            0
        ]
        margin = _margin(col("saved"), col("size"), typical_saving)
        sigmoid = fit_sigmoid(scored.select("label", margin.alias("margin")))
    # The majority class is downsampled more, so correct the intercept to the original class prior.
    intercept = (
        sigmoid.intercept
        + _prior_log_odds(valid_labels)
        - _prior_log_odds(sampled_labels)
    )
    return QualityModel(
        _train_dictionaries(blocks), typical_saving, Sigmoid(sigmoid.slope, intercept)
    )


def with_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``quality_score``, the probability that the full ``text`` is good.

    A null or empty text scores 0. Rows are scored independently, so identical texts get identical
    scores. An existing ``quality_score`` column is replaced; all others are preserved.
    """
    size = octet_length("text")
    margin = _margin(
        model.dictionaries.bytes_saved(col("text")), size, model.typical_saving
    )
    score = when(size > 0, model.sigmoid(margin)).otherwise(0.0)
    return with_fields(docs, struct(score.alias("quality_score")), ["quality_score"])


def _margin(saved: Column, size: Column, typical_saving: float) -> Column:
    return (saved + _PRIOR_BYTES * typical_saving) / (size + _PRIOR_BYTES)


def _prior_log_odds(labelled: DataFrame) -> float:
    return labelled.selectExpr(
        "ln((count_if(label) + 1) / (count_if(NOT label) + 1))"
    ).first()[0]


def _blocks(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    data, offsets = batches.byte_view(texts)
    block_offsets, row_indices = batches.split_segments(offsets, BLOCK_BYTES)
    return batches.from_bytes(data, block_offsets), row_indices


def _iter_labelled_blocks(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rows:
        blocks, row_indices = _blocks(batch["text"])
        yield batch.select(["label", "fold"]).take(row_indices).append_column(
            "block", blocks
        )


def _train_dictionaries(blocks: Sequence[Row]) -> Dictionaries:
    good = _train_dictionary([row.block for row in blocks if row.label])
    return Dictionaries(
        good, _train_dictionary([row.block for row in blocks if not row.label])
    )


def _train_dictionary(blocks: list[bytes]) -> bytes:
    """Train a dictionary, falling back to the concatenated blocks if there is too little data."""
    try:
        trained = zstandard.train_dictionary(
            DICTIONARY_BYTES, blocks, k=100, d=8, level=_COMPRESSION_LEVEL
        )
    except zstandard.ZstdError:
        return b"".join(blocks)
    return trained.as_bytes()


def _build_compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    dict_data = zstandard.ZstdCompressionDict(dictionary)
    return zstandard.ZstdCompressor(
        level=_COMPRESSION_LEVEL, dict_data=dict_data, write_dict_id=False
    )
