"""Score texts with a language model trained on the full corpus.

Texts are split on ASCII whitespace, ASCII-lowercased and terminated with an end token. Tokens are
identified by a 64-bit hash. The most frequent ones get dedicated symbols in the maximum-entropy
model. All others are hashed by suffix to shared symbols, and split each symbol's probability in
proportion to their add-one smoothed counts, so the vocabulary size is unbounded.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    expr,
    length,
    lit,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)

from palitan.llm import batches
from palitan.llm.maxent import MaxEnt
from palitan.runtime import get_parallelism, checkpoint_to_parquet

# A space can never be a word, so it is safe to use as the end-of-text token.
_END_TOKEN = " "
# Each training task emits a full weight delta, so it needs enough tokens to amortize that cost.
_TOKENS_PER_TRAINER = 2_000_000
_ROWS_PER_SHARD = 256


class _Tokens(NamedTuple):
    """Tokens in the :class:`batches.Words` layout, stored as hashes and two-byte suffixes."""

    hashes: np.ndarray
    endings: np.ndarray
    index: np.ndarray
    offsets: np.ndarray


@dataclass(frozen=True)
class SymbolTable:
    """Mapping from tokens to symbol ids.

    ``own`` holds the sorted hashes of words with dedicated symbols. The remaining symbols are
    shared by suffix.
    """

    own: np.ndarray
    n_symbols: int

    def of_endings(self, suffixes: np.ndarray) -> np.ndarray:
        """Return the shared symbol id for each suffix."""
        n_shared = np.uint64(self.n_symbols - len(self.own))
        return len(self.own) + (
            batches.mix64(suffixes.astype(np.uint64)) % n_shared
        ).view(np.int64)

    def of_tokens(self, tokens: _Tokens) -> np.ndarray:
        """Return the symbol id for each token, in text order."""
        own_ids = _lookup_sorted(self.own, tokens.hashes)
        return np.where(own_ids >= 0, own_ids, self.of_endings(tokens.endings))[
            tokens.index
        ]


@dataclass(frozen=True)
class CorpusModel:
    """A fitted model with exact token ``counts`` and maximum-entropy weights over symbols.

    ``symbol_mass`` holds each symbol's add-one smoothed count, including one out-of-vocabulary
    word per shared symbol.
    """

    counts: DataFrame
    n_tokens: int
    n_types: int
    symbols: SymbolTable
    symbol_mass: np.ndarray
    shape: MaxEnt
    weights: np.ndarray


def fit_corpus_model(
    docs: DataFrame, maxent: MaxEnt = MaxEnt(), n_rounds: int = 3
) -> CorpusModel:
    """Count the tokens in ``text`` and train the model for one epoch.

    Texts are hashed into ``n_rounds`` splits. For each split, tasks run gradient descent from the
    current weights on their own partition, and their deltas are averaged (McDonald et al., 2010).
    A null text contributes only an end token, and duplicate rows are counted each time. Empty
    input produces an empty vocabulary.
    """
    texts = docs.select("text")
    partial_counts = texts.mapInArrow(
        _count_tokens, "word bigint, ending int, n bigint"
    )
    counts = checkpoint_to_parquet(
        partial_counts.groupBy("word", "ending").agg(F.sum("n").alias("n"))
    )
    suffixes, n_tokens, n_types = _collect_as_numpy(
        counts.groupBy("ending").agg(F.sum("n"), F.count("*"))
    )
    most_frequent = counts.orderBy(desc("n"), "word").limit(maxent.n_symbols * 3 // 4)
    top_words, top_suffixes, top_counts = _collect_as_numpy(
        most_frequent.orderBy("word")
    )

    symbols = SymbolTable(top_words, maxent.n_symbols)
    mass = np.ones(maxent.n_symbols, np.int64)
    mass[: len(top_words)] += top_counts
    np.add.at(mass, symbols.of_endings(suffixes), n_tokens + n_types)
    np.subtract.at(mass, symbols.of_endings(top_suffixes), top_counts + 1)

    weights = maxent.initial_weights(mass)
    n_trainers = math.ceil(n_tokens.sum() / n_rounds / _TOKENS_PER_TRAINER)
    n_trainers = min(n_trainers, 2 * get_parallelism(docs.sparkSession))
    n_uses = np.zeros(len(weights), np.int64)
    for round_idx in range(n_rounds if n_trainers else 0):
        split = texts.filter(pmod(xxhash64("text"), lit(n_rounds)) == round_idx)
        weights, n_uses = _train_and_average(
            split.coalesce(n_trainers), maxent, symbols, weights, n_uses
        )
    totals = int(n_tokens.sum()), int(n_types.sum())
    return CorpusModel(counts, *totals, symbols, mass, maxent, weights)


def score_texts(
    docs: DataFrame, model: CorpusModel, max_common_words: int = 2**20
) -> DataFrame:
    """Return each row's ``doc_id`` and the language model scores of its full ``text``.

    ``score`` is the model's log10 probability and ``perplexity`` is the per-token perplexity.
    ``base_score`` is the log10 probability under an add-one smoothed unigram model. ``n_known``
    counts how many of the ``n_tokens`` were seen in training. Counts for up to
    ``max_common_words`` words are broadcast and the rest are joined, so this limit does not affect
    the result. Null text is treated as empty, rows with a duplicate or null ``doc_id`` are scored
    independently, and extra columns are ignored.
    """
    is_common = col("n") >= _common_word_threshold(model.counts, max_common_words)
    partial_scores = checkpoint_to_parquet(
        _compute_partial_scores(docs, model, model.counts.filter(is_common)).withColumn(
            "row", monotonically_increasing_id()
        )
    )
    rare_word_stats = (
        partial_scores.select("row", explode("rare_words").alias("word"))
        .join(model.counts.filter(~is_common), "word")
        .groupBy("row")
        .agg(F.count("*").alias("n_rare"), expr("sum(log10(n + 1)) AS rare_log_counts"))
    )
    log_counts = expr("common_log_counts + coalesce(rare_log_counts, 0)")
    log_total = math.log10(model.n_tokens + model.n_types + 1)
    scores = partial_scores.join(rare_word_stats, "row", "left").select(
        "doc_id",
        "n_tokens",
        expr("n_common + coalesce(n_rare, 0) AS n_known"),
        (log_counts - col("n_tokens") * log_total).alias("base_score"),
        (log_counts + col("log_symbols")).alias("score"),
    )
    return scores.withColumn("perplexity", expr("pow(10, -score / n_tokens)"))


def _tokenize(texts: pa.Array) -> _Tokens:
    words = batches.split_words(pc.ascii_lower(texts))
    vocab = pa.concat_arrays(
        [words.distinct, pa.array([_END_TOKEN], words.distinct.type)]
    )
    data, starts = batches.byte_view(vocab)
    second_last = np.where(np.diff(starts) > 1, data[starts[1:] - 2], 0).astype(
        np.int32
    )
    return _Tokens(
        batches.hash_words(vocab).view(np.int64),
        256 * second_last + data[starts[1:] - 1],
        np.insert(words.index, words.offsets[1:], len(vocab) - 1),
        words.offsets + np.arange(len(words.offsets)),
    )


def _tokenize_batches(rows: Iterator[pa.RecordBatch]) -> Iterator[_Tokens]:
    return map(_tokenize, batches.iter_text_slices(batch["text"] for batch in rows))


def _count_tokens(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for tokens in _tokenize_batches(rows):
        counts = np.bincount(tokens.index)
        yield pa.record_batch(
            {"word": tokens.hashes, "ending": tokens.endings, "n": counts}
        )


def _collect_as_numpy(small_df: DataFrame) -> list[np.ndarray]:
    return [column.to_numpy() for column in small_df.toArrow().columns]


def _lookup_sorted(sorted_keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of each value in ``sorted_keys``, or -1 if it is missing."""
    if not len(sorted_keys):
        return np.full(len(values), -1)
    indices = np.searchsorted(sorted_keys, values)
    return np.where(sorted_keys.take(indices, mode="clip") == values, indices, -1)


def _common_word_threshold(counts: DataFrame, max_words: int) -> int:
    """Return a count threshold met by at most ``max_words`` words, using a log2 histogram."""
    histogram = counts.groupBy(length(F.bin("n"))).count().collect()
    n_words = 0
    for n_bits, bin_count in sorted(histogram, reverse=True):
        n_words += bin_count
        if n_words > max_words:
            return 2**n_bits
    return 1


def _train_and_average(
    texts: DataFrame,
    maxent: MaxEnt,
    symbols: SymbolTable,
    weights: np.ndarray,
    n_uses: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Train a replica per partition and average each vector's deltas, weighted by example count."""
    broadcast_state = texts.sparkSession.sparkContext.broadcast((weights, n_uses))
    schema = "first int, n_uses binary, change binary"

    def train_partition(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        base_weights, base_uses = broadcast_state.value
        local_weights = base_weights.copy()
        uses = base_uses.copy()
        for tokens in _tokenize_batches(rows):
            maxent.train(local_weights, uses, symbols.of_tokens(tokens), tokens.offsets)
        for start in range(0, len(local_weights), _ROWS_PER_SHARD):
            shard = slice(start, start + _ROWS_PER_SHARD)
            yield _encode_shard(
                start,
                uses[shard] - base_uses[shard],
                local_weights[shard] - base_weights[shard],
            )

    def average_deltas(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = {}
        for start, uses, delta in _decode_shards(rows):
            total_uses, weighted_sum = totals.get(start, (0, 0.0))
            totals[start] = total_uses + uses, weighted_sum + uses[:, None] * delta
        for start, (uses, weighted_sum) in totals.items():
            yield _encode_shard(
                start, uses, weighted_sum / np.maximum(uses, 1)[:, None]
            )

    averaged = (
        texts.mapInArrow(train_partition, schema)
        .repartition("first")
        .mapInArrow(average_deltas, schema)
    )
    weights, n_uses = weights.copy(), n_uses.copy()
    for start, uses, delta in _decode_shards(averaged.toArrow().to_batches()):
        weights[start : start + len(uses)] += delta
        n_uses[start : start + len(uses)] += uses
    broadcast_state.destroy()
    return weights, n_uses


def _encode_shard(start: int, n_uses: np.ndarray, delta: np.ndarray) -> pa.RecordBatch:
    """Serialize the example counts and float16 deltas of a contiguous range of weight vectors."""
    packed = {
        "n_uses": [n_uses.tobytes()],
        "change": [delta.astype(np.float16).tobytes()],
    }
    return pa.record_batch({"first": pa.array([start], pa.int32()), **packed})


def _decode_shards(
    rows: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    for batch in rows:
        for start, n_uses, delta in zip(*batch.columns):
            uses = np.frombuffer(n_uses.as_buffer(), np.int64)
            vectors = np.frombuffer(delta.as_buffer(), np.float16).reshape(
                len(uses), -1
            )
            yield start.as_py(), uses, vectors


def _compute_partial_scores(
    docs: DataFrame, model: CorpusModel, common_vocab: DataFrame
) -> DataFrame:
    """Sum each text's symbol and common-word score terms, and list its remaining words."""
    words, counts = _collect_as_numpy(common_vocab.select("word", "n"))
    order = np.argsort(words)
    # Append a sentinel so that lookup misses (index -1) get a count of zero.
    tables = model.weights, words[order], np.append(counts[order], 0)
    broadcast_tables = docs.sparkSession.sparkContext.broadcast(tables)
    maxent = model.shape
    symbols = model.symbols
    log_mass = np.log(model.symbol_mass)

    def score_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        weights, common_words, common_counts = broadcast_tables.value
        tokens = _tokenize(batch["text"])
        sequence = symbols.of_tokens(tokens)
        offsets = tokens.offsets
        log_ratios = maxent.log_probs(weights, sequence, offsets) - log_mass[sequence]
        count = common_counts[_lookup_sorted(common_words, tokens.hashes)]
        is_rare = (count == 0)[tokens.index]
        rare_offsets = batches.lengths_to_offsets(is_rare)[offsets]
        rare_words = tokens.hashes[tokens.index[is_rare]]
        columns = {
            "doc_id": batch["doc_id"],
            "n_tokens": np.diff(offsets),
            "n_common": np.diff(offsets - rare_offsets),
            "common_log_counts": batches.segment_sums(
                np.log10(count + 1)[tokens.index], offsets
            ),
            "log_symbols": batches.segment_sums(log_ratios, offsets) / math.log(10),
            "rare_words": pa.ListArray.from_arrays(
                pa.array(rare_offsets, pa.int32()), rare_words
            ),
        }
        return pa.record_batch(columns)

    return docs.select(col("doc_id").cast("bigint"), "text").mapInArrow(
        lambda rows: (
            score_batch(b[part])
            for b in rows
            for part in batches.iter_slices(b["text"])
        ),
        "doc_id bigint, n_tokens bigint, n_common bigint, common_log_counts double,"
        " log_symbols double, rare_words array<bigint>",
    )
