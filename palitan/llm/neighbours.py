"""Approximate nearest neighbour search using cross-polytope LSH with exact reranking.

Corpus rows and query probes are shuffled by bucket, so neither side is broadcast, and candidate
pairs are materialized only within a task's matrix product.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, groupby, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    ceil,
    col,
    count,
    exists,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    xxhash64,
)

from palitan.llm.cross_polytope import CrossPolytopeLSH
from palitan.runtime import checkpoint_to_parquet

# Larger buckets are split into tiles of about this many corpus rows and this many queries.
TILE_ROWS = 2048

_ROWS_PER_BATCH = 256
_MAX_BUFFERED_MATCHES = 500_000
_MATCH_SCHEMA = "query_id bigint, vec_id bigint, distance double"
_MATCH_DTYPE = np.dtype(
    [("query_id", np.int64), ("vec_id", np.int64), ("distance", np.float64)]
)


@dataclass(frozen=True)
class SearchConfig:
    """Neighbour count, target recall and LSH index settings.

    Hash tables are sized for about ``bucket_rows`` rows per bucket. The probe count is tuned by
    running an exact search for up to ``tuning_rows`` corpus rows and choosing the fewest probes
    that reach the target ``recall`` on that sample.
    """

    k: int = 10
    recall: float = 0.97
    n_tables: int = 8
    bucket_rows: int = 256
    tuning_rows: int = 200
    seed: int = 0


def nearest_neighbours(
    corpus: DataFrame, queries: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Find each query's approximate ``k`` nearest neighbours, excluding its own ``vec_id``.

    Both inputs need ``vec_id`` and ``embedding``. The result has ``query_id``, a 1-based ``rank``,
    ``vec_id`` and the exact Euclidean ``distance`` in double precision; ties go to the smaller id.
    Rows are skipped if the id is null or the vector is null, empty, all zeros or contains a null or
    non-finite value. Short vectors are zero-padded, duplicate ids count once at their minimum
    distance, and extra columns are ignored.
    """
    corpus = _filter_valid_vectors(corpus)
    queries = _filter_valid_vectors(queries)
    n_rows, n_dims = _get_size_and_dims(corpus, queries)
    n_bits = max(math.ceil(math.log2(max(n_rows, 1) / config.bucket_rows)), 6)
    index = CrossPolytopeLSH(n_dims, n_bits, config.n_tables, config.seed)
    n_probes = _fit_probes(corpus, n_rows, index, config)

    # Checkpoint before exploding the cells so that each vector is written only once.
    corpus_cells = checkpoint_to_parquet(
        corpus.withColumn("cell", _probe_cells(index, 1))
    )
    query_cells = checkpoint_to_parquet(
        queries.withColumn("cell", _probe_cells(index, n_probes))
    )
    corpus_cells, query_cells = (
        df.withColumn("cell", explode("cell")) for df in (corpus_cells, query_cells)
    )
    splits = checkpoint_to_parquet(
        _count_splits_per_cell(corpus_cells, "n_row_parts").join(
            _count_splits_per_cell(query_cells, "n_query_parts"), "cell"
        )
    )
    corpus_cells, query_cells = corpus_cells.join(splits, "cell"), query_cells.join(
        splits, "cell"
    )
    matches = checkpoint_to_parquet(
        _search_cells(corpus_cells, query_cells, n_dims, config.k)
    )

    # Queries with fewer than k matches fall back to a full corpus scan, treated as a single cell.
    complete_ids = matches.where(col("rank") == config.k).select("query_id")
    incomplete = checkpoint_to_parquet(
        queries.join(complete_ids.toDF("vec_id"), "vec_id", "left_anti")
    )
    if not (n_incomplete := incomplete.count()) or not n_rows:
        return matches
    single_cell = {
        "cell": lit(0),
        "n_row_parts": _n_parts(lit(n_rows)),
        "n_query_parts": _n_parts(lit(n_incomplete)),
    }
    fallback = _search_cells(
        corpus.withColumns(single_cell),
        incomplete.withColumns(single_cell),
        n_dims,
        config.k,
    )
    return matches.join(complete_ids, "query_id", "left_semi").union(fallback)


def exact_neighbours(
    corpus: DataFrame, queries: DataFrame, k: int = 10, max_queries: int = 10_000
) -> DataFrame:
    """Find exact neighbours for at most ``max_queries`` queries, as ground truth for recall.

    The output schema matches :func:`nearest_neighbours`.
    """
    corpus = _filter_valid_vectors(corpus)
    queries = _filter_valid_vectors(queries)
    query_table = queries.limit(max_queries + 1).toArrow()
    if len(query_table) > max_queries:
        raise ValueError(f"an exact search takes at most {max_queries} queries")
    return _brute_force_search(
        corpus, query_table, _get_size_and_dims(corpus, queries)[1], k
    )


def _filter_valid_vectors(rows: DataFrame) -> DataFrame:
    is_finite = forall("embedding", lambda value: F.abs(value) < math.inf)
    is_nonzero = exists("embedding", lambda value: value != 0)
    valid_rows = rows.where(col("vec_id").isNotNull() & is_finite & is_nonzero)
    return valid_rows.select(col("vec_id").cast("bigint").alias("vec_id"), "embedding")


def _get_size_and_dims(corpus: DataFrame, queries: DataFrame) -> tuple[int, int]:
    """Return the corpus row count and the maximum vector dimension across both inputs."""
    sizes = corpus.selectExpr("1 AS n", "size(embedding) AS size")
    sizes = sizes.union(queries.selectExpr("0", "size(embedding)"))
    return tuple(
        sizes.selectExpr("coalesce(sum(n), 0)", "coalesce(max(size), 1)").first()
    )


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, n_dims: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), n_dims))
    has_value = np.arange(n_dims) < pc.list_value_length(vectors).to_numpy()[:, None]
    matrix[has_value] = pc.list_flatten(vectors).to_numpy()
    return matrix


def _brute_force_search(
    corpus: DataFrame, queries: pa.Table, n_dims: int, k: int
) -> DataFrame:
    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tiles = (
            b.slice(i, TILE_ROWS) for b in batches for i in range(0, len(b), TILE_ROWS)
        )
        return _merge_matches(
            chain.from_iterable(
                _search_tile(queries, rows, n_dims, k) for rows in tiles
            ),
            k,
        )

    return _rank_matches(corpus.mapInArrow(scan_partition, _MATCH_SCHEMA), k)


def _fit_probes(
    corpus: DataFrame, n_rows: int, index: CrossPolytopeLSH, config: SearchConfig
) -> int:
    """Return the fewest probes per table that reach the target recall on a corpus sample."""
    sample_key = pmod(xxhash64(lit(config.seed), "vec_id"), lit(max(n_rows, 1)))
    prefiltered = corpus.where(sample_key < 2 * config.tuning_rows)
    sample = (
        prefiltered.orderBy(sample_key, "vec_id")
        .limit(config.tuning_rows)
        .toArrow()
        .sort_by("vec_id")
    )
    ground_truth = _brute_force_search(corpus, sample, index.n_dims, config.k)
    ground_truth = corpus.join(broadcast(ground_truth), "vec_id").dropDuplicates(
        ["query_id", "vec_id"]
    )
    ground_truth = ground_truth.toArrow()
    if not len(ground_truth):
        return 1

    query_vectors, neighbour_vectors = (
        _to_matrix(rows["embedding"], index.n_dims) for rows in (sample, ground_truth)
    )
    query_idx = np.searchsorted(
        sample["vec_id"].to_numpy(), ground_truth["query_id"].to_numpy()
    )
    max_probes = 16
    while True:
        min_probes = np.full(len(ground_truth), np.inf)
        for table in range(index.n_tables):
            probed = index.probes(query_vectors, table, max_probes)[query_idx]
            hits = probed == index.buckets(neighbour_vectors, table)[:, None]
            min_probes = np.minimum(
                min_probes, np.where(hits.any(axis=1), hits.argmax(axis=1) + 1, np.inf)
            )
        n_probes = np.sort(min_probes)[math.ceil(config.recall * len(min_probes)) - 1]
        if n_probes <= max_probes:
            return int(n_probes)
        max_probes *= 2


def _probe_cells(index: CrossPolytopeLSH, n_probes: int) -> Column:
    """Return each vector's first ``n_probes`` buckets per table, as globally unique cell ids."""

    @arrow_udf("array<bigint>")
    def compute_cells(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for start in range(0, len(batch), _ROWS_PER_BATCH):
                vectors = _to_matrix(batch.slice(start, _ROWS_PER_BATCH), index.n_dims)
                tables = range(index.n_tables)
                cells = [
                    index.probes(vectors, t, n_probes) + (t << index.n_bits)
                    for t in tables
                ]
                yield pa.array(list(np.hstack(cells)), pa.list_(pa.int64()))

    return compute_cells("embedding")


def _n_parts(n_rows: Column) -> Column:
    return ceil(n_rows / TILE_ROWS)


def _count_splits_per_cell(rows: DataFrame, output_col: str) -> DataFrame:
    return rows.groupBy("cell").agg(_n_parts(count("*")).alias(output_col))


def _search_cells(
    corpus: DataFrame, queries: DataFrame, n_dims: int, k: int
) -> DataFrame:
    """Rank the corpus rows that share a ``cell`` with each query, one tile at a time."""

    def rerank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matches = (_search_tile(*tile, n_dims, k) for tile in _iter_tiles(batches))
        return _merge_matches(chain.from_iterable(matches), k)

    rows = _assign_tiles(corpus, "row_part", "query_part").union(
        _assign_tiles(queries, "query_part", "row_part")
    )
    tiles = rows.repartition("tile").sortWithinPartitions("tile")
    return _rank_matches(tiles.mapInArrow(rerank, _MATCH_SCHEMA), k)


def _assign_tiles(rows: DataFrame, salt_col: str, replica_col: str) -> DataFrame:
    """Salt rows by id into ``salt_col`` and replicate them for each value of ``replica_col``."""
    replicated = rows.selectExpr(
        "*",
        f"pmod(xxhash64(vec_id), n_{salt_col}s) AS {salt_col}",
        f"explode(sequence(0L, n_{replica_col}s - 1)) AS {replica_col}",
    )
    tile = xxhash64("cell", "row_part", "query_part").alias("tile")
    return replicated.select(
        tile, lit(salt_col == "query_part").alias("is_query"), "vec_id", "embedding"
    )


def _iter_tiles(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.Table, pa.Table]]:
    """Yield the queries and corpus rows of each tile. Batches must be sorted by tile."""

    def split_runs(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        ends = pc.run_end_encode(batch["tile"]).run_ends.to_pylist()
        return (batch[start:end] for start, end in pairwise([0, *ends]))

    for _, parts in groupby(
        chain.from_iterable(map(split_runs, batches)), lambda run: run["tile"][0]
    ):
        tile = pa.Table.from_batches(parts)
        yield tile.filter(tile["is_query"]), tile.filter(pc.invert(tile["is_query"]))


def _search_tile(
    queries: pa.Table, rows: pa.Table | pa.RecordBatch, n_dims: int, k: int
) -> Iterator[np.ndarray]:
    """Yield a superset of each query's ``k`` nearest ids in a tile, with exact distances."""
    if not len(rows):
        return
    row_ids = rows["vec_id"].to_numpy()
    vectors = _to_matrix(rows["embedding"], n_dims)
    # Keep one extra candidate per duplicate so that duplicate ids cannot displace distinct ones.
    n_candidates = min(k + len(row_ids) - len(np.unique(row_ids)), len(row_ids))
    for batch in queries.to_batches(_ROWS_PER_BATCH):
        query_ids = batch["vec_id"].to_numpy()
        query_vectors = _to_matrix(batch["embedding"], n_dims)
        query_idx, row_idx = _select_candidate_pairs(
            query_vectors, vectors, query_ids[:, None] != row_ids, n_candidates
        )
        matches = np.empty(len(query_idx), _MATCH_DTYPE)
        matches["query_id"], matches["vec_id"] = query_ids[query_idx], row_ids[row_idx]
        for start in range(0, len(query_idx), TILE_ROWS):
            pairs = slice(start, start + TILE_ROWS)
            differences = query_vectors[query_idx[pairs]] - vectors[row_idx[pairs]]
            matches["distance"][pairs] = np.sqrt(np.square(differences).sum(axis=1))
        yield matches


def _merge_matches(
    match_batches: Iterator[np.ndarray], k: int
) -> Iterator[pa.RecordBatch]:
    """Collect a task's matches in a bounded buffer, emitting the top ``k`` per query on flush."""
    buffer = [np.empty(0, _MATCH_DTYPE)]
    n_buffered = 0
    for matches in match_batches:
        buffer.append(matches)
        n_buffered += len(matches)
        if n_buffered > _MAX_BUFFERED_MATCHES:
            yield _select_top_k(np.concatenate(buffer), k)
            buffer, n_buffered = buffer[:1], 0
    yield _select_top_k(np.concatenate(buffer), k)


def _select_top_k(matches: np.ndarray, k: int) -> pa.RecordBatch:
    ordered = pd.DataFrame(matches).sort_values(["distance", "vec_id"])
    top_k = ordered.drop_duplicates(["query_id", "vec_id"]).groupby("query_id").head(k)
    return pa.RecordBatch.from_pandas(top_k, preserve_index=False)


def _select_candidate_pairs(
    query_vectors: np.ndarray, vectors: np.ndarray, is_allowed: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return index pairs that may be in a query's top ``k``, allowing for matmul rounding error."""
    sq_norms = np.square(query_vectors).sum(axis=1)[:, None] + np.square(vectors).sum(
        axis=1
    )
    sq_distances = np.where(
        is_allowed, sq_norms - 2 * query_vectors @ vectors.T, np.inf
    )
    tolerance = 1e-12 * sq_norms
    cutoff = np.partition(sq_distances + tolerance, k - 1, axis=1)[:, k - 1 : k]
    return np.nonzero(is_allowed & (sq_distances - tolerance <= cutoff))


def _rank_matches(matches: DataFrame, k: int) -> DataFrame:
    """Rank the top ``k`` ids per query, deduplicating matches found by multiple hash tables."""
    nearest_first = Window.partitionBy("query_id").orderBy("distance", "vec_id")
    deduped = matches.groupBy("query_id", "vec_id").agg(
        F.min("distance").alias("distance")
    )
    ranked = deduped.withColumn("rank", row_number().over(nearest_first)).where(
        col("rank") <= k
    )
    return ranked.select("query_id", "rank", "vec_id", "distance")
