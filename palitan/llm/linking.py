"""Link similar sets within groups of any size without materialising all pairs.

A task processes one bounded-size tile at a time and emits one link per member. Large groups are
split into blocks, with a few anchors replicated to every block, so a large cluster of
near-duplicates is linked in linear time. Outliers (members left outside their group's largest
connected component) are then compared with every block, so no connection is missed.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import chain, groupby, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    desc,
    expr,
    greatest,
    lit,
    pmod,
    xxhash64,
)

from palitan.llm.batches import iter_slices
from palitan.llm.frames import write_ids
from palitan.runtime import checkpoint_to_parquet

BLOCK_BYTES = 4 * 2**20
BLOCK_MEMBERS = 512
MAX_OUTLIER_BLOCKS = 2

_MAX_ANCHORS = 16
_COLUMNS_PER_BATCH = 2048
_ROWS_PER_BATCH = 10_000


@dataclass(frozen=True)
class Similarity:
    """Two payloads match if the Jaccard similarity of their ``items`` is at least ``threshold``."""

    items: Callable[[bytes], np.ndarray]
    threshold: Fraction

    def matches(self, payloads: list[bytes]) -> np.ndarray:
        """Return the exact pairwise boolean match matrix for a tile's payloads."""
        sets = [self.items(payload) for payload in payloads]
        sizes = np.array([len(items) for items in sets])
        intersections = _intersection_sizes(sets, sizes)
        unions = np.maximum(sizes[:, None] + sizes - intersections, 1)
        return (
            intersections * self.threshold.denominator
            >= unions * self.threshold.numerator
        )


class LinkResult(NamedTuple):
    """``links`` holds ``(node, root)`` edges; ``unsettled`` holds members of unresolved groups."""

    links: DataFrame
    unsettled: DataFrame | None = None


def link_groups(
    groups: DataFrame,
    payloads: DataFrame,
    similarity: Similarity,
    settle_all: bool = False,
) -> LinkResult:
    """Return a sparse set of links with the same connected components as all within-group matches.

    ``groups`` has distinct rows of ``group``, ``node``, ``n_bytes`` (the payload size) and
    ``degree`` (the node's degree as known so far). ``payloads`` has ``node`` and ``payload``.

    Comparing many outliers with all members takes quadratic time. Unless ``settle_all`` is set,
    such groups are returned in ``unsettled`` with the input schema and updated degrees.
    """
    n_blocks = ceil(_total_weight() / BLOCK_BYTES)
    sizes = groups.groupBy("group").agg(
        count("*").alias("n"), n_blocks.alias("n_blocks")
    )
    members = write_ids(
        groups.join(write_ids(sizes), "group").withColumn(
            "block", _hash_bucket("block", "n_blocks")
        )
    )
    tiles = members.selectExpr("group", "node", "false AS is_anchor", "block AS tile")
    large_groups = members.filter("n_blocks > 1")
    if large_groups.isEmpty():
        return LinkResult(
            _tile_roots(tiles, payloads, similarity).select("node", "root")
        )

    roots = checkpoint_to_parquet(
        _tile_roots(tiles.union(_replicate_anchors(large_groups)), payloads, similarity)
    )
    node_stats = roots.groupBy("group", "node").agg(F.min("root"), F.max("degree"))
    node_stats = node_stats.toDF("group", "node", "root", "degree")
    large_groups = write_ids(
        large_groups.drop("degree").join(node_stats, ["group", "node"])
    )
    large_groups = write_ids(_flag_outliers(large_groups))

    should_resolve = lit(settle_all) | (col("n_stray_blocks") <= MAX_OUTLIER_BLOCKS)
    roots = roots.union(
        _tile_roots(
            _build_outlier_tiles(large_groups.filter(should_resolve)),
            payloads,
            similarity,
        )
    )
    unresolved = large_groups.filter(~should_resolve).select(groups.columns)
    return LinkResult(
        roots.select("node", "root"), None if unresolved.isEmpty() else unresolved
    )


def _total_weight() -> Column:
    """Sum payload sizes with a per-member minimum, to bound blocks by member count and bytes."""
    return F.sum(greatest("n_bytes", lit(BLOCK_BYTES // BLOCK_MEMBERS)))


def _hash_bucket(salt: str, n_buckets_col: str) -> Column:
    return pmod(xxhash64(lit(salt), "node"), n_buckets_col)


def _explode_range(stop_col: str) -> Column:
    return expr(f"explode(sequence(0L, {stop_col} - 1))")


def _replicate_anchors(large_groups: DataFrame) -> DataFrame:
    """Replicate each group's highest-degree members (at most half a block) to all its blocks."""
    rank_expr = (
        "row_number() OVER (PARTITION BY group ORDER BY degree DESC, xxhash64(node))"
    )
    anchors = large_groups.selectExpr("*", f"{rank_expr} AS place").filter(
        f"place <= {_MAX_ANCHORS}"
    )
    return anchors.filter("place <= ceil(n / n_blocks / 2)").select(
        "group", "node", lit(True), _explode_range("n_blocks")
    )


def _flag_outliers(large_groups: DataFrame) -> DataFrame:
    """Set ``is_stray`` on members outside their group's largest component by weight.

    Groups without outliers are dropped.
    """
    components = large_groups.groupBy("group", "root").agg(
        _total_weight().alias("weight")
    )
    group_stats = components.groupBy("group").agg(
        expr("max(struct(weight, root)).root AS main"),
        expr(f"ceil((sum(weight) - max(weight)) / {BLOCK_BYTES}) AS n_stray_blocks"),
    )
    with_outliers = large_groups.join(
        write_ids(group_stats.filter("n_stray_blocks > 0")), "group"
    )
    return with_outliers.withColumn("is_stray", expr("root != main"))


def _build_outlier_tiles(large_groups: DataFrame) -> DataFrame:
    """Build a tile for every pair of outlier block and member block within a group."""
    outliers = (
        large_groups.filter("is_stray")
        .withColumn("stray_block", _hash_bucket("stray", "n_stray_blocks"))
        .withColumn("block", _explode_range("n_blocks"))
    )
    members = large_groups.withColumn("stray_block", _explode_range("n_stray_blocks"))
    columns = [
        "group",
        "node",
        "false AS is_anchor",
        "stray_block * n_blocks + block AS tile",
    ]
    return outliers.selectExpr(*columns).union(members.selectExpr(*columns))


def _tile_roots(
    tiles: DataFrame, payloads: DataFrame, similarity: Similarity
) -> DataFrame:
    """Compute each member's ``degree`` and connected-component ``root`` within each tile.

    The root is the component's smallest anchor ID, or its smallest node ID if it has no anchor.
    """

    def iter_roots(rows: Iterator[tuple]) -> Iterator[dict]:
        for (group, _), tile in groupby(rows, key=lambda row: row[:2]):
            _, _, nodes, tile_payloads = zip(*tile)
            adjacency = similarity.matches(tile_payloads)
            for node, root_idx, degree in zip(
                nodes, _find_component_roots(adjacency), adjacency.sum(axis=1)
            ):
                yield {
                    "group": group,
                    "node": node,
                    "root": nodes[root_idx],
                    "degree": degree,
                }

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[row_slice]
            for batch in batches
            for row_slice in iter_slices(batch["payload"])
        )
        root_rows = iter_roots(
            chain.from_iterable(zip(*chunk.to_pydict().values()) for chunk in chunks)
        )
        while batch_rows := list(islice(root_rows, _ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(batch_rows)

    return (
        tiles.join(payloads, "node")
        .repartition("group", "tile")
        .sortWithinPartitions("group", "tile", desc("is_anchor"), "node")
        .select("group", "tile", "node", "payload")
        .mapInArrow(
            process_partition, "group bigint, node bigint, root bigint, degree bigint"
        )
    )


def _intersection_sizes(sets: list[np.ndarray], sizes: np.ndarray) -> np.ndarray:
    """Compute pairwise intersection sizes as ``A @ A.T`` for the shared-item incidence matrix A."""
    items = np.concatenate(sets)
    order = np.argsort(items, kind="stable")
    items = items[order]
    set_idx = np.repeat(np.arange(len(sets)), sizes)[order]
    equals_prev = np.concatenate([[False], items[1:] == items[:-1], [False]])
    is_shared = equals_prev[:-1] | equals_prev[1:]
    set_idx = set_idx[is_shared]
    col_idx = np.cumsum(~equals_prev[:-1][is_shared]) - 1

    intersections = np.zeros((len(sets), len(sets)), np.int64)
    for first_col in range(
        0, col_idx[-1] + 1 if len(col_idx) else 0, _COLUMNS_PER_BATCH
    ):
        start, end = np.searchsorted(
            col_idx, [first_col, first_col + _COLUMNS_PER_BATCH]
        )
        incidence = np.zeros((len(sets), col_idx[end - 1] - first_col + 1), np.float32)
        incidence[set_idx[start:end], col_idx[start:end] - first_col] = 1
        intersections += (incidence @ incidence.T).astype(np.int64)
    np.fill_diagonal(intersections, sizes)
    return intersections


def _find_component_roots(adjacency: np.ndarray) -> list[int]:
    """Return the smallest index in each node's connected component, using breadth-first search."""
    roots = np.full(len(adjacency), -1)
    for start in range(len(adjacency)):
        frontier = [start] if roots[start] < 0 else []
        while len(frontier):
            roots[frontier] = start
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (roots < 0))
    return roots.tolist()
