"""Return correlations between currency pairs.

Correlations are computed with a blocked matrix product. Pairs are hashed into blocks of a fixed
target size, and each combination of two blocks forms a tile that is processed in bounded memory.
The search is exhaustive without materialising a cross join: a tile emits only a few rows per pair.
"""

import math
from datetime import date, timedelta

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import expr, greatest, least

from palitan.functions.arrays import collect_in_order
from palitan.operators.components import find_connected_components
from palitan.operators.lookup import Lookup
from palitan.operators.series import build_daily_series, compute_log_returns
from palitan.runtime import checkpoint

# At this size, the correlation matrix of a two-block tile takes 32 MiB.
BLOCK_SIZE = 1024


def build_return_vectors(loads: DataFrame, as_of: date, n_days: int = 365) -> DataFrame:
    """Collect each pair's last ``n_days`` daily log returns into a ``returns`` array.

    Pairs with incomplete history or constant returns are omitted.
    """
    series = build_daily_series(loads, as_of, since=as_of - timedelta(days=n_days))
    vectors = (
        compute_log_returns(series)
        .groupBy("currency_pair")
        .agg(collect_in_order("log_return", "rate_date").alias("returns"))
    )
    return vectors.where(
        f"size(returns) = {n_days} AND array_min(returns) < array_max(returns)"
    )


def find_closest_peers(
    vectors: DataFrame, n_peers: int = 3, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return each pair's top ``n_peers`` peers by return correlation, breaking ties by name."""

    def find_tile_peers(tile: pd.DataFrame) -> pd.DataFrame:
        names, correlations = _correlate(tile)
        scores = correlations.round(9)
        pair_idx, peer_idx = _top_n_per_row(scores, n_peers)
        return pd.DataFrame(
            {
                "currency_pair": names[pair_idx],
                "peer_pair": names[peer_idx],
                "correlation": correlations[pair_idx, peer_idx],
                "score": scores[pair_idx, peer_idx],
            }
        )

    candidates = _group_into_tiles(vectors, block_size).applyInPandas(
        find_tile_peers,
        "currency_pair string, peer_pair string, correlation double, score double",
    )
    rank = (
        "row_number() OVER (PARTITION BY currency_pair ORDER BY score DESC, peer_pair)"
    )
    ranked = candidates.selectExpr(
        "currency_pair", f"{rank} AS peer_rank", "peer_pair", "correlation"
    )
    return ranked.where(f"peer_rank <= {n_peers}")


def find_currency_blocs(
    vectors: DataFrame, min_correlation: float = 0.8, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Group pairs into blocs, the connected components of the thresholded correlation graph.

    Each bloc is named after its alphabetically first pair. However dense the graph is, a tile emits
    only one edge per pair, to the root of its component within that tile.
    """

    def build_tile_edges(tile: pd.DataFrame) -> pd.DataFrame:
        names, correlations = _correlate(tile)
        adjacency = correlations >= min_correlation
        local_roots = names[_label_components(adjacency)]
        n_links = adjacency.sum(axis=1)
        return pd.DataFrame(
            {"currency_pair": names, "reaches": local_roots, "n_links": n_links}
        )

    edges = checkpoint(
        _group_into_tiles(vectors, block_size).applyInPandas(
            build_tile_edges, "currency_pair string, reaches string, n_links bigint"
        )
    )
    roots = find_connected_components(edges.select("currency_pair", "reaches"))
    members = (
        edges.unionByName(
            roots.toDF("currency_pair", "reaches"), allowMissingColumns=True
        )
        .groupBy("currency_pair")
        .agg(expr("min(reaches) AS bloc"), expr("sum(n_links) AS n_links"))
    )
    sizes = Lookup(members.groupBy("bloc").agg(expr("count(*) AS bloc_size")), ["bloc"])
    return sizes.join(members, "inner").select(
        "currency_pair", "bloc", "bloc_size", "n_links"
    )


def _group_into_tiles(vectors: DataFrame, block_size: int) -> GroupedData:
    checkpointed = checkpoint(vectors)
    n_blocks = max(math.ceil(checkpointed.count() / block_size), 1)
    replicated = checkpointed.selectExpr(
        "*",
        f"pmod(hash(currency_pair), {n_blocks}) AS block",
        f"explode(sequence(0, {n_blocks - 1})) AS meets",
    )
    return replicated.groupBy(least("block", "meets"), greatest("block", "meets"))


def _correlate(tile: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return a tile's sorted pair names and correlation matrix.

    The diagonal and entries that belong to another tile are masked with ``-inf``.
    """
    tile = tile.sort_values("currency_pair")
    returns = np.stack(tile["returns"].to_list())
    returns -= returns.mean(axis=1, keepdims=True)
    returns /= np.linalg.norm(returns, axis=1, keepdims=True)
    correlations = np.clip(returns @ returns.T, -1, 1)
    correlations[tile["meets"].to_numpy()[:, None] != tile["block"].to_numpy()] = (
        -np.inf
    )
    np.fill_diagonal(correlations, -np.inf)
    return tile["currency_pair"].to_numpy(), correlations


def _top_n_per_row(scores: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of each row's top ``n`` finite scores, breaking ties by lowest column."""
    remaining = scores.copy()
    for _ in range(n):
        remaining[np.arange(len(scores)), remaining.argmax(axis=1)] = -np.inf
    return np.nonzero(remaining != scores)


def _label_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each node with the lowest node index in its connected component."""
    labels = np.full(len(adjacency), -1)
    for start in range(len(adjacency)):
        frontier = [start] if labels[start] < 0 else []
        while len(frontier):
            labels[frontier] = start
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (labels < 0))
    return labels
