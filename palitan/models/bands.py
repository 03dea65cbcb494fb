"""Per-pair low, moderate and high volatility regimes, fitted with exact 1-D k-means."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from palitan.defaults import REGIMES

_SCHEMA = (
    "currency_pair string, vol_regime string, n_days bigint, vol_min double, vol_max double,"
    " vol_mean double"
)


def fit_volatility_regimes(volatility: DataFrame) -> DataFrame:
    """Split each pair's ``vol_30d`` into the three regimes that minimise squared deviation.

    Pairs with fewer than three distinct values are omitted.
    """
    daily_vol = volatility.select("currency_pair", "vol_30d")
    return daily_vol.groupBy("currency_pair").applyInPandas(_fit_pair_regimes, _SCHEMA)


def find_optimal_breaks(values: np.ndarray, counts: np.ndarray) -> tuple[int, int]:
    """Return the start indices of the second and third clusters in the optimal three-way split.

    ``values`` must be distinct and sorted. The optimal first break is non-decreasing in the second
    break, so second breaks are evaluated at halving strides, with each search bounded by the
    solutions for its two neighbours.
    """
    n = len(values)
    cum_counts = np.concatenate([[0], np.cumsum(counts)])
    sums = np.concatenate(
        [[0], np.cumsum(counts * (values - np.average(values, weights=counts)))]
    )

    def explained_ss(start: np.ndarray | int, end: np.ndarray | int) -> np.ndarray:
        return (sums[end] - sums[start]) ** 2 / (cum_counts[end] - cum_counts[start])

    first_break = np.ones(n + 1, dtype=int)
    first_break[n] = n
    for power in reversed(range(n.bit_length())):
        stride = 2**power
        right = np.arange(stride if power else 3, n, 2 * stride)
        lower_bounds = first_break[right - stride]
        upper_bounds = np.minimum(first_break[np.minimum(right + stride, n)], right - 1)
        lengths = upper_bounds - lower_bounds + 1
        offsets = np.cumsum(lengths) - lengths
        group_ids = np.repeat(np.arange(len(right)), lengths)
        left = np.arange(lengths.sum()) - offsets[group_ids] + lower_bounds[group_ids]
        gains = explained_ss(0, left) + explained_ss(left, right[group_ids])
        first_break[right] = left[np.lexsort((-gains, group_ids))[offsets]]

    right = np.arange(2, n)
    left = first_break[right]
    best_idx = np.argmax(
        explained_ss(0, left) + explained_ss(left, right) + explained_ss(right, n)
    )
    return left[best_idx], right[best_idx]


def _fit_pair_regimes(pair: pd.DataFrame) -> pd.DataFrame:
    values, counts = np.unique(pair["vol_30d"], return_counts=True)
    if len(values) < len(REGIMES):
        return pd.DataFrame()
    starts = [0, *find_optimal_breaks(values, counts)]
    n_days = np.add.reduceat(counts, starts)
    minima = values[starts]
    maxima = np.maximum.reduceat(values, starts)
    return pd.DataFrame(
        {
            "currency_pair": pair["currency_pair"].iloc[0],
            "vol_regime": REGIMES,
            "n_days": n_days,
            "vol_min": minima,
            "vol_max": maxima,
            "vol_mean": np.clip(
                np.add.reduceat(values * counts, starts) / n_days, minima, maxima
            ),
        }
    )
