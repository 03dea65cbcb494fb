"""Change point detection on each pair's monthly rates, using optimal partitioning."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from palitan.operators.monthly import monthly_means

SEGMENT_PENALTY = 0.02

_SCHEMA = "currency_pair string, start_month date, end_month date, n_months bigint, level_rate double"


def detect_level_shifts(
    series: DataFrame, penalty: float = SEGMENT_PENALTY
) -> DataFrame:
    """Segment each pair's log monthly means, minimising squared error + ``penalty`` per segment."""

    def segment_pair(pair: pd.DataFrame) -> pd.DataFrame:
        pair = pair.sort_values("month")
        months = pair["month"].to_numpy()
        log_rates = np.log(pair["avg_rate"].to_numpy())
        bounds = find_segment_boundaries(log_rates, penalty)
        return pd.DataFrame(
            {
                "currency_pair": pair["currency_pair"].iloc[0],
                "start_month": months[bounds[:-1]],
                "end_month": months[bounds[1:] - 1],
                "n_months": np.diff(bounds),
                "level_rate": np.exp(
                    np.add.reduceat(log_rates, bounds[:-1]) / np.diff(bounds)
                ),
            }
        )

    return (
        monthly_means(series)
        .groupBy("currency_pair")
        .applyInPandas(segment_pair, _SCHEMA)
    )


def find_segment_boundaries(values: np.ndarray, penalty: float) -> np.ndarray:
    """Return the start indices of the minimum-cost segmentation, followed by ``len(values)``."""
    n = len(values)
    prefix_sums = np.concatenate([[0], np.cumsum(values - values.mean())])
    # The total sum of squares is constant across segmentations, so it is omitted from the cost.
    cost = np.zeros(n + 1)
    last_start = np.zeros(n + 1, dtype=int)
    for end in range(1, n + 1):
        candidates = cost[:end] - (
            prefix_sums[end] - prefix_sums[:end]
        ) ** 2 / np.arange(end, 0, -1)
        last_start[end] = candidates.argmin()
        cost[end] = candidates[last_start[end]] + penalty

    bounds = [n]
    while bounds[-1]:
        bounds.append(last_start[bounds[-1]])
    return np.array(bounds[::-1])
