"""Seasonal-trend decomposition of monthly rates using LOESS (STL; Cleveland et al., 1990)."""

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from palitan.operators.monthly import monthly_means

PERIOD = 12
MIN_SEASON_MONTHS = 2 * PERIOD

# Smoothing window, in years, for each calendar month's seasonal effect.
SEASONAL_SPAN = 11
ROBUST_PASSES = 6
INNER_PASSES = 2

_SCHEMA = (
    "currency_pair string, month date, avg_rate double, trend double, seasonal double,"
    " remainder double, weight double, has_season boolean"
)


def decompose_monthly_rates(
    series: DataFrame, seasonal_span: int = SEASONAL_SPAN
) -> DataFrame:
    """Decompose each monthly mean into ``trend + seasonal + remainder``.

    ``weight`` is the month's robustness weight, from 1 down to 0 for an outlier. Estimating
    seasonality requires two full years. Pairs with less history get ``has_season`` false and a
    null ``seasonal``, and are decomposed into trend and remainder only.
    """

    def decompose_pair(pair: pd.DataFrame) -> pd.DataFrame:
        pair = pair.sort_values("month")
        rates = pair["avg_rate"].to_numpy()
        trend, seasonal, weights = stl(rates, seasonal_span)
        has_season = len(rates) >= MIN_SEASON_MONTHS
        return pair.assign(
            trend=trend,
            seasonal=seasonal if has_season else None,
            remainder=rates - trend - seasonal,
            weight=weights,
            has_season=has_season,
        )

    return (
        monthly_means(series)
        .groupBy("currency_pair")
        .applyInPandas(decompose_pair, _SCHEMA)
    )


def stl(
    values: np.ndarray, seasonal_span: int = SEASONAL_SPAN
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the trend, seasonal component and robustness weights of consecutive monthly values."""
    trend_span = math.ceil(1.5 * PERIOD / (1 - 1.5 / seasonal_span)) | 1
    trend = np.zeros_like(values)
    seasonal = np.zeros_like(values)
    weights = np.ones_like(values)
    for robust_pass in range(ROBUST_PASSES + 1):
        if robust_pass:
            weights = _robustness_weights(
                values - trend - seasonal, noise=1e-9 * np.abs(values).max()
            )
        for _ in range(INNER_PASSES):
            if len(values) >= MIN_SEASON_MONTHS:
                seasonal = _estimate_seasonal_component(
                    values - trend, weights, seasonal_span
                )
            trend = loess(values - seasonal, weights, trend_span)
    return trend, seasonal, weights


def loess(
    values: np.ndarray, weights: np.ndarray, span: int, beyond: int = 0
) -> np.ndarray:
    """Smooth the last axis by local linear regression, extrapolating ``beyond`` points per end."""
    n = values.shape[-1]
    width = min(span, n)
    positions = np.arange(-beyond, n + beyond)[:, None]
    neighbours = np.clip(positions - width // 2, 0, n - width) + np.arange(width)
    offsets = neighbours - positions
    radius = np.abs(offsets).max(axis=1, keepdims=True) + (span - width) / 2
    # Floor the weights so that a window containing only outliers has a non-zero total weight.
    kernel = (1 - np.abs(offsets / radius) ** 3) ** 3 * np.maximum(weights, 1e-12)[
        ..., neighbours
    ]
    kernel /= kernel.sum(axis=-1, keepdims=True)

    centre = (kernel * offsets).sum(axis=-1, keepdims=True)
    variance = (kernel * (offsets - centre) ** 2).sum(axis=-1, keepdims=True)
    slope_factor = np.divide(
        centre, variance, out=np.zeros_like(variance), where=variance > 1e-6
    )
    return (
        kernel * (1 - slope_factor * (offsets - centre)) * values[..., neighbours]
    ).sum(axis=-1)


def _estimate_seasonal_component(
    detrended: np.ndarray, weights: np.ndarray, span: int
) -> np.ndarray:
    """Smooth each calendar month's cycle-subseries, then subtract the low-pass component."""
    n = len(detrended)
    n_years, n_extra = divmod(n, PERIOD)
    cycles = np.empty(n + 2 * PERIOD)
    for months, years in (
        (np.arange(n_extra), n_years + 1),
        (np.arange(n_extra, PERIOD), n_years),
    ):
        extended_idx = months[:, None] + PERIOD * np.arange(years + 2)
        observed_idx = extended_idx[:, :years]
        cycles[extended_idx] = loess(
            detrended[observed_idx], weights[observed_idx], span, beyond=1
        )

    low_pass = cycles
    for length in (PERIOD, PERIOD, 3):
        low_pass = np.convolve(low_pass, np.full(length, 1 / length), mode="valid")
    return cycles[PERIOD:-PERIOD] - loess(low_pass, np.ones(n), PERIOD + 1)


def _robustness_weights(remainder: np.ndarray, noise: float) -> np.ndarray:
    """Return bisquare weights that reach 0 at six times the median absolute remainder.

    ``noise`` is a lower bound on that cutoff.
    """
    cutoff = max(6 * np.median(np.abs(remainder)), noise)
    return np.clip(1 - (remainder / cutoff) ** 2, 0, None) ** 2
