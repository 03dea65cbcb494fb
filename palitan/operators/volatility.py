"""Rolling standard deviations of rates, volatility regimes, and volatility of returns."""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from palitan.defaults import REGIME_THRESHOLDS, REGIMES, TRADING_DAYS_PER_YEAR
from palitan.functions.fixed_point import (
    from_ticks,
    divide_rounded,
    from_millionths,
    scalar_to_ticks,
)
from palitan.functions.windows import (
    PAIR_DATE_WINDOW,
    CUMULATIVE_WINDOW,
    FRAME_TO_CURRENT_ROW,
)
from palitan.operators.monthly import monthly_totals
from palitan.operators.series import compute_log_returns, with_previous
from palitan.operators.trend import with_trend

# Squared ticks overflow 64 bits, so ticks are split into high and low digits in this base. This
# keeps the cumulative sums exact and avoids catastrophic cancellation, however high the rate is.
_BASE = 2**20
_HIGH = f"(ticks div {_BASE})"
_LOW = f"(ticks % {_BASE})"
_MOMENTS = {
    "h": _HIGH,
    "l": _LOW,
    "hh": f"{_HIGH} * {_HIGH}",
    "hl": f"{_HIGH} * {_LOW}",
    "ll": f"{_LOW} * {_LOW}",
}

_MILLIONTHS_PER_TICK = 100


def with_rolling_stddev(
    series: DataFrame, window_sizes: Mapping[str, int]
) -> DataFrame:
    """Add a rolling population standard deviation for each column name and window size.

    Values are in millionths and unrounded. They come from the square root of an exact integer, so
    a value on a regime threshold or halfway between two millionths has no floating-point error.
    """
    cumulative_sums = series.selectExpr(
        "*",
        f"row_number() OVER {PAIR_DATE_WINDOW} AS n_so_far",
        *(
            f"sum({term}) OVER {CUMULATIVE_WINDOW} AS sum_{moment}"
            for moment, term in _MOMENTS.items()
        ),
    )
    rolling_sums = cumulative_sums.selectExpr(
        "*",
        *(
            f"sum_{moment} - lag(sum_{moment}, {size}, 0) OVER {PAIR_DATE_WINDOW} AS {moment}_{size}"
            for size in window_sizes.values()
            for moment in _MOMENTS
        ),
    )
    return rolling_sums.selectExpr(
        *series.columns,
        *(
            f"{_rolling_stddev_sql(size)} AS {name}"
            for name, size in window_sizes.items()
        ),
    )


def with_volatility(
    series: DataFrame, cuts: tuple[float, float] = REGIME_THRESHOLDS
) -> DataFrame:
    """Add ``vol_30d``, ``vol_7d``, ``annualized_vol``, ``vol_regime`` and ``log_return``."""
    with_stddev = with_previous(
        with_rolling_stddev(series, {"long_term": 30, "short_term": 7})
    )
    metric_cols = {
        "vol_30d": from_millionths("long_term"),
        "vol_7d": from_millionths("short_term"),
        "annualized_vol": from_millionths(f"long_term * sqrt({TRADING_DAYS_PER_YEAR})"),
        "vol_regime": _classify_regime("long_term", cuts),
        "log_return": from_millionths("ln(ticks / previous_ticks) * 1e6"),
    }
    return with_stddev.withColumns(metric_cols).selectExpr(
        *series.columns, *metric_cols
    )


def volatility_mart(
    series: DataFrame, cuts: tuple[float, float] = REGIME_THRESHOLDS
) -> DataFrame:
    """Return rolling standard deviations in pesos, the regime and log return per pair and day."""
    return with_volatility(series, cuts).selectExpr(
        "currency_pair",
        "rate_date",
        "rate",
        "vol_30d",
        "vol_7d",
        "annualized_vol",
        "vol_regime",
        "log_return",
    )


def compute_trading_day_metrics(quotes: DataFrame) -> DataFrame:
    """Compute trend and volatility over quoted days, so non-trading days do not dampen them."""
    metrics = with_trend(with_volatility(quotes), lags=(1, 30))
    return metrics.selectExpr(
        "currency_pair",
        "rate_date",
        "rate",
        "avg_7d",
        "avg_30d",
        "avg_90d",
        "daily_change_pct",
        "change_30d_pct",
        "vol_30d",
        "annualized_vol",
        "log_return",
    )


def compute_six_month_volatility(
    series: DataFrame, cuts: tuple[float, float] = REGIME_THRESHOLDS
) -> DataFrame:
    """Compute monthly mean rates with their six-month rolling standard deviation and regime."""
    monthly_means = monthly_totals(series).select(
        "currency_pair",
        col("month").alias("rate_date"),
        divide_rounded("total", "n_days").alias("ticks"),
    )
    return with_rolling_stddev(monthly_means, {"deviation": 6}).select(
        "currency_pair",
        col("rate_date").alias("month"),
        from_ticks("ticks").alias("avg_rate"),
        from_millionths("deviation").alias("vol_6m"),
        _classify_regime("deviation", cuts).alias("vol_regime"),
    )


def find_regime_periods(volatility: DataFrame) -> DataFrame:
    """Group the volatility mart into periods of consecutive days with the same regime."""
    with_change_dates = volatility.selectExpr(
        "*",
        f"IF(vol_regime = lag(vol_regime) OVER {PAIR_DATE_WINDOW}, NULL, rate_date) AS changed_on",
    )
    periods = (
        with_change_dates.selectExpr(
            "*", f"max(changed_on) OVER {CUMULATIVE_WINDOW} AS start_date"
        )
        .groupBy("currency_pair", "start_date", "vol_regime")
        .agg(
            F.max("rate_date").alias("end_date"),
            count("*").alias("n_days"),
            F.max("vol_30d").alias("peak_vol_30d"),
        )
    )
    return periods.selectExpr(
        "currency_pair",
        "start_date",
        "end_date",
        "n_days",
        "vol_regime",
        "peak_vol_30d",
        "lead(vol_regime) OVER (PARTITION BY currency_pair ORDER BY start_date) AS next_regime",
    )


def compute_ewma_volatility(quotes: DataFrame, decay: float = 0.94) -> DataFrame:
    """Compute the EWMA volatility of log returns, seeded with the first squared return.

    The recurrence ``v = decay * v + (1 - decay) * r^2`` unrolls into a cumulative sum of terms
    scaled by ``decay^-i``. The scale resets in each block to avoid overflow. Each block carries
    over only the previous block's total; older terms have decayed by 1e-200 and are dropped.
    """
    if not 0 < decay < 1:
        raise ValueError(f"decay must lie between 0 and 1, not {decay}")
    block_size = int(math.log(1e-200) / math.log(decay))
    numbered = compute_log_returns(quotes).selectExpr(
        "*", f"row_number() OVER {PAIR_DATE_WINDOW} - 1 AS i"
    )
    terms = numbered.selectExpr(
        "*",
        f"i div {block_size} AS block",
        f"pow({decay}D, i % {block_size} + 1) AS shrink",
        f"IF(i = 0, 1, 1 - {decay}D) * log_return * log_return AS term",
    )
    block_window = (
        f"(PARTITION BY currency_pair, block ORDER BY rate_date {FRAME_TO_CURRENT_ROW})"
    )
    block_sums = terms.selectExpr(
        "*", f"shrink * sum(term / shrink) OVER {block_window} AS own"
    )
    with_carryover = block_sums.selectExpr(
        "*",
        f"IF(i % {block_size} = 0, lag(own, 1, 0) OVER {PAIR_DATE_WINDOW}, NULL) AS handed_over",
    )
    smoothed = with_carryover.selectExpr(
        "currency_pair",
        "rate_date",
        "log_return",
        f"sqrt(own + shrink * last(handed_over, true) OVER {CUMULATIVE_WINDOW}) AS ewma_vol",
    )
    return smoothed.selectExpr(
        "*", f"ewma_vol * sqrt({TRADING_DAYS_PER_YEAR}) AS annualized_vol"
    )


def _rolling_stddev_sql(window_size: int) -> str:
    """Return SQL for ``sqrt(n * sum(x^2) - sum(x)^2) / n``, built from the high and low digits."""
    n = f"least(n_so_far, {window_size})"
    high_term = f"({n} * hh_{window_size} - h_{window_size} * h_{window_size})"
    cross_term = f"2 * ({n} * hl_{window_size} - h_{window_size} * l_{window_size})"
    low_term = f"({n} * ll_{window_size} - l_{window_size} * l_{window_size})"
    radicand = f"({high_term} * {_BASE}D + {cross_term}) * {_BASE}D + {low_term}"
    return f"sqrt({radicand}) * {_MILLIONTHS_PER_TICK} / {n}"


def _classify_regime(stddev_millionths: str, cuts: tuple[float, float]) -> Column:
    low, moderate, high = REGIMES
    moderate_threshold, high_threshold = (
        scalar_to_ticks(cutoff) * _MILLIONTHS_PER_TICK for cutoff in cuts
    )
    return expr(
        f"""CASE WHEN {stddev_millionths} > {high_threshold} THEN '{high}'
                 WHEN {stddev_millionths} > {moderate_threshold} THEN '{moderate}' ELSE '{low}' END"""
    )
