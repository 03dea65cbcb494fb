"""Moving averages, yearly ranges and percent changes."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from palitan.functions.dates import date_sql
from palitan.functions.fixed_point import from_ticks, percent_change, divide_ticks
from palitan.functions.windows import (
    PAIR_DATE_WINDOW,
    CUMULATIVE_WINDOW,
    FULL_YEAR_WINDOW,
    YEAR_ORDERED_WINDOW,
    YTD_WINDOW,
)
from palitan.operators.series import build_daily_series

MOVING_AVG_WINDOW_SIZES = (7, 30, 90)
CHANGE_LAGS = (1, 7, 30, 90)

# Maximum lookback for a trend mart row, excluding the yearly range.
LOOKBACK_DAYS = max(*MOVING_AVG_WINDOW_SIZES, *CHANGE_LAGS)


def with_trend(
    series: DataFrame,
    window_sizes: Sequence[int] = MOVING_AVG_WINDOW_SIZES,
    lags: Sequence[int] = CHANGE_LAGS,
) -> DataFrame:
    """Add moving averages over ``window_sizes`` rows and percent changes over ``lags`` rows.

    At the start of a pair's series, averages use partial windows and changes are null. Each window
    sum is the difference of two running totals, so the cost does not depend on the window size.
    """
    running = series.selectExpr(
        "*",
        f"row_number() OVER {PAIR_DATE_WINDOW} AS n_so_far",
        f"sum(ticks) OVER {CUMULATIVE_WINDOW} AS total",
    )
    lagged = running.selectExpr(
        "*",
        *(
            f"total - lag(total, {n}, 0) OVER {PAIR_DATE_WINDOW} AS total_{n}"
            for n in window_sizes
        ),
        *(f"lag(ticks, {n}) OVER {PAIR_DATE_WINDOW} AS ticks_{n}" for n in lags),
    )
    measures = {
        **{
            mean_name(n): divide_ticks(f"total_{n}", f"least(n_so_far, {n})")
            for n in window_sizes
        },
        **{change_name(n): percent_change("ticks", f"ticks_{n}") for n in lags},
    }
    return lagged.withColumns(measures).selectExpr(*series.columns, *measures)


def with_year_range(series: DataFrame, running: bool = False) -> DataFrame:
    """Add ``year``, ``ytd_low`` and ``ytd_high``, for the full year or to date if ``running``."""
    window = YTD_WINDOW if running else FULL_YEAR_WINDOW
    return series.selectExpr("*", "year(rate_date) AS year").selectExpr(
        "*",
        f"min(rate) OVER {window} AS ytd_low",
        f"max(rate) OVER {window} AS ytd_high",
    )


def trend_mart(series: DataFrame, running: bool = False) -> DataFrame:
    """Return the rate, moving averages, yearly range and percent changes per pair and day.

    The yearly range includes later dates in the same year unless ``running`` is set.
    """
    return with_trend(with_year_range(series, running)).selectExpr(
        "currency_pair",
        "rate_date",
        "rate",
        *map(mean_name, MOVING_AVG_WINDOW_SIZES),
        "ytd_low",
        "ytd_high",
        *map(change_name, CHANGE_LAGS),
        "year",
        "month(rate_date) AS month",
    )


def get_lookback_start(start_date: date) -> date:
    """Return the earliest date needed to compute trend rows from ``start_date`` onwards."""
    return min(
        start_date - timedelta(days=LOOKBACK_DAYS), start_date.replace(month=1, day=1)
    )


def build_trend_since(loads: DataFrame, start_date: date, as_of: date) -> DataFrame:
    """Build the trend mart from ``start_date`` onwards, forward-filling only the history needed."""
    series = build_daily_series(loads, as_of, since=get_lookback_start(start_date))
    return trend_mart(series).filter(f"rate_date >= {date_sql(start_date)}")


def get_latest_trend(loads: DataFrame, as_of: date) -> DataFrame:
    """Compute each pair's key trend metrics for ``as_of`` by aggregating the lookback period."""
    series = build_daily_series(loads, as_of, since=get_lookback_start(as_of))
    age_days = f"datediff({date_sql(as_of)}, rate_date)"
    is_current_year = f"year(rate_date) = {as_of.year}"
    pair_stats = series.groupBy("currency_pair").agg(
        *(
            expr(f"max(ticks) FILTER (WHERE {age_days} = {n}) AS ticks_{n}")
            for n in (0, 1, 30)
        ),
        expr(f"sum(ticks) FILTER (WHERE {age_days} < 30) AS total"),
        expr(f"count_if({age_days} < 30) AS n_days"),
        expr(f"min(rate) FILTER (WHERE {is_current_year}) AS ytd_low"),
        expr(f"max(rate) FILTER (WHERE {is_current_year}) AS ytd_high"),
    )
    return pair_stats.select(
        "currency_pair",
        expr(f"{date_sql(as_of)} AS rate_date"),
        from_ticks("ticks_0").alias("rate"),
        percent_change("ticks_0", "ticks_1").alias(change_name(1)),
        divide_ticks("total", "n_days").alias(mean_name(30)),
        "ytd_low",
        "ytd_high",
        percent_change("ticks_0", "ticks_30").alias(change_name(30)),
    )


def compute_running_year_range(series: DataFrame) -> DataFrame:
    """Compute each day's year-to-date low and high, and the dates they were first reached."""
    ytd_ranges = with_year_range(series, running=True)
    with_extreme_dates = ytd_ranges.selectExpr(
        "*",
        f"IF(ytd_low = lag(ytd_low) OVER {YEAR_ORDERED_WINDOW}, NULL, rate_date) AS new_low",
        f"IF(ytd_high = lag(ytd_high) OVER {YEAR_ORDERED_WINDOW}, NULL, rate_date) AS new_high",
    )
    return with_extreme_dates.selectExpr(
        "currency_pair",
        "rate_date",
        "rate",
        "ytd_low",
        "ytd_high",
        f"max(new_low) OVER {YTD_WINDOW} AS low_date",
        f"max(new_high) OVER {YTD_WINDOW} AS high_date",
    )


def mean_name(span: int) -> str:
    """Return the column name for the moving average over ``span`` rows."""
    return f"avg_{span}d"


def change_name(lag: int) -> str:
    """Return the column name for the percent change over ``lag`` rows."""
    return "daily_change_pct" if lag == 1 else f"change_{lag}d_pct"
