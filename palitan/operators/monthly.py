"""Monthly mean rates, nominal and adjusted for inflation."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, expr

from palitan.defaults import CPI_SOURCE, HOME_CURRENCY
from palitan.functions.dates import date_sql, month_start
from palitan.functions.fixed_point import (
    TICKS_PER_UNIT,
    TICKS_PER_100_PERCENT,
    divide_ticks,
    to_ticks,
)
from palitan.operators.lookup import Lookup
from palitan.operators.series import build_daily_series

REAL_RATE_COLUMNS = (
    "currency_pair",
    "month",
    "nominal_rate",
    "real_rate",
    "inflation_gap",
    "cpi_index",
    "inflation_pct",
)

_MEAN = f"total / (n_days * {TICKS_PER_UNIT})"


def monthly_totals(series: DataFrame) -> DataFrame:
    """Compute the components of the exact mean per pair and month: tick ``total`` and ``n_days``."""
    return series.groupBy("currency_pair", month_start("rate_date")).agg(
        F.sum("ticks").alias("total"), count("*").alias("n_days")
    )


def monthly_means(series: DataFrame) -> DataFrame:
    """Compute the mean daily rate per pair and ``month`` as a floating-point ``avg_rate``."""
    return monthly_totals(series).selectExpr(
        "currency_pair", "month", f"{_MEAN} AS avg_rate"
    )


def deflated_months(
    series: DataFrame, cpi: DataFrame, source: str = CPI_SOURCE
) -> DataFrame:
    """Build the real-rate mart, retaining monthly totals and each CPI row's ``period_date``."""
    monthly_cpi = cpi.filter(col("source") == source).select(
        month_start("period_date"),
        "period_date",
        "cpi_index",
        "inflation_pct",
        to_ticks("IF(cpi_index > 0, cpi_index, NULL)").alias("cpi_ticks"),
    )
    # The home CPI is keyed only by date, so it is small enough to broadcast.
    totals_with_cpi = monthly_totals(series).join(
        broadcast(monthly_cpi), "month", "left"
    )
    return totals_with_cpi.withColumns(
        {
            "nominal_rate": divide_ticks("total", "n_days"),
            "real_rate": _scaled_monthly_mean(f"{TICKS_PER_100_PERCENT}", "cpi_ticks"),
            "inflation_gap": _scaled_monthly_mean(
                f"cpi_ticks - {TICKS_PER_100_PERCENT}", "cpi_ticks"
            ),
        }
    )


def real_rate_mart(
    series: DataFrame, cpi: DataFrame, source: str = CPI_SOURCE
) -> DataFrame:
    """Return monthly mean rates deflated by the home CPI.

    Months with no CPI row are kept with nulls. Months with two CPI rows produce duplicates, which
    surface in the quality report.
    """
    return deflated_months(series, cpi, source).selectExpr(*REAL_RATE_COLUMNS)


def rebase_real_rates(series: DataFrame, cpi: DataFrame, base_month: date) -> DataFrame:
    """Add an index (``base_month`` = 100) to the real-rate mart, dropping pairs without that month."""
    is_base_month = f"month = {date_sql(base_month.replace(day=1))}"
    with_base = deflated_months(series, cpi).selectExpr(
        "*",
        f"max(IF({is_base_month}, total, NULL)) OVER (PARTITION BY currency_pair) AS base_total",
        f"max(IF({is_base_month}, n_days, NULL)) OVER (PARTITION BY currency_pair) AS base_days",
    )
    return with_base.filter("base_total IS NOT NULL").select(
        *REAL_RATE_COLUMNS,
        divide_ticks("base_total", "base_days").alias("base_nominal"),
        _scaled_monthly_mean(
            f"base_days * {TICKS_PER_100_PERCENT}", "base_total"
        ).alias("nominal_index"),
    )


def compute_inflation_differential(
    loads: DataFrame, home_cpi: DataFrame, foreign_cpi: DataFrame, as_of: date
) -> DataFrame:
    """Compute monthly rates adjusted for home and foreign inflation, for pairs with a foreign CPI.

    Loads for all other pairs are filtered out before cleaning and forward-filling.
    """
    monthly_home_cpi = (
        home_cpi.filter(col("source") == CPI_SOURCE)
        .groupBy(month_start("period_date"))
        .agg(_last_positive_index().alias("home_index"))
    )
    pair = expr(f"concat(base_currency, '/{HOME_CURRENCY}') AS currency_pair")
    monthly_foreign_cpi = foreign_cpi.groupBy(pair, month_start("period_date")).agg(
        _last_positive_index().alias("foreign_index")
    )
    pairs_with_cpi = Lookup(foreign_cpi.select(pair).distinct(), ["currency_pair"])
    # The home CPI has one row per month, so it is small enough to broadcast.
    return (
        monthly_totals(
            build_daily_series(pairs_with_cpi.join(loads, "left_semi"), as_of)
        )
        .join(broadcast(monthly_home_cpi), "month", "left")
        .join(monthly_foreign_cpi, ["currency_pair", "month"], "left")
        .select(
            "currency_pair",
            "month",
            divide_ticks("total", "n_days").alias("nominal_rate"),
            "home_index",
            "foreign_index",
            expr(f"{_MEAN} * foreign_index / home_index AS real_rate"),
        )
    )


def _last_positive_index() -> Column:
    return expr("max_by(cpi_index, period_date) FILTER (WHERE cpi_index > 0)")


def _scaled_monthly_mean(numerator: str, denominator: str) -> Column:
    """Multiply the exact monthly mean by a ratio of integers, rounding to four decimal places."""
    scaled_total = f"CAST(total AS DECIMAL(16, 0)) * ({numerator})"
    return divide_ticks(scaled_total, f"n_days * ({denominator})", precision=18)
