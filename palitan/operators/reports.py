"""Datasets for the dashboard and the exported report."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr, lit

from palitan.defaults import ALERT_THRESHOLD_PCT, REPORT_DAYS, REPORT_MONTHS
from palitan.functions.dates import date_sql, month_start
from palitan.functions.fixed_point import divide_rounded, divide_ticks, to_ticks
from palitan.operators.alerts import with_alert_banner
from palitan.operators.merge import get_latest_per_key
from palitan.operators.series import filter_valid_loads

CARD_COLUMNS = (
    "rate",
    "daily_change_pct",
    "avg_30d",
    "ytd_low",
    "ytd_high",
    "change_30d_pct",
)


def build_kpi_snapshot(
    latest_trend: DataFrame, threshold_pct: float = ALERT_THRESHOLD_PCT
) -> DataFrame:
    """Build the metric cards and alert banner from each pair's latest trend row."""
    cards = latest_trend.selectExpr("currency_pair", "rate_date", *CARD_COLUMNS)
    return with_alert_banner(cards, threshold_pct)


def monthly_summary(volatility: DataFrame) -> DataFrame:
    """Aggregate the volatility mart by pair and month: mean, min and max rate, mean ``vol_30d``."""
    monthly_stats = volatility.groupBy("currency_pair", month_start("rate_date")).agg(
        F.sum(to_ticks("rate")).alias("total"),
        expr("count(*) AS n_days"),
        expr("min(rate) AS min_rate"),
        expr("max(rate) AS max_rate"),
        expr("sum(CAST(rint(vol_30d * 1e6) AS BIGINT)) AS millionths"),
    )
    return monthly_stats.select(
        "currency_pair",
        "month",
        divide_ticks("total", "n_days").alias("avg_rate"),
        "min_rate",
        "max_rate",
        (divide_rounded("millionths", "n_days") / 1e6).alias("avg_volatility"),
    )


def recent_daily_rates(trend: DataFrame, n_rows: int = REPORT_DAYS) -> DataFrame:
    """Return the latest ``n_rows`` trend rows for each pair."""
    return _get_latest_rows(trend, "rate_date DESC", n_rows).selectExpr(
        "currency_pair",
        "rate_date",
        "rate",
        "avg_7d",
        "avg_30d",
        "ytd_low",
        "ytd_high",
        "daily_change_pct",
        "change_30d_pct",
    )


def recent_real_rates(real_rates: DataFrame, n_rows: int = REPORT_MONTHS) -> DataFrame:
    """Return each pair's latest ``n_rows`` monthly real rates, breaking ties by latest CPI date."""
    return _get_latest_rows(
        real_rates, "month DESC, period_date DESC", n_rows
    ).selectExpr(
        "currency_pair",
        "month",
        "nominal_rate",
        "real_rate",
        "inflation_gap",
        "inflation_pct",
    )


def get_latest_rates(loads: DataFrame, as_of: date) -> DataFrame:
    """Return each pair's latest quote up to ``as_of``, with its source, load time and age in days."""
    valid_loads = filter_valid_loads(loads).filter(f"rate_date <= {date_sql(as_of)}")
    latest = get_latest_per_key(
        valid_loads, ["currency_pair"], ["rate_date", "loaded_at", "rate", "source"]
    )
    return latest.selectExpr("*", f"datediff({date_sql(as_of)}, rate_date) AS age_days")


def latest_cross_rates(cross_rates: DataFrame) -> DataFrame:
    """Return the cross rates for the latest date in the whole table."""
    latest_date = cross_rates.agg(F.max("rate_date").alias("rate_date"))
    latest_rates = cross_rates.join(broadcast(latest_date), "rate_date", "left_semi")
    return latest_rates.select("base_currency", "php_rate", "rate_date")


def filter_by_years(df: DataFrame, date_col: str, years: tuple[int, int]) -> DataFrame:
    """Filter to an inclusive range of years, using date bounds for Parquet predicate pushdown."""
    start_date = date(years[0], 1, 1)
    end_date = date(years[1], 12, 31)
    return df.filter(
        f"{date_col} BETWEEN {date_sql(start_date)} AND {date_sql(end_date)}"
    )


def with_volatility_measures(trend: DataFrame, volatility: DataFrame) -> DataFrame:
    """Join the trend and volatility marts, returning one row per pair and day."""
    return trend.join(
        volatility.drop("rate").hint("merge"), ["currency_pair", "rate_date"]
    )


def build_trend_overlay(
    trend: DataFrame,
    volatility: DataFrame,
    real_rates: DataFrame,
    years: tuple[int, int],
    show_real_rate: bool = True,
) -> DataFrame:
    """Join the chart's series by pair and date. The real rate is set on the first of each month."""
    daily = with_volatility_measures(
        filter_by_years(trend, "rate_date", years), volatility
    )
    monthly = (
        filter_by_years(real_rates, "month", years)
        .filter(lit(show_real_rate))
        .selectExpr("currency_pair", "month AS rate_date", "real_rate")
    )
    return daily.join(monthly, ["currency_pair", "rate_date"], "left").selectExpr(
        "currency_pair", "rate_date", "rate", "avg_30d", "vol_30d", "real_rate"
    )


def _get_latest_rows(df: DataFrame, order_by: str, n_rows: int) -> DataFrame:
    rank = f"row_number() OVER (PARTITION BY currency_pair ORDER BY {order_by})"
    return df.selectExpr("*", f"{rank} AS recency").filter(f"recency <= {n_rows}")
