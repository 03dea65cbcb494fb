"""Reconciliation of exchange rates across sources."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from palitan.defaults import (
    DAILY_PAGE_SOURCE,
    FALLBACK_SOURCE,
    HOME_CURRENCY,
    MONTHLY_PAGE_SOURCE,
)
from palitan.functions.dates import date_sql, month_start
from palitan.functions.fixed_point import (
    from_ticks,
    percent_change,
    percent_change_ticks,
    divide_ticks,
    to_ticks,
)
from palitan.functions.windows import FRAME_TO_CURRENT_ROW
from palitan.operators.series import (
    by_pair,
    get_last_loaded_rate,
    with_previous,
    with_ticks,
)


def compare_sources(
    loads: DataFrame,
    primary_source: str = DAILY_PAGE_SOURCE,
    other_source: str = FALLBACK_SOURCE,
) -> DataFrame:
    """Compute the percent deviation of ``other_source`` from ``primary_source`` per pair and month.

    Only days quoted by both sources are compared.
    """
    source, ticks = col("source"), col("ticks")
    daily_diffs = (
        _quotes_per_source(loads.filter(source.isin(primary_source, other_source)))
        .groupBy("currency_pair", "rate_date")
        .agg(
            F.max(when(source == primary_source, ticks)).alias("main"),
            F.max(when(source == other_source, ticks)).alias("other"),
        )
        .filter("main IS NOT NULL AND other IS NOT NULL")
        .withColumn("gap", percent_change_ticks("other", "main"))
    )
    monthly_stats = daily_diffs.groupBy("currency_pair", month_start("rate_date")).agg(
        expr("count(*) AS n_days"),
        expr("sum(gap) AS total_gap"),
        expr("min(struct(-abs(gap), rate_date, gap)) AS worst"),
    )
    return monthly_stats.select(
        "currency_pair",
        "month",
        "n_days",
        divide_ticks("total_gap", "n_days", precision=18).alias("mean_gap_pct"),
        from_ticks("abs(worst.gap)", precision=18).alias("max_gap_pct"),
        expr("worst.rate_date AS worst_date"),
    )


def reconcile_monthly_means(loads: DataFrame) -> DataFrame:
    """Compare each published monthly mean with the mean of that month's daily quotes."""
    is_daily = f"source = '{DAILY_PAGE_SOURCE}'"
    is_published = f"source = '{MONTHLY_PAGE_SOURCE}' AND day(rate_date) = 1"
    monthly_stats = (
        _quotes_per_source(loads.filter(f"{is_daily} OR {is_published}"))
        .groupBy("currency_pair", month_start("rate_date"))
        .agg(
            expr(f"max(IF({is_daily}, NULL, ticks)) AS published"),
            expr(f"count_if({is_daily}) AS n_days"),
            expr(f"CAST(sum(IF({is_daily}, ticks, NULL)) AS DECIMAL(16, 0)) AS total"),
        )
    )
    return monthly_stats.select(
        "currency_pair",
        "month",
        from_ticks("published").alias("published_rate"),
        "n_days",
        divide_ticks("total", "nullif(n_days, 0)").alias("daily_mean"),
        percent_change("published * n_days", "total").alias("gap_pct"),
    )


def reconcile_cross_rates(
    cross_rates: DataFrame, quotes: DataFrame, as_of: date
) -> DataFrame:
    """Compare each cross rate with its currency's daily series to find stale or mis-scaled rates.

    This is an as-of join: cross rates and quotes are unioned and sorted by date within each pair,
    with at most two rows a day. Each cross rate matches the latest quote on or before its date.
    """
    cross_quotes = cross_rates.select(
        expr(f"concat(base_currency, '/{HOME_CURRENCY}') AS currency_pair"),
        "rate_date",
        "base_currency",
        "php_rate",
        to_ticks("php_rate").alias("own"),
    )
    reference_quotes = with_previous(quotes).selectExpr(
        "currency_pair",
        "rate_date",
        "struct(rate_date, ticks, previous_ticks) AS quote",
    )
    window = f"(PARTITION BY currency_pair ORDER BY rate_date, quote IS NULL {FRAME_TO_CURRENT_ROW})"
    latest_quote = f"last(quote, true) OVER {window}"
    matched = (
        cross_quotes.unionByName(reference_quotes, allowMissingColumns=True)
        .selectExpr(
            "*", f"IF(rate_date <= {date_sql(as_of)}, {latest_quote}, NULL) AS found"
        )
        .filter("quote IS NULL")
    )
    previous_day_ticks = (
        "IF(found.rate_date = rate_date, found.previous_ticks, found.ticks)"
    )
    return matched.select(
        "rate_date",
        "base_currency",
        "php_rate",
        from_ticks("found.ticks").alias("series_rate"),
        percent_change("IF(own > 0, own, NULL)", "found.ticks").alias("gap_pct"),
        expr(
            f"""CASE WHEN found IS NULL THEN 'no_series' WHEN own = found.ticks THEN 'equal'
                     WHEN own = {previous_day_ticks} THEN 'stale' ELSE 'differs' END AS status"""
        ),
    )


def _quotes_per_source(loads: DataFrame) -> DataFrame:
    """Return each source's current quotes, partitioned by pair so later groupings don't shuffle."""
    quotes = get_last_loaded_rate(loads, "rate_date", "currency_pair", "source")
    return with_ticks(by_pair(quotes))
