"""Cleaning, deduplication and forward filling of the raw load log into daily series."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, greatest, lit

from palitan.defaults import FORWARD_FILL_SOURCE
from palitan.functions.dates import date_sql
from palitan.functions.fixed_point import percent_change_ticks, to_ticks
from palitan.functions.ranks import (
    RANK_BY_DATE,
    RANK_WITHIN_DATE,
    decode_rate_from_rank,
)
from palitan.functions.windows import PAIR_DATE_WINDOW
from palitan.operators.merge import get_latest_per_key
from palitan.runtime import get_parallelism


def filter_valid_loads(loads: DataFrame) -> DataFrame:
    """Drop null and non-positive rates so an invalid load never supersedes an older valid one."""
    return loads.filter("rate > 0")


def get_current_rates(loads: DataFrame) -> DataFrame:
    """Return the latest valid load per pair and date, breaking ties by highest rate, then source."""
    # Spark compares an eight-byte key prefix first when sorting; a leading hash avoids prefix ties.
    hashed = filter_valid_loads(loads).selectExpr(
        "*", "xxhash64(rate_date, currency_pair) AS key_hash"
    )
    key_cols = ["key_hash", "rate_date", "currency_pair"]
    order_cols = ["loaded_at", "rate", "source"]
    return get_latest_per_key(hashed, key_cols, order_cols).drop("key_hash")


def get_last_loaded_rate(loads: DataFrame, *key_cols: str) -> DataFrame:
    """Return only the latest valid ``rate`` per key, which is cheaper than keeping the full row."""
    return (
        filter_valid_loads(loads)
        .groupBy(*key_cols)
        .agg(expr(f"max_by(rate, {RANK_WITHIN_DATE}) AS rate"))
    )


def get_quotes_as_of(
    loads: DataFrame, as_of: date, since: date | None = None
) -> DataFrame:
    """Return the current ``rate`` and its value in ``ticks`` per pair and date, up to ``as_of``.

    If ``since`` is given, each pair's earlier history is reduced before the shuffle to the single
    quote in effect on that date.
    """
    loads_to_date = loads.filter(f"rate_date <= {date_sql(as_of)}")
    if since is None:
        return with_ticks(
            by_pair(get_last_loaded_rate(loads_to_date, "rate_date", "currency_pair"))
        )
    quotes = (
        filter_valid_loads(loads_to_date)
        .groupBy(
            expr(f"greatest(rate_date, {date_sql(since)}) AS slot"), "currency_pair"
        )
        .agg(
            expr("max(rate_date) AS rate_date"),
            expr(decode_rate_from_rank(f"max({RANK_BY_DATE})")).alias("rate"),
        )
    )
    return with_ticks(by_pair(quotes.drop("slot")))


def by_pair(quotes: DataFrame) -> DataFrame:
    """Repartition by currency pair so downstream per-pair steps can reuse the partitioning.

    The partition count is explicit because Spark would otherwise coalesce partitions by byte size,
    ignoring the cost of forward filling, windows and models.
    """
    return quotes.repartition(get_parallelism(quotes.sparkSession), "currency_pair")


def with_ticks(rates: DataFrame) -> DataFrame:
    """Add ``ticks``, the rate as a fixed-point integer."""
    return rates.withColumn("ticks", to_ticks("rate"))


def with_previous(quotes: DataFrame) -> DataFrame:
    """Add ``previous_ticks`` and ``previous_date`` from the pair's previous row."""
    return quotes.selectExpr(
        "*",
        f"lag(ticks) OVER {PAIR_DATE_WINDOW} AS previous_ticks",
        f"lag(rate_date) OVER {PAIR_DATE_WINDOW} AS previous_date",
    )


def with_change(quotes: DataFrame) -> DataFrame:
    """Add ``change``, the rounded percent change from the previous row, in ticks."""
    change = percent_change_ticks("ticks", "previous_ticks")
    return with_previous(quotes).withColumn("change", change)


def compute_log_returns(quotes: DataFrame) -> DataFrame:
    """Add ``log_return`` relative to the previous row, dropping each pair's first row."""
    lagged = with_previous(quotes).filter("previous_ticks IS NOT NULL")
    return lagged.selectExpr("*", "ln(ticks / previous_ticks) AS log_return")


def forward_fill_daily(
    quotes: DataFrame, as_of: date, since: date | Column | None = None
) -> DataFrame:
    """Forward-fill each pair's quotes through ``as_of``, flagging added rows with ``is_filled``.

    Each quote is exploded into the days it covers, which avoids a calendar join. Days before
    ``since`` are not generated; later days are unaffected.
    """
    day_before_next = f"date_sub(lead(rate_date) OVER {PAIR_DATE_WINDOW}, 1)"
    intervals = quotes.select(
        "*",
        greatest("rate_date", lit(since)).alias("first_day"),
        expr(f"least({day_before_next}, {date_sql(as_of)}) AS last_day"),
    )
    exploded = intervals.filter("first_day <= last_day").selectExpr(
        "*", "explode(sequence(unix_date(first_day), unix_date(last_day))) AS day"
    )
    return exploded.selectExpr(
        "date_from_unix_date(day) AS rate_date",
        *(column for column in quotes.columns if column != "rate_date"),
        "day > unix_date(rate_date) AS is_filled",
    )


def build_daily_series(
    loads: DataFrame, as_of: date, since: date | None = None
) -> DataFrame:
    """Build each pair's daily series from its first quote, or from ``since``, through ``as_of``."""
    return forward_fill_daily(get_quotes_as_of(loads, as_of, since), as_of, since)


def staged_rates(loads: DataFrame, as_of: date, fill: bool = True) -> DataFrame:
    """Return the cleaned daily rates with their sources, forward-filling gaps if ``fill`` is set."""
    loads_to_date = loads.filter(f"rate_date <= {date_sql(as_of)}")
    quotes = by_pair(get_current_rates(loads_to_date).drop("loaded_at"))
    return mark_filled_days(forward_fill_daily(quotes, as_of)) if fill else quotes


def mark_filled_days(series: DataFrame) -> DataFrame:
    """Select the published columns, setting ``source`` to ``FORWARD_FILL_SOURCE`` on filled days."""
    return series.selectExpr(
        "rate_date",
        "currency_pair",
        "rate",
        f"IF(is_filled, '{FORWARD_FILL_SOURCE}', source) AS source",
    )
