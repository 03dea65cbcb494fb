"""Load delays and month-end restatements caused by late-arriving rates."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from palitan.functions.dates import date_sql, month_start, utc_date
from palitan.functions.fixed_point import from_ticks, percent_change, to_ticks
from palitan.functions.ranks import RANK_BY_DATE, decode_rate_from_rank
from palitan.operators.series import by_pair, filter_valid_loads


def compute_month_end_restatements(loads: DataFrame, as_of: date) -> DataFrame:
    """Compare each month-end rate as known at the close with its value after all revisions."""
    window = "(PARTITION BY currency_pair ORDER BY month_end)"
    running_ranks = _rank_loads_by_month(loads, as_of).selectExpr(
        "currency_pair",
        f"max(final) OVER {window} AS final",
        f"max(known) OVER {window} AS known",
        f"max(known_date) OVER {window} AS known_date",
        "date_add(month_end, 1) AS next_month",
        f"lead(month_end, 1, date_add({date_sql(as_of)}, 1)) OVER {window} AS until",
    )
    # Forward-fill each month's rates across following months in which no load takes effect.
    month_ends = running_ranks.select(
        "currency_pair",
        "known_date",
        to_ticks(decode_rate_from_rank("final")).alias("final"),
        to_ticks(decode_rate_from_rank("known")).alias("known"),
        expr("explode(sequence(next_month, until, INTERVAL 1 MONTH)) AS day_after"),
    )
    return month_ends.select(
        "currency_pair",
        expr("date_sub(day_after, 1) AS month_end"),
        from_ticks("final").alias("final_rate"),
        "known_date",
        from_ticks("known").alias("known_rate"),
        percent_change("final", "known").alias("restated_pct"),
    )


def compute_load_delays(loads: DataFrame) -> DataFrame:
    """Summarise the delay in days from quote date to first valid load, per source and month.

    A quote is on time if it was loaded by the end of its rate date in UTC.
    """
    first_loads = (
        filter_valid_loads(loads)
        .filter("loaded_at IS NOT NULL")
        .groupBy("rate_date", "currency_pair", "source")
        .agg(F.min(utc_date("loaded_at")).alias("loaded_on"))
        .selectExpr("*", "greatest(datediff(loaded_on, rate_date), 0) AS delay")
    )
    return first_loads.groupBy("source", month_start("rate_date")).agg(
        expr("count(*) AS n_quotes"),
        expr("count_if(delay = 0) AS n_on_time"),
        expr("avg(delay) AS mean_delay_days"),
        expr("max(delay) AS max_delay_days"),
    )


def _rank_loads_by_month(loads: DataFrame, as_of: date) -> DataFrame:
    """Return the highest ``final`` and ``known`` load ranks per pair and effective month.

    A load applies to the ``final`` rate from the month of its rate date. It applies to the ``known``
    rate from the later of that month and its load month, and never if its load time is null.
    """
    known_from = "last_day(IF(loaded_on < rate_date, rate_date, loaded_on))"
    max_ranks = (
        filter_valid_loads(loads)
        .withColumn("loaded_on", utc_date("loaded_at"))
        .groupBy(
            "currency_pair",
            expr("last_day(rate_date) AS final_from"),
            expr(f"{known_from} AS known_from"),
        )
        .agg(expr(f"max({RANK_BY_DATE}) AS rank"), expr("max(rate_date) AS rate_date"))
    )
    unpivoted = by_pair(max_ranks).selectExpr(
        "currency_pair",
        "stack(2, final_from, rank, NULL, NULL, known_from, NULL, rank, rate_date)"
        " AS (month_end, final, known, known_date)",
    )
    return (
        unpivoted.filter(f"month_end <= {date_sql(as_of)}")
        .groupBy("currency_pair", "month_end")
        .agg(*(F.max(name).alias(name) for name in ("final", "known", "known_date")))
    )
