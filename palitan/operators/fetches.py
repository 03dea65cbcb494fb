"""Source health metrics derived from fetched documents."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from palitan.functions.dates import utc_date

# Maximum gap between failures in the same outage, large enough to span a long weekend.
OUTAGE_GAP_HOURS = 96


def build_document_inventory(documents: DataFrame) -> DataFrame:
    """Return one row per document, replacing the body with its status, size and SHA-256 digest."""
    return documents.selectExpr(
        "* EXCEPT (body)",
        "CASE WHEN body IS NULL THEN 'failed' WHEN body = '' THEN 'empty' ELSE 'fetched' END"
        " AS status",
        "CAST(octet_length(body) AS BIGINT) AS body_bytes",
        "sha2(body, 256) AS body_sha256",
    ).distinct()


def fetch_log(documents: DataFrame) -> DataFrame:
    """Return one row per document with its fetch date and size (null if the fetch failed)."""
    return documents.select(
        "doc_id",
        "kind",
        utc_date("fetched_at").alias("fetch_date"),
        expr("CAST(octet_length(body) AS BIGINT) AS body_bytes"),
    ).distinct()


def daily_health(log: DataFrame) -> DataFrame:
    """Aggregate a fetch log into total, failed and empty counts and bytes per kind and day."""
    return log.groupBy("kind", "fetch_date").agg(
        expr("count(*) AS n_docs"),
        expr("count_if(body_bytes IS NULL) AS n_failed"),
        expr("count_if(body_bytes = 0) AS n_empty"),
        expr("coalesce(sum(body_bytes), 0) AS body_bytes"),
    )


def failure_log(documents: DataFrame) -> DataFrame:
    """Return one row per failed fetch (null body) with its fetch date."""
    failed = documents.filter("body IS NULL").withColumn(
        "fetch_date", utc_date("fetched_at")
    )
    return failed.select(
        "doc_id", "kind", "currency_pair", "fetch_date", "fetched_at"
    ).distinct()


def failure_days(log: DataFrame) -> DataFrame:
    """Aggregate a failure log into a count and first and last timestamps per kind, pair and day."""
    return log.groupBy("kind", "currency_pair", "fetch_date").agg(
        expr("min(fetched_at) AS first_at"),
        expr("max(fetched_at) AS last_at"),
        expr("count(*) AS n_failures"),
    )


def outages(days: DataFrame, gap_hours: int = OUTAGE_GAP_HOURS) -> DataFrame:
    """Sessionize daily failures into outages per kind and pair.

    Failures on the same day always belong to the same outage, so the window sorts only one row
    per day, even for a source that fails continuously.
    """
    if gap_hours < 24:
        raise ValueError(f"the gap must be at least a day, not {gap_hours} hours")
    window = "(PARTITION BY kind, currency_pair ORDER BY fetch_date)"
    gap_micros_sql = f"unix_micros(first_at) - unix_micros(lag(last_at) OVER {window})"
    is_same_outage = f"{gap_micros_sql} <= {gap_hours * 3_600_000_000}"
    return (
        days.selectExpr("*", f"IF({is_same_outage}, NULL, first_at) AS begins")
        .selectExpr("*", f"max(begins) OVER {window} AS first_failed_at")
        .groupBy("kind", "currency_pair", "first_failed_at")
        .agg(
            expr("max(last_at) AS last_failed_at"),
            expr("sum(n_failures) AS n_failures"),
        )
    )
