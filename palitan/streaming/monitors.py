"""Streaming jobs that monitor source health.

Each job maintains a narrow, deduplicated log with one row per document, so redelivered and late
documents are counted exactly once. Only the dates affected by a batch are re-aggregated from it.
"""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from palitan.operators import fetches
from palitan.runtime import cached_batch
from palitan.sources.tables import (
    FAILURE_DAYS,
    FAILURE_LOG,
    FETCH_HEALTH,
    FETCH_LOG,
    OUTAGES,
)
from palitan.sources.warehouse import Warehouse
from palitan.streaming.runner import start


def stream_fetch_health(
    documents: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Maintain daily fetch, failure and byte counts per document kind."""

    def process_batch(batch: DataFrame) -> None:
        with cached_batch(fetches.fetch_log(batch)) as log_rows:
            extent = warehouse.insert_new(FETCH_LOG, log_rows)
        affected_rows = warehouse.read_within(FETCH_LOG, extent)
        warehouse.merge(FETCH_HEALTH, fetches.daily_health(affected_rows))

    return start(documents, warehouse, "fetch_health", process_batch, every)


def stream_outages(
    documents: DataFrame,
    warehouse: Warehouse,
    gap_hours: int = fetches.OUTAGE_GAP_HOURS,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain the outage table by sessionizing failed fetches.

    A late-arriving failure can merge two sessions, so all are rebuilt from daily aggregates.
    """

    def process_batch(batch: DataFrame) -> None:
        with cached_batch(fetches.failure_log(batch)) as log_rows:
            extent = warehouse.insert_new(FAILURE_LOG, log_rows)
        if extent.n_rows:
            affected_rows = warehouse.read_within(FAILURE_LOG, extent)
            warehouse.merge(FAILURE_DAYS, fetches.failure_days(affected_rows))
            warehouse.replace(
                OUTAGES, fetches.outages(warehouse.read(FAILURE_DAYS), gap_hours)
            )

    return start(
        documents.filter("body IS NULL"), warehouse, "outages", process_batch, every
    )
