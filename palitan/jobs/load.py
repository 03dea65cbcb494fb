"""Validate batches of records and load them into the raw tables."""

import logging
import uuid
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from palitan.operators import validate
from palitan.runtime import cached_batch, run_concurrently
from palitan.sources import inputs, tables
from palitan.sources.warehouse import Extent, Warehouse

log = logging.getLogger(__name__)

# Ordering columns for deduplication; the latest record per key is kept.
RECORD_ORDER = ("loaded_at", "record_id")


@dataclass(frozen=True)
class LoadReport:
    """Load summary: the extent of valid records per table and the rejected record count."""

    load_id: str
    submitted: Mapping[tables.Table, Extent]
    n_rejected: int

    @property
    def n_submitted(self) -> int:
        """The number of valid records, including those overwritten by a later record."""
        return sum(extent.n_rows for extent in self.submitted.values())

    def __str__(self) -> str:
        return f"load {self.load_id}: {self.n_submitted} submitted, {self.n_rejected} rejected"


@dataclass(frozen=True)
class Feed:
    """The input, validation function, target table and reject table for one record type."""

    records: inputs.InputTable
    check: Callable[[DataFrame], DataFrame]
    table: tables.Table
    rejects: tables.Table


RATE_FEED = Feed(
    inputs.RATE_RECORDS, validate.check_rates, tables.RATES, tables.REJECTED_RATES
)
CROSS_RATE_FEED = Feed(
    inputs.CROSS_RECORDS,
    validate.check_cross_rates,
    tables.CROSS_RATES,
    tables.REJECTED_CROSS_RATES,
)
CPI_FEED = Feed(
    inputs.CPI_RECORDS, validate.check_cpi, tables.HOME_CPI, tables.REJECTED_CPI
)


def new_load_id() -> str:
    """Generate a random load ID."""
    return uuid.uuid4().hex[:16]


def load_records(
    feed: Feed, records: DataFrame, warehouse: Warehouse, *, unless_older: bool = False
) -> LoadReport:
    """Validate records, upsert the latest valid record per key, and quarantine invalid ones.

    By default, an incoming record overwrites the existing row even if that row is newer. For
    out-of-order batches, set ``unless_older`` to preserve rows that are later in the load order.
    """
    load_id = new_load_id()
    warehouse.create(feed.table)
    with cached_batch(feed.check(records)) as checked_df:
        valid_df = validate.accepted(checked_df)
        rejected_df = validate.rejected(checked_df)
        submitted, rejected = run_concurrently(
            warehouse.spark,
            lambda: warehouse.upsert(
                feed.table, valid_df, RECORD_ORDER, load_id, unless_older
            ),
            lambda: warehouse.insert_new(feed.rejects, rejected_df),
        )
    report = LoadReport(load_id, {feed.table: submitted}, rejected.n_rows)
    log.info("%s, %s", feed.table.name, report)
    return report
