"""Ingest landed documents into the rate and cross-rate tables."""

import logging
from collections.abc import Mapping, Sequence
from datetime import date
from functools import partial
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from palitan.defaults import FIRST_HISTORY_YEAR
from palitan.functions.dates import date_sql
from palitan.jobs.load import LoadReport, new_load_id
from palitan.jobs.refresh import refresh_from_warehouse
from palitan.operators import extract
from palitan.operators.extract import LOAD_ORDER
from palitan.runtime import cached_batch, run_concurrently
from palitan.sources.tables import CROSS_RATES, RATES, RAW_TABLES, REJECTED_CELLS, Table
from palitan.sources.warehouse import Extent, Warehouse

log = logging.getLogger(__name__)

# Document kinds read by each ingest mode.
MODES = {
    "all": extract.SCHEDULED_KINDS,
    "bsp": extract.SCHEDULED_KINDS,
    "frankfurter": (extract.LATEST_PAYLOAD,),
}

# Select expressions that map extracted records to each table's schema.
_SELECT_EXPRS_BY_TABLE = {
    RATES: ("rate_date", "symbol AS currency_pair", "rate"),
    CROSS_RATES: ("rate_date", "symbol AS base_currency", "rate AS php_rate"),
}


def ingest(
    documents: DataFrame,
    warehouse: Warehouse,
    mode: str = "all",
    *,
    first_year: int = FIRST_HISTORY_YEAR,
    targets: Sequence[Table] = (RATES, CROSS_RATES),
    load_id: str | None = None,
    unless_older: bool = False,
) -> LoadReport:
    """Extract and validate records from the documents for ``mode`` and upsert into ``targets``.

    By default, an incoming record overwrites the existing row even if that row is newer. For
    out-of-order runs, set ``unless_older`` to preserve rows that are later in the load order.

    A failed ingest is safe to rerun. Passing a ``load_id``, which must be unique to this batch of
    documents, makes it resumable: tables that already have the load are skipped, and their
    documents are not parsed again.
    """
    if mode not in MODES:
        raise ValueError(f"unknown mode {mode!r}; choose from {', '.join(MODES)}")
    warehouse.create(*RAW_TABLES)
    kinds_by_table = {
        table: kinds
        for table in targets
        if (kinds := _get_kinds_for_table(table, mode))
        and not (load_id and warehouse.has_load(table, load_id))
    }
    if not kinds_by_table:
        return LoadReport(load_id or new_load_id(), {}, 0)
    records = extract.extract_records(
        documents, list(chain(*kinds_by_table.values())), first_year
    )
    return _write_records(records, kinds_by_table, warehouse, load_id, unless_older)


def backfill(
    documents: DataFrame, warehouse: Warehouse, start: date, end: date
) -> LoadReport:
    """Upsert history payload records dated between ``start`` and ``end``, inclusive."""
    if start > end:
        raise ValueError(f"the range starts on {start}, after its end on {end}")
    warehouse.create(RATES)
    kinds = [extract.HISTORY_PAYLOAD]
    records = extract.extract_records(documents, kinds).filter(
        f"rate_date IS NULL OR rate_date BETWEEN {date_sql(start)} AND {date_sql(end)}"
    )
    return _write_records(records, {RATES: kinds}, warehouse)


def run_daily_ingest(
    documents: DataFrame,
    warehouse: Warehouse,
    as_of: date,
    mode: str = "all",
    *,
    skip_refresh: bool = False,
    first_year: int = FIRST_HISTORY_YEAR,
    load_id: str | None = None,
) -> LoadReport:
    """Ingest documents, then rebuild the marts. A failed rebuild does not roll back the load."""
    report = ingest(documents, warehouse, mode, first_year=first_year, load_id=load_id)
    if not skip_refresh:
        refresh_from_warehouse(warehouse, as_of)
    return report


def _get_kinds_for_table(table: Table, mode: str) -> list[str]:
    is_cross_rate_table = table == CROSS_RATES
    return [
        kind
        for kind in MODES[mode]
        if (kind == extract.CROSS_PAGE) == is_cross_rate_table
    ]


def _select_table_rows(
    table: Table, kinds: Sequence[str], records: DataFrame
) -> DataFrame:
    """Select the records to upsert for ``kinds``, with the table's and the load-order columns."""
    needs_fallback = {extract.DAILY_PAGE, extract.LATEST_PAYLOAD} <= set(kinds)
    filter_records = (
        extract.submitted_records if needs_fallback else extract.valid_records
    )
    return filter_records(records.filter(col("kind").isin(*kinds))).selectExpr(
        *_SELECT_EXPRS_BY_TABLE[table], "source", "fetched_at AS loaded_at", *LOAD_ORDER
    )


def _write_records(
    records: DataFrame,
    kinds_by_table: Mapping[Table, Sequence[str]],
    warehouse: Warehouse,
    resumable_load_id: str | None = None,
    unless_older: bool = False,
) -> LoadReport:
    """Write the target tables and rejected records concurrently from one cached extraction."""
    load_id = resumable_load_id or new_load_id()
    written: dict[Table, Extent] = {}

    def write_table(table: Table, batch: DataFrame) -> None:
        if table == REJECTED_CELLS:
            written[table] = warehouse.insert_new(
                table, extract.rejected_records(batch)
            )
        else:
            updates = _select_table_rows(table, kinds_by_table[table], batch)
            written[table] = warehouse.upsert(
                table, updates, LOAD_ORDER, load_id, unless_older
            )
        # Mark a table as loaded only after its rejected records have also been written.
        if resumable_load_id and REJECTED_CELLS in written:
            for loaded_table in [
                target for target in kinds_by_table if target in written
            ]:
                warehouse.note_load(loaded_table, load_id)

    with cached_batch(records) as batch:
        tables = [*kinds_by_table, REJECTED_CELLS]
        run_concurrently(
            warehouse.spark, *(partial(write_table, table, batch) for table in tables)
        )
    submitted = {table: written[table] for table in kinds_by_table}
    report = LoadReport(load_id, submitted, written[REJECTED_CELLS].n_rows)
    log.info("%s, %s", " and ".join(table.name for table in submitted), report)
    return report
