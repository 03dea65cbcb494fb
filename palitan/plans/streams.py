"""Plans that replay historical data through a streaming job and return its final table."""

from collections.abc import Callable
from datetime import date
from functools import partial
from itertools import chain, zip_longest

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from palitan.clock import today
from palitan.operators.valuation import RateHistory
from palitan.plans.common import read_landed_documents, read_series, union_rate_tables
from palitan.sources import tables
from palitan.sources.inputs import (
    CONTRACTS,
    DOCUMENTS,
    RATE_LOADS,
    RATE_RECORDS,
    InputTable,
)
from palitan.sources.warehouse import Warehouse
from palitan.streaming import bookings, monitors, rates
from palitan.streaming.runner import ReplaySource, replay


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the documents by run and return the union of the rate and cross-rate tables."""
    documents = read_landed_documents(spark, data_dir)
    warehouse = _replay_as_stream(documents, DOCUMENTS, "run_id", rates.stream_ingest)
    return union_rate_tables(
        warehouse.read(tables.RATES), warehouse.read(tables.CROSS_RATES)
    )


def stream_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the documents, including late and revised quotes, and return the alert table."""
    documents = read_landed_documents(spark, data_dir)
    return _replay_as_stream(documents, DOCUMENTS, "run_id", rates.stream_alerts).read(
        tables.ALERTS
    )


def stream_load_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the rate records and return the rate table."""
    records = RATE_RECORDS.read(spark, data_dir)
    return _replay_as_stream(
        records, RATE_RECORDS, "record_id", rates.stream_load
    ).read(tables.RATES)


def stream_corrected_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream documents and records, redeliver all document runs, and return the rate table."""
    warehouse = Warehouse.temporary(spark)
    documents = read_landed_documents(spark, data_dir)
    doc_source = ReplaySource(spark, DOCUMENTS)
    record_source = ReplaySource(spark, RATE_RECORDS)
    paired_deliveries = zip_longest(
        doc_source.deliveries(documents, "run_id", 2),
        record_source.deliveries(RATE_RECORDS.read(spark, data_dir), "record_id", 2),
    )
    for _ in chain(paired_deliveries, doc_source.deliveries(documents, "run_id", 2)):
        rates.stream_corrected_rates(
            doc_source.stream, record_source.stream, warehouse
        ).awaitTermination()
    return warehouse.read_with_origin(tables.RATES).selectExpr(
        "rate_date",
        "currency_pair",
        "rate",
        "source",
        "loaded_at",
        "IF(run_id IS NULL, 'record', 'document') AS origin",
    )


def stream_latest_kpis(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Stream the rate load log and return the KPI cards for each currency pair."""
    as_of = as_of or today()
    loads = RATE_LOADS.read(spark, data_dir)
    job = partial(rates.stream_cards, as_of=as_of)
    return (
        _replay_as_stream(loads, RATE_LOADS, "loaded_at", job)
        .read(tables.CARDS)
        .drop("rate_date")
    )


def stream_contract_bookings(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Stream the contracts and return the booked totals per currency pair and month."""
    as_of = as_of or today()
    history = RateHistory(read_series(spark, data_dir, as_of))
    job = partial(bookings.stream_bookings, history=history)
    contracts = CONTRACTS.read(spark, data_dir)
    return _replay_as_stream(contracts, CONTRACTS, "contract_id", job).read(
        tables.BOOKINGS
    )


def stream_fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the documents and return daily fetch, failure and byte counts."""
    documents = DOCUMENTS.read(spark, data_dir)
    job = monitors.stream_fetch_health
    return _replay_as_stream(documents, DOCUMENTS, "doc_id", job).read(
        tables.FETCH_HEALTH
    )


def stream_outage_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the documents and return the outage sessions for each source."""
    documents = DOCUMENTS.read(spark, data_dir)
    return _replay_as_stream(
        documents, DOCUMENTS, "doc_id", monitors.stream_outages
    ).read(tables.OUTAGES)


def _replay_as_stream(
    df: DataFrame,
    source: InputTable,
    batch_key: str,
    job: Callable[[DataFrame, Warehouse], StreamingQuery],
) -> Warehouse:
    warehouse = Warehouse.temporary(df.sparkSession)
    replay(df, source, batch_key, lambda stream: job(stream, warehouse))
    return warehouse
