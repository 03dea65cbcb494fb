"""Plans for validating records and loading the raw tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from palitan.clock import today
from palitan.defaults import FIRST_HISTORY_YEAR
from palitan.jobs import ingest, load
from palitan.operators import reports, validate
from palitan.plans.common import (
    read_corrupted_documents,
    read_landed_documents,
    union_rate_tables,
    create_seeded_warehouse,
)
from palitan.sources import inputs
from palitan.sources.tables import (
    CROSS_RATES,
    RATES,
    RAW_TABLES,
    TREND_MART,
    VOLATILITY_MART,
)
from palitan.sources.warehouse import Warehouse


def validate_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation result for each incoming rate record."""
    return validate.get_validation_results(
        validate.check_rates(inputs.RATE_RECORDS.read(spark, data_dir))
    )


def validate_cross_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation result for each incoming cross-rate record."""
    return validate.get_validation_results(
        validate.check_cross_rates(inputs.CROSS_RECORDS.read(spark, data_dir))
    )


def validate_cpi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation result for each incoming CPI record."""
    return validate.get_validation_results(
        validate.check_cpi(inputs.CPI_RECORDS.read(spark, data_dir))
    )


def load_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the incoming rate records and return the rate table."""
    return _load_feed(spark, data_dir, load.RATE_FEED)


def load_cross_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the incoming cross-rate records and return the cross-rate table."""
    return _load_feed(spark, data_dir, load.CROSS_RATE_FEED)


def load_cpi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert incoming CPI records, keeping each period's original source, and return the table."""
    return _load_feed(spark, data_dir, load.CPI_FEED)


def ingest_all_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all documents into an empty warehouse and return the rates and cross rates."""
    warehouse = Warehouse.temporary(spark)
    ingest.ingest(read_landed_documents(spark, data_dir), warehouse)
    return union_rate_tables(warehouse.read(RATES), warehouse.read(CROSS_RATES))


def ingest_damaged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the corrupted documents and return the recovered rates and cross rates."""
    warehouse = Warehouse.temporary(spark)
    ingest.ingest(read_corrupted_documents(spark, data_dir), warehouse)
    return union_rate_tables(warehouse.read(RATES), warehouse.read(CROSS_RATES))


def ingest_fallback_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest from the fallback source only and return the rate table."""
    warehouse = create_seeded_warehouse(spark, data_dir, RATES)
    ingest.ingest(read_landed_documents(spark, data_dir), warehouse, mode="frankfurter")
    return warehouse.read(RATES)


def backfill_history(
    spark: SparkSession,
    data_dir: str,
    start: date = date(FIRST_HISTORY_YEAR, 1, 1),
    end: date | None = None,
) -> DataFrame:
    """Backfill from history payloads and return the rate table with each row's load outcome."""
    end = end or today()
    warehouse = create_seeded_warehouse(spark, data_dir, RATES)
    report = ingest.backfill(
        read_landed_documents(spark, data_dir), warehouse, start, end
    )
    return warehouse.read_outcomes(RATES, report.load_id)


def ingest_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate an ingest that is interrupted after writing the rates, then resume it.

    Return the rates and cross rates with each row's load outcome.
    """
    warehouse = create_seeded_warehouse(spark, data_dir, RATES, CROSS_RATES)
    documents = read_landed_documents(spark, data_dir)
    load_id = load.new_load_id()
    ingest.ingest(documents, warehouse, load_id=load_id, targets=[RATES])

    reopened = Warehouse(spark, warehouse.root)
    ingest.ingest(documents, reopened, load_id=load_id)
    return union_rate_tables(
        reopened.read_outcomes(RATES, load_id),
        reopened.read_outcomes(CROSS_RATES, load_id),
    )


def ingest_and_refresh(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Run the daily pipeline end to end and return key metrics from the refreshed marts."""
    as_of = as_of or today()
    warehouse = create_seeded_warehouse(spark, data_dir, *RAW_TABLES)
    ingest.run_daily_ingest(read_landed_documents(spark, data_dir), warehouse, as_of)
    trend = warehouse.read(TREND_MART)
    volatility = warehouse.read(VOLATILITY_MART)
    return reports.with_volatility_measures(trend, volatility).selectExpr(
        "currency_pair",
        "rate_date",
        "rate",
        "avg_30d",
        "ytd_low",
        "ytd_high",
        "daily_change_pct",
        "vol_30d",
        "vol_regime",
    )


def _load_feed(spark: SparkSession, data_dir: str, feed: load.Feed) -> DataFrame:
    warehouse = create_seeded_warehouse(spark, data_dir, feed.table)
    load.load_records(feed, feed.records.read(spark, data_dir), warehouse)
    return warehouse.read(feed.table)
