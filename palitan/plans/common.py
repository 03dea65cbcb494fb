"""Input readers and warehouse helpers shared by several plans."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from palitan.jobs import refresh
from palitan.operators import series
from palitan.runtime import run_concurrently
from palitan.sources import inputs, landing
from palitan.sources.tables import CROSS_RATES, HOME_CPI, RATES, Table
from palitan.sources.warehouse import Warehouse

_INPUT_OF_TABLE = {
    RATES: inputs.RATE_LOADS,
    CROSS_RATES: inputs.CROSS_RATES,
    HOME_CPI: inputs.HOME_CPI,
}


def read_landed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents in the landing zone for parsing."""
    return landing.read_documents(spark, inputs.DOCUMENTS.path(data_dir))


def read_corrupted_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents that were corrupted in transit for parsing."""
    return landing.read_documents(spark, inputs.DAMAGED_DOCUMENTS.path(data_dir))


def read_quotes(spark: SparkSession, data_dir: str, as_of: date) -> DataFrame:
    """Read the current quote for each pair and quoted date through ``as_of``."""
    return series.get_quotes_as_of(inputs.RATE_LOADS.read(spark, data_dir), as_of)


def read_series(
    spark: SparkSession, data_dir: str, as_of: date, since: date | None = None
) -> DataFrame:
    """Read each pair's forward-filled daily rate series through ``as_of``."""
    return series.build_daily_series(
        inputs.RATE_LOADS.read(spark, data_dir), as_of, since
    )


def create_warehouse_with_marts(
    spark: SparkSession, data_dir: str, as_of: date
) -> Warehouse:
    """Create a temporary warehouse and build the three marts in it."""
    warehouse = Warehouse.temporary(spark)
    loads = inputs.RATE_LOADS.read(spark, data_dir)
    cpi = inputs.HOME_CPI.read(spark, data_dir)
    refresh.refresh_marts(loads, cpi, warehouse, as_of)
    return warehouse


def create_seeded_warehouse(
    spark: SparkSession, data_dir: str, *tables: Table
) -> Warehouse:
    """Create a temporary warehouse and seed its raw ``tables`` with the current input rows."""
    warehouse = Warehouse.temporary(spark)

    def seed_table(table: Table) -> None:
        df = _INPUT_OF_TABLE[table].read(spark, data_dir)
        warehouse.replace(table, series.get_current_rates(df) if table == RATES else df)

    run_concurrently(spark, *(partial(seed_table, table) for table in tables))
    return warehouse


def union_rate_tables(rates: DataFrame, cross_rates: DataFrame) -> DataFrame:
    """Union the rate and cross-rate tables, tagging each row with its ``table_name``."""
    column_mapping = {
        "currency_pair": "symbol",
        "base_currency": "symbol",
        "php_rate": "rate",
    }
    tagged_rates, tagged_cross_rates = (
        df.withColumnsRenamed(column_mapping).selectExpr(
            f"'{table.name}' AS table_name", "*"
        )
        for table, df in ((RATES, rates), (CROSS_RATES, cross_rates))
    )
    return tagged_rates.unionByName(tagged_cross_rates)
