"""Plans for staging the rate series and for building and refreshing the marts."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from palitan.clock import today
from palitan.jobs import load, refresh
from palitan.operators import monthly, series, trend, volatility
from palitan.plans.common import read_quotes, read_series, create_warehouse_with_marts
from palitan.runtime import cached, run_concurrently
from palitan.sources.inputs import FOREIGN_CPI, HOME_CPI, RATE_LOADS, RATE_RECORDS
from palitan.sources.tables import RATES, TREND_MART
from palitan.sources.warehouse import Warehouse

BASE_MONTH = date(2010, 1, 1)


def deduped_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the load log to the current valid quote per pair and date."""
    return series.get_current_rates(RATE_LOADS.read(spark, data_dir))


def staged_rates(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Build a forward-filled daily series per pair, with the source of each day's rate."""
    as_of = as_of or today()
    return series.staged_rates(RATE_LOADS.read(spark, data_dir), as_of)


def quoted_rates(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Build the staged series without forward fill, for consumers that need actual quotes only."""
    as_of = as_of or today()
    return series.staged_rates(RATE_LOADS.read(spark, data_dir), as_of, fill=False)


def trend_mart(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Compute rolling means, the yearly range and percent changes per pair and day."""
    as_of = as_of or today()
    return trend.trend_mart(read_series(spark, data_dir, as_of))


def volatility_mart(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Compute rolling volatility, its regime and the log return per pair and day."""
    as_of = as_of or today()
    return volatility.volatility_mart(read_series(spark, data_dir, as_of))


def real_rate_mart(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Compute monthly nominal and inflation-adjusted rates for each pair."""
    as_of = as_of or today()
    cpi = HOME_CPI.read(spark, data_dir)
    return monthly.real_rate_mart(read_series(spark, data_dir, as_of), cpi)


def real_rate_base_month(
    spark: SparkSession,
    data_dir: str,
    as_of: date | None = None,
    base_month: date = BASE_MONTH,
) -> DataFrame:
    """Rebase the real-rate mart to ``base_month``, dropping pairs with no data for that month."""
    as_of = as_of or today()
    cpi = HOME_CPI.read(spark, data_dir)
    return monthly.rebase_real_rates(
        read_series(spark, data_dir, as_of), cpi, base_month
    )


def real_rate_cpi_differential(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Compute monthly rates adjusted for both domestic and foreign inflation."""
    as_of = as_of or today()
    home_cpi = HOME_CPI.read(spark, data_dir)
    foreign_cpi = FOREIGN_CPI.read(spark, data_dir)
    return monthly.compute_inflation_differential(
        RATE_LOADS.read(spark, data_dir), home_cpi, foreign_cpi, as_of
    )


def trading_day_metrics(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Compute trend and volatility metrics over quoted days only."""
    as_of = as_of or today()
    return volatility.compute_trading_day_metrics(read_quotes(spark, data_dir, as_of))


def running_year_range(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Compute the year-to-date low and high per pair and day, without look-ahead bias."""
    as_of = as_of or today()
    return trend.compute_running_year_range(read_series(spark, data_dir, as_of))


def refresh_marts(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Build and write the three marts, then return control totals for the stored data."""
    as_of = as_of or today()
    return refresh.compute_control_totals(
        create_warehouse_with_marts(spark, data_dir, as_of)
    )


def incremental_mart_refresh(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Write the trend mart, load the incoming rate records and refresh the mart incrementally.

    Return the mart rows that changed.
    """
    as_of = as_of or today()
    warehouse = Warehouse.temporary(spark)
    with cached(series.by_pair(deduped_rates(spark, data_dir))) as rates:
        initial_mart = trend.trend_mart(
            series.forward_fill_daily(series.with_ticks(rates), as_of)
        )
        run_concurrently(
            spark,
            lambda: warehouse.replace(RATES, rates),
            lambda: warehouse.replace(TREND_MART, initial_mart),
        )
    report = load.load_records(
        load.RATE_FEED, RATE_RECORDS.read(spark, data_dir), warehouse
    )
    upserted_rates = warehouse.read_written(RATES, report.load_id)
    return refresh.update_daily_mart(warehouse, TREND_MART, upserted_rates, as_of)
