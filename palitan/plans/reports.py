"""Plans for the dashboard datasets and the report export."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from palitan.clock import today
from palitan.defaults import (
    ALERT_THRESHOLD_PCT,
    FIRST_CHART_YEAR,
    REPORT_DAYS,
    REPORT_MONTHS,
)
from palitan.jobs import export, ingest, load, publish
from palitan.jobs.serve import Dashboard
from palitan.operators import monthly, reports, trend, volatility
from palitan.plans.common import (
    read_landed_documents,
    read_series,
    create_seeded_warehouse,
    create_warehouse_with_marts,
)
from palitan.plans.marts import volatility_mart
from palitan.runtime import create_scratch_dir
from palitan.sources.inputs import CONTRACTS, CROSS_RATES, HOME_CPI, RATE_LOADS
from palitan.sources.tables import (
    RAW_TABLES,
    REAL_RATE_MART,
    TREND_MART,
    VOLATILITY_MART,
)


def kpi_snapshot(
    spark: SparkSession,
    data_dir: str,
    as_of: date | None = None,
    threshold_pct: float = ALERT_THRESHOLD_PCT,
) -> DataFrame:
    """Build each pair's KPI snapshot for the metric cards and alert banner."""
    as_of = as_of or today()
    latest_trend = trend.get_latest_trend(RATE_LOADS.read(spark, data_dir), as_of)
    return reports.build_kpi_snapshot(latest_trend, threshold_pct)


def monthly_summary(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Compute the monthly mean, low, high and average volatility for each pair."""
    as_of = as_of or today()
    return reports.monthly_summary(volatility_mart(spark, data_dir, as_of))


def six_month_volatility(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Return monthly rates with their six-month rolling volatility and regime."""
    as_of = as_of or today()
    return volatility.compute_six_month_volatility(read_series(spark, data_dir, as_of))


def recent_daily_rates(
    spark: SparkSession,
    data_dir: str,
    as_of: date | None = None,
    n_rows: int = REPORT_DAYS,
) -> DataFrame:
    """Return the latest ``n_rows`` trend rows for each pair."""
    as_of = as_of or today()
    start_date = as_of - timedelta(days=n_rows)
    recent_trend = trend.build_trend_since(
        RATE_LOADS.read(spark, data_dir), start_date, as_of
    )
    return reports.recent_daily_rates(recent_trend, n_rows)


def recent_real_rates(
    spark: SparkSession,
    data_dir: str,
    as_of: date | None = None,
    n_rows: int = REPORT_MONTHS,
) -> DataFrame:
    """Return the latest ``n_rows`` real-rate rows for each pair."""
    as_of = as_of or today()
    start_date = (as_of - timedelta(days=31 * n_rows)).replace(day=1)
    series = read_series(spark, data_dir, as_of, start_date)
    real_rates = monthly.deflated_months(series, HOME_CPI.read(spark, data_dir))
    return reports.recent_real_rates(real_rates, n_rows)


def latest_rates(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Return each pair's latest quote with its source and age, ignoring forward-filled days."""
    as_of = as_of or today()
    return reports.get_latest_rates(RATE_LOADS.read(spark, data_dir), as_of)


def latest_cross_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all cross rates quoted on the table's latest date."""
    return reports.latest_cross_rates(CROSS_RATES.read(spark, data_dir))


def trend_overlay(
    spark: SparkSession,
    data_dir: str,
    as_of: date | None = None,
    years: tuple[int, int] | None = None,
    show_real_rate: bool = True,
) -> DataFrame:
    """Write the marts and build the chart series from them for an inclusive range of years."""
    as_of = as_of or today()
    start_year, end_year = years or (FIRST_CHART_YEAR, as_of.year)
    warehouse = create_warehouse_with_marts(spark, data_dir, as_of)
    return reports.build_trend_overlay(
        warehouse.read(TREND_MART, range(start_year, end_year + 1)),
        warehouse.read(VOLATILITY_MART, range(start_year, end_year + 1)),
        warehouse.read(REAL_RATE_MART),
        (start_year, end_year),
        show_real_rate,
    )


def export_report(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Export the report to a temporary directory and return its manifest."""
    as_of = as_of or today()
    out_dir = create_scratch_dir(spark, "report")
    tables = (
        source.read(spark, data_dir) for source in (RATE_LOADS, HOME_CPI, CROSS_RATES)
    )
    export.export_report(*tables, out_dir, as_of)
    return export.build_manifest(spark, out_dir).drop("measure_sum")


def load_and_publish(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Load all incoming records, refresh, validate and export the marts, and return a manifest."""
    as_of = as_of or today()
    warehouse = create_seeded_warehouse(spark, data_dir, *RAW_TABLES)
    feeds = (load.RATE_FEED, load.CROSS_RATE_FEED, load.CPI_FEED)
    records = {feed: feed.records.read(spark, data_dir) for feed in feeds}
    return publish.load_and_publish(
        records, warehouse, create_scratch_dir(spark, "report"), as_of
    )


def serve_dashboard(
    spark: SparkSession,
    data_dir: str,
    as_of: date | None = None,
    pair: str | None = None,
) -> DataFrame:
    """Run the daily pipeline, then return each pair's dashboard overview from the stored tables."""
    as_of = as_of or today()
    warehouse = create_seeded_warehouse(spark, data_dir, *RAW_TABLES)
    ingest.run_daily_ingest(read_landed_documents(spark, data_dir), warehouse, as_of)
    dashboard = Dashboard(warehouse, (FIRST_CHART_YEAR, as_of.year), pair=pair)
    return dashboard.overview(CONTRACTS.read(spark, data_dir))
