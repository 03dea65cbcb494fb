"""Data quality audits: checks, coverage, reconciliations and revisions."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from palitan.clock import today
from palitan.operators import (
    quality,
    reconcile,
    revisions,
    series,
    sketches,
    timeliness,
)
from palitan.plans.common import read_quotes
from palitan.sources.inputs import CROSS_RATES, HOME_CPI, RATE_LOADS


def warehouse_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report row counts and freshness for the three raw tables."""
    tables = (
        source.read(spark, data_dir) for source in (RATE_LOADS, CROSS_RATES, HOME_CPI)
    )
    return quality.get_raw_table_status(*tables)


def quality_report(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Run the declared data quality checks on the staged series and the three marts."""
    as_of = as_of or today()
    loads = RATE_LOADS.read(spark, data_dir)
    cpi = HOME_CPI.read(spark, data_dir)
    return quality.quality_report(quality.build_relations(loads, cpi, as_of))


def raw_quality_report(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Report invalid and duplicate records in the raw load log, per source."""
    as_of = as_of or today()
    return quality.build_raw_quality_report(RATE_LOADS.read(spark, data_dir), as_of)


def series_coverage(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Report each pair's date range, staleness and gaps to identify what needs a backfill."""
    as_of = as_of or today()
    return quality.compute_series_coverage(read_quotes(spark, data_dir, as_of), as_of)


def suspect_quotes(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Find valid quotes that are outliers among nearby quotes, such as decimal-point errors."""
    as_of = as_of or today()
    quotes = series.staged_rates(RATE_LOADS.read(spark, data_dir), as_of, fill=False)
    return quality.find_outlier_quotes(series.with_ticks(quotes))


def source_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the fallback source's rates with the primary source's, per pair and month."""
    return reconcile.compare_sources(RATE_LOADS.read(spark, data_dir))


def monthly_mean_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each published monthly mean with the mean of that month's daily quotes."""
    return reconcile.reconcile_monthly_means(RATE_LOADS.read(spark, data_dir))


def cross_rate_reconciliation(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Reconcile each stored cross rate with the same currency's daily series."""
    as_of = as_of or today()
    cross_rates = CROSS_RATES.read(spark, data_dir)
    quotes = read_quotes(spark, data_dir, as_of)
    return reconcile.reconcile_cross_rates(cross_rates, quotes, as_of)


def rate_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each quote with its validity period (SCD Type 2)."""
    return revisions.build_revision_history(RATE_LOADS.read(spark, data_dir))


def month_end_restatements(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Compare each month-end rate as known at the close with the final revised rate."""
    as_of = as_of or today()
    return timeliness.compute_month_end_restatements(
        RATE_LOADS.read(spark, data_dir), as_of
    )


def load_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the delay from quote date to first load, per source and month."""
    return timeliness.compute_load_delays(RATE_LOADS.read(spark, data_dir))


def approx_load_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each source's load count and approximate distinct counts of pairs and quotes."""
    return sketches.profile_loads(RATE_LOADS.read(spark, data_dir))
