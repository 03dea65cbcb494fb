"""Current, historical and subscriber-defined alerts on daily rate changes."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from palitan.clock import today
from palitan.defaults import ALERT_THRESHOLD_PCT
from palitan.operators import alerts, exposure
from palitan.operators.trend import get_latest_trend
from palitan.plans.common import read_quotes, read_series
from palitan.runtime import repartition_if_needed
from palitan.sources.inputs import ALERT_RULES, CONTRACTS, RATE_LOADS


def daily_alert_check(
    spark: SparkSession,
    data_dir: str,
    as_of: date | None = None,
    threshold_pct: float = ALERT_THRESHOLD_PCT,
) -> DataFrame:
    """Check each pair's day-over-day change against the threshold and build the alert message."""
    as_of = as_of or today()
    return alerts.check_daily_alerts(
        RATE_LOADS.read(spark, data_dir), as_of, threshold_pct
    )


def alert_history(
    spark: SparkSession,
    data_dir: str,
    as_of: date | None = None,
    threshold_pct: float = ALERT_THRESHOLD_PCT,
) -> DataFrame:
    """Replay the daily alert check for every pair and quoted date."""
    as_of = as_of or today()
    return alerts.build_alert_history(
        read_quotes(spark, data_dir, as_of), threshold_pct
    )


def alert_threshold_sweep(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Count the alerts each selectable threshold would have triggered for each pair."""
    as_of = as_of or today()
    return alerts.sweep_thresholds(read_quotes(spark, data_dir, as_of), as_of)


def subscriber_alerts(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Summarize the alerts each subscriber's rule triggers over its pair's rate history."""
    as_of = as_of or today()
    rules = repartition_if_needed(ALERT_RULES.read(spark, data_dir), "rule_id")
    return alerts.summarize_subscriber_alerts(
        rules, read_series(spark, data_dir, as_of)
    )


def due_notifications(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Return notifications for subscribers whose threshold is met by the change on ``as_of``."""
    as_of = as_of or today()
    latest_trend = get_latest_trend(RATE_LOADS.read(spark, data_dir), as_of)
    return alerts.get_due_notifications(ALERT_RULES.read(spark, data_dir), latest_trend)


def alert_contract_impact(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Compute the affected contract and exporter counts and the peso impact of each past alert."""
    as_of = as_of or today()
    contracts = CONTRACTS.read(spark, data_dir)
    return exposure.compute_alert_impact(
        alert_history(spark, data_dir, as_of), contracts
    )
