"""Peso valuation and FX risk of export contracts."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from palitan.clock import today
from palitan.operators import exposure, sketches, valuation
from palitan.operators.trend import get_latest_trend
from palitan.plans.common import read_series
from palitan.runtime import repartition_if_needed
from palitan.sources.inputs import CONTRACTS, RATE_LOADS


def contract_valuation(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Value each contract at the current rate, 30-day mean and year-to-date low and high."""
    as_of = as_of or today()
    contracts = CONTRACTS.read(spark, data_dir).select(
        "contract_id", "currency_pair", "amount"
    )
    latest_trend = get_latest_trend(RATE_LOADS.read(spark, data_dir), as_of)
    return valuation.with_current_values(contracts, latest_trend).drop("amount")


def contract_historical_value(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Value each contract at its signing-date and due-date rates and compute the FX gain."""
    as_of = as_of or today()
    history = valuation.RateHistory(read_series(spark, data_dir, as_of))
    return valuation.compute_historical_values(
        CONTRACTS.read(spark, data_dir), history, as_of
    )


def contract_margin_erosion(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Compute each contract's margin erosion from rate changes while it was open."""
    as_of = as_of or today()
    history = valuation.RateHistory(read_series(spark, data_dir, as_of))
    contracts = repartition_if_needed(CONTRACTS.read(spark, data_dir), "contract_id")
    return valuation.compute_margin_erosion(contracts, history, as_of)


def contract_break_even(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Compute how far the rate can fall before each open contract reaches break-even."""
    as_of = as_of or today()
    latest_trend = get_latest_trend(RATE_LOADS.read(spark, data_dir), as_of)
    return exposure.break_even(CONTRACTS.read(spark, data_dir), latest_trend, as_of)


def exporter_exposure(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Compute each exporter's open exposure in pesos and the pair with the largest share."""
    as_of = as_of or today()
    latest_trend = get_latest_trend(RATE_LOADS.read(spark, data_dir), as_of)
    return exposure.compute_exporter_exposure(
        CONTRACTS.read(spark, data_dir), latest_trend, as_of
    )


def exporter_monthly_revaluation(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Revalue each exporter's contracts at month end, with realised and unrealised FX gains."""
    as_of = as_of or today()
    series = read_series(spark, data_dir, as_of)
    return valuation.compute_monthly_revaluation(
        CONTRACTS.read(spark, data_dir), series, as_of
    )


def exporter_value_at_risk(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Compute 30-day value at risk for each exporter's open contracts from the past year's rates."""
    as_of = as_of or today()
    contracts = CONTRACTS.read(spark, data_dir)
    loads = RATE_LOADS.read(spark, data_dir)
    return exposure.compute_value_at_risk(contracts, loads, as_of)


def approx_contract_quantiles(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Estimate quantiles of contract values in pesos, per pair and across all contracts."""
    as_of = as_of or today()
    return sketches.estimate_contract_quantiles(
        contract_valuation(spark, data_dir, as_of)
    )
