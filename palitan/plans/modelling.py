"""Plans for forecasts and other fitted models."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from palitan.clock import today
from palitan.models import (
    alert_risk,
    bands,
    basket,
    clusters,
    eras,
    forecast,
    garch,
    seasonal,
)
from palitan.plans.common import read_quotes, read_series
from palitan.plans.marts import volatility_mart
from palitan.sources.inputs import CONTRACTS


def rate_forecast(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Forecast each pair's rate for the next 30 days with a mean-reverting model."""
    as_of = as_of or today()
    models = forecast.fit_models(read_series(spark, data_dir, as_of), as_of)
    return forecast.forecast_rates(models, as_of)


def forecast_backtest(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Backtest the forecast at past month ends against a naive no-change baseline."""
    as_of = as_of or today()
    return forecast.backtest(read_series(spark, data_dir, as_of))


def contract_forecast_value(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Value each unpaid contract at the forecast rate for its due date."""
    as_of = as_of or today()
    models = forecast.fit_models(read_series(spark, data_dir, as_of), as_of)
    return forecast.forecast_contract_values(
        CONTRACTS.read(spark, data_dir), models, as_of
    )


def alert_risk_model(
    spark: SparkSession,
    data_dir: str,
    as_of: date | None = None,
    cutoff: date | None = None,
) -> DataFrame:
    """Predict the out-of-sample alert probability for each quote since ``cutoff``.

    ``cutoff`` defaults to the start of the previous quarter.
    """
    as_of = as_of or today()
    cutoff = cutoff or _quarter_start(_quarter_start(as_of) - timedelta(days=1))
    return alert_risk.predict_alert_risk(read_quotes(spark, data_dir, as_of), cutoff)


def garch_volatility(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Fit a GARCH model per pair and forecast volatility one quote ahead."""
    as_of = as_of or today()
    return garch.fit_garch_volatility(read_quotes(spark, data_dir, as_of))


def basket_weights(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Estimate the weights of the USD, EUR, JPY and GBP basket that each other currency tracks."""
    as_of = as_of or today()
    return basket.fit_basket_weights(read_quotes(spark, data_dir, as_of))


def cluster_pairs(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Cluster pairs into five risk profiles by move size, drift and alert frequency."""
    as_of = as_of or today()
    return clusters.cluster_profiles(
        clusters.build_risk_profiles(read_quotes(spark, data_dir, as_of))
    )


def learned_regimes(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Fit low, moderate and high volatility regimes separately for each pair."""
    as_of = as_of or today()
    return bands.fit_volatility_regimes(volatility_mart(spark, data_dir, as_of))


def level_shifts(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Detect level shifts that split each pair's monthly history into constant-level segments."""
    as_of = as_of or today()
    return eras.detect_level_shifts(read_series(spark, data_dir, as_of))


def seasonal_decomposition(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Decompose each pair's monthly rate into trend, annual seasonality and residual."""
    as_of = as_of or today()
    return seasonal.decompose_monthly_rates(read_series(spark, data_dir, as_of))


def _quarter_start(day: date) -> date:
    return date(day.year, day.month - (day.month - 1) % 3, 1)
