"""Plans for market analytics: rate moves, swings, volatility regimes and currency correlations."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from palitan.clock import today
from palitan.operators import comovement, moves, sketches, volatility
from palitan.plans.common import read_quotes, read_series
from palitan.plans.marts import volatility_mart
from palitan.sources.inputs import RATE_LOADS


def implied_dollar_rates(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Compute each currency's implied rate against the US dollar."""
    as_of = as_of or today()
    return moves.compute_implied_dollar_rates(read_series(spark, data_dir, as_of))


def top_daily_movers(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Return the five pairs with the largest absolute percent change on each day."""
    as_of = as_of or today()
    return moves.get_top_daily_movers(read_quotes(spark, data_dir, as_of))


def yearly_drawdown(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Compute the maximum drawdown per pair and year."""
    as_of = as_of or today()
    return moves.compute_yearly_drawdown(read_series(spark, data_dir, as_of))


def rate_swings(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Detect peaks and troughs using a 5% reversal threshold."""
    as_of = as_of or today()
    return moves.detect_rate_swings(read_quotes(spark, data_dir, as_of))


def regime_spells(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Return each pair's contiguous volatility regime periods and their durations."""
    as_of = as_of or today()
    return volatility.find_regime_periods(volatility_mart(spark, data_dir, as_of))


def ewma_volatility(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Compute the exponentially weighted volatility of returns, comparable across pairs."""
    as_of = as_of or today()
    return volatility.compute_ewma_volatility(read_quotes(spark, data_dir, as_of))


def approx_move_quantiles(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Estimate quantiles of absolute rate changes across all pairs for each year."""
    as_of = as_of or today()
    return sketches.estimate_move_quantiles(read_quotes(spark, data_dir, as_of))


def closest_moving_pairs(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Find each pair's three most correlated peers, using the past year's returns."""
    as_of = as_of or today()
    vectors = comovement.build_return_vectors(RATE_LOADS.read(spark, data_dir), as_of)
    return comovement.find_closest_peers(vectors)


def currency_blocs(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Group currencies into blocs, the connected components of the return correlation graph."""
    as_of = as_of or today()
    vectors = comovement.build_return_vectors(RATE_LOADS.read(spark, data_dir), as_of)
    return comovement.find_currency_blocs(vectors)
