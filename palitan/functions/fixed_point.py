"""Exact fixed-point arithmetic with four decimal places.

A *tick* is 0.0001. Representing rates as 64-bit tick counts allows fast, exact integer addition,
comparison and division. Each result is rounded only once, half away from zero.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr

TICKS_PER_UNIT = 10_000

# A ratio of 1 (100%) in ticks, where each tick is 0.0001%.
TICKS_PER_100_PERCENT = 100 * TICKS_PER_UNIT


def scalar_to_ticks(value: float) -> int:
    """Convert a Python scalar, such as a threshold, to ticks."""
    return round(value * TICKS_PER_UNIT)


def to_ticks(value: str) -> Column:
    """Convert a decimal with a scale of at most 4 to ticks."""
    return expr(f"CAST(({value}) * {TICKS_PER_UNIT} AS BIGINT)")


def from_ticks(ticks: str, precision: int = 12) -> Column:
    """Convert ticks to a decimal with scale 4."""
    return expr(f"CAST(({ticks}) * 0.0001BD AS DECIMAL({precision}, 4))")


def divide_rounded(numerator: str, denominator: str) -> Column:
    """Divide two integers and round to the nearest integer. The denominator must be positive."""
    return expr(_divide_rounded_sql(numerator, denominator))


def divide_ticks(ticks: str, divisor: str, precision: int = 12) -> Column:
    """Divide ``ticks`` by a positive integer ``divisor``, returning a decimal with scale 4."""
    return from_ticks(_divide_rounded_sql(ticks, divisor), precision)


def percent_change_ticks(new: str, old: str) -> Column:
    """Return the percent change between two rates. The inputs and the result are in ticks."""
    return divide_rounded(f"(({new}) - ({old})) * {TICKS_PER_100_PERCENT}", old)


def percent_change(new: str, old: str) -> Column:
    """Return the percent change between two rates given in ticks, as a decimal with scale 4."""
    return divide_ticks(
        f"(({new}) - ({old})) * {TICKS_PER_100_PERCENT}", old, precision=18
    )


def change_meets_threshold(new: str, old: str, threshold_pct: float) -> Column:
    """Check if the unrounded absolute percent change meets the threshold. Rates are in ticks."""
    return expr(
        f"abs(({new}) - ({old})) * {TICKS_PER_100_PERCENT} >= ({old}) * {scalar_to_ticks(threshold_pct)}"
    )


def from_millionths(millionths: str) -> Column:
    """Round a floating-point count of millionths half away from zero, then divide by 1e6."""
    return expr(f"CAST(({millionths}) + signum({millionths}) / 2 AS BIGINT) / 1e6")


def _divide_rounded_sql(numerator: str, denominator: str) -> str:
    rounding_offset = f"IF(({numerator}) < 0, -1, 1) * (({denominator}) div 2)"
    return f"(({numerator}) + {rounding_offset}) div ({denominator})"
