"""Date expressions that do not depend on the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import expr

SECONDS_PER_DAY = 86_400


def date_sql(day: date) -> str:
    """Format a date as a SQL literal."""
    return f"DATE '{day.isoformat()}'"


def utc_date(timestamp: str) -> Column:
    """Return the UTC date of a timestamp."""
    epoch_day = f"floor(unix_seconds({timestamp}) / {SECONDS_PER_DAY})"
    return expr(f"date_from_unix_date(CAST({epoch_day} AS INT))")


def month_start(day: str) -> Column:
    """Truncate a date to the first day of its month, aliased as ``month``."""
    return expr(f"trunc({day}, 'month') AS month")


def count_weekdays(start_date: str, n_days: str) -> Column:
    """Count the weekdays (Monday to Friday) in ``n_days`` consecutive days from ``start_date``."""
    start = f"weekday({start_date})"
    end = f"({start} + ({n_days}))"
    return expr(f"{end} div 7 * 5 + least({end} % 7, 5) - least({start}, 5)")
