"""Default as-of date for plans and commands."""

from datetime import UTC, date, datetime

_fixed_day: date | None = None


def today() -> date:
    """Return the current UTC date, or the date set by :func:`override_today`."""
    return _fixed_day or datetime.now(UTC).date()


def override_today(day: date | None) -> None:
    """Override today's date in this process to reproduce results for ``day``. None resets it."""
    global _fixed_day
    _fixed_day = day
