"""Shared fragments of the DuckDB reference queries that the plans are tested against.

The SQL favours simplicity over speed and shares no logic with the Spark code. It reads views
named after the input tables. DuckDB divides decimals in floating point, so exact results are
computed with 128-bit integers in units of 0.0001.
"""

# The fixed as-of date for the reference queries.
TODAY = "DATE '2025-10-15'"
BY_DATE = "PARTITION BY currency_pair ORDER BY rate_date"
MONTH = "date_trunc('month', rate_date)::DATE"


def units(decimal_expr: str) -> str:
    """Return SQL that converts a decimal to integer units of 0.0001."""
    return f"(({decimal_expr})::DECIMAL(30, 4) * 10000)::HUGEINT"


def divide_rounded(numerator: str, denominator: str) -> str:
    """Return SQL that divides two integers, rounding half away from zero."""
    magnitude = f"(2 * abs({numerator}) + {denominator}) // (2 * ({denominator}))"
    return f"(sign({numerator}) * ({magnitude}))"


def divide_to_decimal(
    numerator: str, denominator: str = "1", precision: int = 12
) -> str:
    """Return SQL that converts a rounded quotient in units of 0.0001 to a decimal."""
    return f"({divide_rounded(numerator, denominator)}::DECIMAL(30, 0) * 0.0001)::DECIMAL({precision}, 4)"


def percent_change(new: str, old: str) -> str:
    """Return SQL for the percent change between two integers, to four decimal places."""
    return divide_to_decimal(f"({new} - {old}) * 1000000", old, 18)


def round_double(double_expr: str, scale: int) -> str:
    """Return SQL that rounds a double's shortest decimal form; null if non-finite or too large."""
    return f"round(TRY_CAST(({double_expr})::VARCHAR AS DECIMAL(38, 22)), {scale})"


def trailing_window(n: int) -> str:
    """Return the window specification for a pair's last ``n`` rows, including the current row."""
    return f"({BY_DATE} ROWS {n - 1} PRECEDING)"


CURRENT_RATES = """
SELECT * FROM fx_daily WHERE rate > 0
QUALIFY row_number() OVER (
    PARTITION BY rate_date, currency_pair
    ORDER BY loaded_at DESC NULLS LAST, rate DESC, source DESC) = 1
"""


def quotes_sql(rates_query: str) -> str:
    """Return SQL for quotes through ``TODAY``, with the rate ``u`` and previous rate ``p``.

    Both are in units of 0.0001. ``rates_query`` must return one row per pair and date.
    """
    return f"""
SELECT *, lag(u) OVER ({BY_DATE}) AS p
FROM (SELECT *, {units("rate")} AS u FROM ({rates_query}) WHERE rate_date <= {TODAY})
"""


def daily_series_sql(rates_query: str) -> str:
    """Return SQL that forward-fills rates to each calendar day with an as-of join.

    Includes ``u`` and the previous day's ``p``. ``rates_query`` must return one row per pair and
    date.
    """
    return f"""
WITH quotes AS MATERIALIZED ({quotes_sql(rates_query)}),
calendar AS (
    SELECT currency_pair,
           unnest(generate_series(min(rate_date), {TODAY}, INTERVAL 1 DAY))::DATE AS rate_date
    FROM quotes GROUP BY currency_pair)
SELECT *, lag(u) OVER ({BY_DATE}) AS p FROM (
    SELECT c.rate_date, c.currency_pair, q.rate, q.u, q.rate_date < c.rate_date AS is_filled,
           if(q.rate_date < c.rate_date, 'forward_fill', q.source) AS source
    FROM calendar c
    ASOF JOIN quotes q ON c.currency_pair = q.currency_pair AND c.rate_date >= q.rate_date)
"""


QUOTES = quotes_sql(CURRENT_RATES)
SERIES = daily_series_sql(CURRENT_RATES)
