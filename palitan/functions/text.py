"""Clean and parse scraped text. Unparseable input yields null instead of raising an error.

The parsers return SQL expressions so that they can also be used inside SQL lambdas.
"""

import re
from decimal import ROUND_DOWN, Decimal
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import expr

from palitan.defaults import HOME_CURRENCY

# The characters with the Unicode property White_Space.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008"
    "\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)

MONTH_NAMES = (
    "JANUARY FEBRUARY MARCH APRIL MAY JUNE JULY AUGUST SEPTEMBER OCTOBER NOVEMBER DECEMBER"
).split()

_CLEAN_CODE = r"\A[A-Z/]*+\z"
_NUMERAL = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"
_SIMPLE_RATE = r"\A[1-9][0-9]{0,6}+\.[0-9]++\z"
_YEAR = r"\A0*+[0-9]{1,4}\z"
_ISO_DATE = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_DASHED_DATE = r"\A(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"
_SLASHED_DATE = r"\A([0-9]{1,2})/([0-9]{1,2})/((?!0000)[0-9]{4})\z"
_MONTH_NAME_DATE = r"\A([A-Za-z]++)\s++([0-9]{1,2}),\s++((?!0000)[0-9]{4})\z"

# The only long strings that can still parse are padded numbers and dates with extra whitespace.
_PADDED_NUMERAL = re.compile(r",*+\+?[0-9,]*+\.?[0-9,]*+(?:[eE],*+[+-]?[0-9,]++)?")
_SPACED_DATE = re.compile(r"([A-Za-z]{3,9})\s++([0-9]{1,2},)\s++([0-9]{4})", re.ASCII)


def clean_code(text: str) -> Column:
    """Normalize a currency code or pair by trimming whitespace and converting to uppercase."""
    return expr(parse_code(text))


def parse_code(text: str) -> str:
    """Return the SQL expression for :func:`clean_code`."""
    stripped = f"btrim({text}, '{WHITE_SPACE}')"
    # Initializing Unicode case mapping takes seconds per JVM, so avoid it for ASCII input.
    is_ascii = f"octet_length({stripped}) = length({stripped})"
    # Fast path: checking that a code is already normalized is much cheaper than normalizing it.
    return f"""CASE WHEN {text} RLIKE r'{_CLEAN_CODE}' THEN {text}
                    WHEN {is_ascii} THEN {_ascii_upper(stripped)} ELSE upper({stripped}) END"""


def is_pair(text: str) -> Column:
    """Check whether the text is three uppercase letters, a slash and the home currency."""
    return expr(rf"{text} RLIKE r'\A[A-Z]{{3}}/{HOME_CURRENCY}\z'")


def parse_rate(text: str) -> str:
    """Parse a positive ASCII number, rounding half away from zero to four decimal places."""
    # Range-check as a double first so that extreme exponents never reach the decimal cast.
    is_rate = f"{text} RLIKE r'{_NUMERAL}' AND try_cast({text} AS DOUBLE) BETWEEN 1e-5 AND 1e8"
    is_simple_rate = f"{text} RLIKE r'{_SIMPLE_RATE}'"
    return (
        f"IF({is_simple_rate} OR {is_rate}, try_cast({text} AS DECIMAL(12, 4)), NULL)"
    )


def parse_year(text: str) -> str:
    """Parse a string of ASCII digits as a year up to 9999."""
    return f"CASE WHEN {text} RLIKE r'{_YEAR}' THEN try_cast({text} AS INT) END"


def parse_iso_date(text: str) -> str:
    """Parse a valid date in strict ISO format, such as ``2024-03-05``."""
    return f"CASE WHEN {text} RLIKE r'{_ISO_DATE}' THEN try_cast({text} AS DATE) END"


def parse_page_date(text: str) -> str:
    """Parse a valid date like ``3/5/2024``, ``2024-3-5`` or ``March 5, 2024``, padded or not."""
    month_literals = ", ".join(f"'{name}'" for name in MONTH_NAMES)
    name = _ascii_upper(f"regexp_extract({text}, r'{_MONTH_NAME_DATE}', 1)")
    month = f"array_position(array({month_literals}), {name})"
    return f"""try_cast(CASE
        WHEN {text} RLIKE r'{_SLASHED_DATE}'
            THEN regexp_replace({text}, r'{_SLASHED_DATE}', '$3-$1-$2')
        WHEN {text} RLIKE r'{_DASHED_DATE}' THEN {text}
        WHEN {text} RLIKE r'{_MONTH_NAME_DATE}'
            THEN regexp_replace({text}, r'{_MONTH_NAME_DATE}', concat('$3-', {month}, '-$2'))
    END AS DATE)"""


def compact_span(text: str, start: int, end: int) -> str | None:
    """Shorten a long span to text that parses to the same value, or return None if unparseable."""
    if date_match := _SPACED_DATE.fullmatch(text, start, end):
        return " ".join(date_match.groups())
    if not _PADDED_NUMERAL.fullmatch(text, start, end):
        return None
    numeric_text = text[start:end].replace(",", "")
    try:
        is_in_range = 1e-5 <= float(numeric_text) <= 1e8
    except ValueError:
        return None
    if not is_in_range:
        return None
    if len(numeric_text) == end - start and numeric_text.isdigit():
        return numeric_text.lstrip("0")
    # Rounding to four decimal places depends only on the fifth, so later digits can be truncated.
    return str(Decimal(numeric_text).quantize(Decimal("1e-5"), ROUND_DOWN))


def _ascii_upper(text: str) -> str:
    return f"translate({text}, '{ascii_lowercase}', '{ascii_uppercase}')"
