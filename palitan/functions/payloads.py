"""Extract dates and rates from the fallback source's JSON payloads.

Spark's built-in JSON functions accept trailing text, cannot distinguish an object from a string
containing one, and reject the entire body over one long number or deeply nested value. Payloads
are therefore parsed in Python, in the same Arrow batches as the HTML pages. Numbers are kept as
raw strings.
"""

import json
import re
from functools import partial

from palitan.defaults import HOME_CURRENCY

_decode = partial(json.loads, parse_float=str, parse_int=str, parse_constant=str)

# Matches a bracket, or everything up to the next bracket outside a string literal.
_BRACKET_OR_CONTENT = re.compile(
    r'[][{}]|(?:[^][{}"]++|"(?:[^"\\]++|\\.)*+"?)++', re.DOTALL
)
# Maximum nesting depth at which a date or rate can appear.
_MAX_PARSE_DEPTH = 3

Rows = list[list[str | None]]


def latest_rows(body: str) -> Rows | None:
    """Parse a single-quote payload into one [date, rate] row, or None if it is not an object."""
    payload = _parse_json_object(body)
    if payload is None:
        return None
    if "date" not in payload and "rates" not in payload:
        return []
    return [[_to_raw_text(payload.get("date")), _get_home_rate(payload.get("rates"))]]


def history_rows(body: str) -> Rows | None:
    """Parse a history payload into one [date, rate] row per entry, or None if it is not an object.

    A duplicate date keeps the position of its first occurrence and the value of its last.
    """
    payload = _parse_json_object(body)
    if payload is None:
        return None
    entries = _dict_or_empty(payload.get("rates")).items()
    return [
        [_to_raw_text(rate_date), _get_home_rate(rates)] for rate_date, rates in entries
    ]


def _parse_json_object(body: str) -> dict | None:
    try:
        try:
            value = _decode(body)
        except RecursionError:
            value = _decode(_prune_nested_values(body))
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def _prune_nested_values(body: str) -> str:
    """Empty any arrays and objects deeper than ``_MAX_PARSE_DEPTH``, validating them bottom-up."""
    stack: list[list[str]] = [[]]
    for token in _BRACKET_OR_CONTENT.findall(body):
        if token in ("[", "{"):
            stack.append([])
        stack[-1].append(token)
        if token in ("]", "}") and len(stack) > 1:
            value = "".join(stack.pop())
            exceeds_max_depth = len(stack) > _MAX_PARSE_DEPTH
            stack[-1].append(
                json.dumps(type(_decode(value))()) if exceeds_max_depth else value
            )
    if len(stack) > 1:
        raise ValueError("a bracket is never closed")
    return "".join(stack[0])


def _dict_or_empty(value: object) -> dict:
    return value if isinstance(value, dict) else {}


def _get_home_rate(rates: object) -> str | None:
    return _to_raw_text(_dict_or_empty(rates).get(HOME_CURRENCY))


def _to_raw_text(value: object) -> str | None:
    """Return the raw text of a number or string, or a placeholder for other non-null values."""
    if isinstance(value, str):
        # A JSON escape can produce a lone surrogate, which cannot be encoded as UTF-8.
        return value if value.isascii() else value.encode(errors="replace").decode()
    if isinstance(value, bool):
        return json.dumps(value)
    return {list: "[…]", dict: "{…}"}.get(type(value))
