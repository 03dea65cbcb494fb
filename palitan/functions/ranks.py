"""SQL expressions that encode load precedence as a single numeric rank.

A rank packs the date, the load time and the rate into the digits of one decimal, in that order.
Unlike a struct, a decimal fits in a hash aggregation buffer, which avoids sorting the load log.
"""

# Exclusive upper bounds on the rate and on the range of load times in microseconds, respectively.
_RATE_MULTIPLIER = 10**8
_DATE_MULTIPLIER = 10**18

# Null load times sort first.
_LOAD_TIME = f"greatest(unix_micros(loaded_at), {-_DATE_MULTIPLIER // 2})"


def _build_rank_sql(sort_key: str) -> str:
    return f"CAST(CAST({sort_key} AS DECIMAL(25, 0)) * {_RATE_MULTIPLIER} AS DECIMAL(33, 0)) + rate"


# Within a date, the latest load ranks highest, with ties broken by the higher rate.
RANK_WITHIN_DATE = _build_rank_sql(_LOAD_TIME)

# Across dates, the rate date takes precedence over load time and rate.
RANK_BY_DATE = _build_rank_sql(
    f"unix_date(rate_date) * {_DATE_MULTIPLIER}BD + {_LOAD_TIME}"
)


def decode_rate_from_rank(rank: str) -> str:
    """Extract the rate from the low-order digits of a rank."""
    return f"CAST(pmod({rank}, {_RATE_MULTIPLIER}) AS DECIMAL(12, 4))"
