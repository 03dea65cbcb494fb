"""DuckDB SQL for record validation and upserts into the raw tables."""

from palitan.plans.common_sql import CURRENT_RATES, round_double

_WHITESPACE_PATTERN = r"[\s\pZ\x0B\x85]+"


def _normalize_code_sql(column: str) -> str:
    return f"upper(regexp_replace({column}, '^{_WHITESPACE_PATTERN}|{_WHITESPACE_PATTERN}$', '', 'g'))"


def _validate_records_sql(table: str, rules: dict[str, tuple[str, str]]) -> str:
    """Return SQL that cleans and validates the records in ``table``.

    ``rules`` maps each column to a cleaning expression, aliased as ``c_<column>``, and a
    validation predicate.
    """
    cleaned_columns = ", ".join(
        f"{expr} AS c_{name}" for name, (expr, _) in rules.items()
    )
    reject_cases = " ".join(
        f"WHEN ({predicate}) IS NOT TRUE THEN '{name}'"
        for name, (_, predicate) in rules.items()
    )
    output_columns = ", ".join(
        f"if(reason IS NULL, c_{name}, NULL) AS {name}" for name in rules
    )
    return f"""
WITH cleaned AS (SELECT DISTINCT *, {cleaned_columns} FROM {table}),
judged AS (SELECT *, CASE {reject_cases} END AS reason FROM cleaned)
SELECT record_id, reason IS NULL AS is_valid, reason AS reject_reason, {output_columns}, received_at
FROM judged
"""


def _to_decimal_sql(column: str, precision: int) -> str:
    return f"TRY_CAST({round_double(column, 4)} AS DECIMAL({precision}, 4))"


def _latest_valid_sql(validated_sql: str, key_columns: str, value_columns: str) -> str:
    return f"""
SELECT {key_columns}, {value_columns}, source, received_at AS loaded_at FROM ({validated_sql}) WHERE is_valid
QUALIFY row_number() OVER (PARTITION BY {key_columns} ORDER BY received_at DESC, record_id DESC) = 1
"""


def _upsert_sql(existing_sql: str, incoming_sql: str, key_columns: str) -> str:
    return f"""
WITH incoming AS ({incoming_sql})
SELECT * FROM incoming UNION ALL SELECT s.* FROM ({existing_sql}) s ANTI JOIN incoming USING ({key_columns})
"""


_RATES = _validate_records_sql(
    "rate_records",
    {
        "rate_date": ("rate_date", "rate_date IS NOT NULL"),
        "currency_pair": (
            _normalize_code_sql("currency_pair"),
            "c_currency_pair SIMILAR TO '[A-Z]{3}/PHP'",
        ),
        "rate": (_to_decimal_sql("rate", 12), "c_rate > 0"),
        "source": ("source", "length(source) <= 50"),
    },
)
_CROSS_RATES = _validate_records_sql(
    "cross_records",
    {
        "rate_date": ("rate_date", "rate_date IS NOT NULL"),
        "base_currency": (
            _normalize_code_sql("base_currency"),
            "length(c_base_currency) = 3",
        ),
        "php_rate": (_to_decimal_sql("php_rate", 12), "c_php_rate > 0"),
        "source": ("coalesce(source, 'bsp_table13')", "length(c_source) <= 50"),
    },
)
_CPI = _validate_records_sql(
    "cpi_records",
    {
        "period_date": ("period_date", "period_date IS NOT NULL"),
        "cpi_index": (_to_decimal_sql("cpi_index", 10), "c_cpi_index > 0"),
        "inflation_pct": (
            _to_decimal_sql("inflation_pct", 8),
            "inflation_pct IS NULL OR c_inflation_pct IS NOT NULL",
        ),
        "source": ("coalesce(source, 'psa_openstat')", "length(c_source) <= 50"),
    },
)

RATE_VERDICTS = f"SELECT * EXCLUDE (received_at) FROM ({_RATES})"
CROSS_RATE_VERDICTS = f"SELECT * EXCLUDE (received_at) FROM ({_CROSS_RATES})"
CPI_VERDICTS = f"SELECT * EXCLUDE (received_at) FROM ({_CPI})"

LAST_ACCEPTED_RATES = _latest_valid_sql(_RATES, "rate_date, currency_pair", "rate")

LOADED_RATES = _upsert_sql(
    CURRENT_RATES, LAST_ACCEPTED_RATES, "rate_date, currency_pair"
)

LOADED_CROSS_RATES = _upsert_sql(
    "FROM cross_rates",
    _latest_valid_sql(_CROSS_RATES, "rate_date, base_currency", "php_rate"),
    "rate_date, base_currency",
)

LOADED_CPI = _upsert_sql(
    "FROM cpi_monthly",
    f"""
SELECT period_date, n.cpi_index, n.inflation_pct,
       coalesce(s.source, f.source) AS source, n.loaded_at
FROM ({_latest_valid_sql(_CPI, "period_date", "cpi_index, inflation_pct")}) n
JOIN (SELECT period_date, first(source ORDER BY received_at, record_id) AS source
      FROM ({_CPI}) WHERE is_valid GROUP BY period_date) f USING (period_date)
LEFT JOIN cpi_monthly s USING (period_date)
""",
    "period_date",
)
