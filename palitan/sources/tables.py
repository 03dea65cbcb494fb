"""Definitions of the warehouse tables managed by the jobs."""

from dataclasses import dataclass, replace

from palitan.defaults import FIRST_HISTORY_YEAR
from palitan.operators.merge import RUNNER_UP
from palitan.sources import inputs

# Partition expression for tables that are always rewritten in full.
SINGLE_PARTITION = "0"


@dataclass(frozen=True)
class Table:
    """A warehouse table with one row per ``key``.

    ``partition`` is a SQL expression that maps all rows with the same key to one small integer.
    ``origin`` declares lineage columns that record the source of a merged row and are hidden from
    normal reads. An upsert preserves the original values of the ``keep_first`` columns. Files are
    sorted by ``file_order``, which enables data skipping for filters on those columns.
    """

    name: str
    schema: str
    key: tuple[str, ...]
    partition: str = SINGLE_PARTITION
    origin: tuple[str, ...] = ()
    keep_first: tuple[str, ...] = ()
    file_order: tuple[str, ...] = ()

    def with_columns(self, *columns: str) -> "Table":
        """Return a copy of this table definition with ``columns`` appended to the schema."""
        return replace(self, schema=", ".join([self.schema, *columns]))


PAIR_BUCKETS = 4

_PAIR_DATE_KEY = ("rate_date", "currency_pair")
_PARTITION_BY_YEAR = "year(rate_date)"
# No source has data before FIRST_HISTORY_YEAR, so earlier years share a partition.
_PARTITION_BY_HALF_YEAR = f"""IF(year(rate_date) < {FIRST_HISTORY_YEAR}, {FIRST_HISTORY_YEAR}0,
                       10 * year(rate_date) + IF(month(rate_date) <= 6, 1, 2))"""
_PARTITION_BY_PAIR = f"pmod(hash(currency_pair), {PAIR_BUCKETS})"
# A typical batch has recent dates for many pairs, plus the full first-of-month history for a few
# (from their monthly pages). Partitioned separately, each touches only a small part of the table.
_PARTITION_BY_PAIR_OR_HALF_YEAR = (
    f"IF(day(rate_date) = 1, {_PARTITION_BY_PAIR}, {_PARTITION_BY_HALF_YEAR})"
)

_RECORD_LINEAGE_COLUMNS = ("record_id bigint",)
_DOCUMENT_LINEAGE_COLUMNS = (
    "run_id bigint",
    "step int",
    "doc_id bigint",
    "row_pos int",
)


def _build_combined_lineage_columns(schema: str) -> tuple[str, ...]:
    """Return the record and document lineage columns, plus a struct for the runner-up row."""
    columns = _RECORD_LINEAGE_COLUMNS + _DOCUMENT_LINEAGE_COLUMNS
    return (*columns, f"{RUNNER_UP} struct<{', '.join([schema, *columns])}>")


RATES = Table(
    "fx_daily",
    inputs.RATE_LOADS.schema,
    _PAIR_DATE_KEY,
    _PARTITION_BY_PAIR_OR_HALF_YEAR,
    origin=_build_combined_lineage_columns(inputs.RATE_LOADS.schema),
)
CROSS_RATES = Table(
    "cross_rates",
    inputs.CROSS_RATES.schema,
    ("rate_date", "base_currency"),
    _PARTITION_BY_HALF_YEAR,
    origin=_build_combined_lineage_columns(inputs.CROSS_RATES.schema),
)
HOME_CPI = Table(
    "cpi_monthly",
    inputs.HOME_CPI.schema,
    ("period_date",),
    origin=_RECORD_LINEAGE_COLUMNS,
    keep_first=("source",),
)
RAW_TABLES = (RATES, CROSS_RATES, HOME_CPI)


def _build_rejects_table(source: inputs.InputTable) -> Table:
    schema = f"{source.schema}, reject_reason string"
    key = ("record_id",)
    return Table(
        f"rejected_{source.name}", schema, key, "year(received_at)", file_order=key
    )


REJECTED_RATES = _build_rejects_table(inputs.RATE_RECORDS)
REJECTED_CROSS_RATES = _build_rejects_table(inputs.CROSS_RECORDS)
REJECTED_CPI = _build_rejects_table(inputs.CPI_RECORDS)
REJECTED_CELLS = Table(
    "rejected_cells",
    "doc_id bigint, row_pos int, cell_pos int, run_id bigint, kind string, fetched_at timestamp,"
    " label string, cell string, reject_reason string",
    ("doc_id", "row_pos", "cell_pos"),
    "year(fetched_at)",
    file_order=("doc_id",),
)

TREND_MART = Table(
    "trend_mart",
    "currency_pair string, rate_date date, rate decimal(12,4), avg_7d decimal(12,4),"
    " avg_30d decimal(12,4), avg_90d decimal(12,4), ytd_low decimal(12,4), ytd_high decimal(12,4),"
    " daily_change_pct decimal(18,4), change_7d_pct decimal(18,4), change_30d_pct decimal(18,4),"
    " change_90d_pct decimal(18,4), year int, month int",
    _PAIR_DATE_KEY,
    _PARTITION_BY_YEAR,
    file_order=("currency_pair", "rate_date"),
)
VOLATILITY_MART = Table(
    "volatility_mart",
    "currency_pair string, rate_date date, rate decimal(12,4), vol_30d double, vol_7d double,"
    " annualized_vol double, vol_regime string, log_return double",
    _PAIR_DATE_KEY,
    _PARTITION_BY_YEAR,
    file_order=("currency_pair", "rate_date"),
)
# A month with two CPI values yields two rows, so this mart has no key and is always overwritten.
REAL_RATE_MART = Table(
    "real_rate_mart",
    "currency_pair string, month date, nominal_rate decimal(12,4), real_rate decimal(18,4),"
    " inflation_gap decimal(18,4), cpi_index decimal(10,4), inflation_pct decimal(8,4)",
    key=(),
    origin=("period_date date",),
    file_order=("currency_pair", "month"),
)
MARTS = (TREND_MART, VOLATILITY_MART, REAL_RATE_MART)

ALERTS = Table(
    "alerts",
    "currency_pair string, rate_date date, triggered boolean, today_rate double,"
    " yesterday_rate double, change_pct double, message string",
    _PAIR_DATE_KEY,
    _PARTITION_BY_PAIR_OR_HALF_YEAR,
)
CARD_QUOTES = Table(
    "card_quotes",
    "slot date, currency_pair string, rate_date date, rate decimal(12,4), loaded_at timestamp",
    ("slot", "currency_pair"),
    _PARTITION_BY_PAIR,
)
CARDS = Table(
    "cards",
    "currency_pair string, rate_date date, rate decimal(12,4), daily_change_pct decimal(18,4),"
    " avg_30d decimal(12,4), ytd_low decimal(12,4), ytd_high decimal(12,4),"
    " change_30d_pct decimal(18,4)",
    ("currency_pair",),
    _PARTITION_BY_PAIR,
)
BOOKINGS = Table(
    "bookings",
    "currency_pair string, month date, n_contracts bigint, n_unpriced bigint,"
    " booked_php decimal(38,2)",
    ("month", "currency_pair"),
)

FETCH_LOG = Table(
    "fetch_log",
    "doc_id bigint, kind string, fetch_date date, body_bytes bigint",
    ("fetch_date", "doc_id"),
    "year(fetch_date)",
    file_order=("fetch_date",),
)
FETCH_HEALTH = Table(
    "fetch_health",
    "kind string, fetch_date date, n_docs bigint, n_failed bigint, n_empty bigint,"
    " body_bytes bigint",
    ("fetch_date", "kind"),
)
FAILURE_LOG = Table(
    "failure_log",
    "doc_id bigint, kind string, currency_pair string, fetch_date date, fetched_at timestamp",
    ("fetch_date", "doc_id"),
    "year(fetch_date)",
    file_order=("fetch_date",),
)
FAILURE_DAYS = Table(
    "failure_days",
    "kind string, currency_pair string, fetch_date date, first_at timestamp, last_at timestamp,"
    " n_failures bigint",
    ("fetch_date", "kind", "currency_pair"),
)
OUTAGES = Table(
    "outages",
    "kind string, currency_pair string, first_failed_at timestamp, last_failed_at timestamp,"
    " n_failures bigint",
    ("kind", "currency_pair", "first_failed_at"),
)

# Append-only tables.
APPENDED_TABLES = (
    REJECTED_RATES,
    REJECTED_CROSS_RATES,
    REJECTED_CPI,
    REJECTED_CELLS,
    FETCH_LOG,
    FAILURE_LOG,
)
