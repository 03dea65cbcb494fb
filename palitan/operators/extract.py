"""Extract rate records from landed HTML pages and JSON payloads.

Every kind of document is parsed into rows of strings, where the first cell is a label and the
following cells are rates. Kinds differ only in their row filter and the meaning of the label, so
any mix of them is extracted in a single scan. Bodies are parsed map-side and never shuffled:
redelivered documents are deduplicated afterwards, on the much smaller extracted records.
"""

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    expr,
    posexplode,
    posexplode_outer,
    when,
)

from palitan import defaults
from palitan.functions import html, payloads
from palitan.functions.dates import utc_date
from palitan.functions.text import (
    clean_code,
    is_pair,
    parse_code,
    parse_iso_date,
    parse_page_date,
    parse_rate,
    parse_year,
)
from palitan.operators.lookup import Lookup

# Values of a document's ``kind``.
DAILY_PAGE = "daily_html"
MONTHLY_PAGE = "monthly_html"
CROSS_PAGE = "cross_html"
LATEST_PAYLOAD = "latest_json"
HISTORY_PAYLOAD = "history_json"

PAGES = (DAILY_PAGE, MONTHLY_PAGE, CROSS_PAGE)
SCHEDULED_KINDS = (*PAGES, LATEST_PAYLOAD)
ALL_KINDS = (*SCHEDULED_KINDS, HISTORY_PAYLOAD)

# Columns that define the load order, used for last-write-wins deduplication per key.
LOAD_ORDER = ("run_id", "step", "doc_id", "row_pos")

# Cell values that mark an unpublished rate.
PLACEHOLDERS = ("", "-", "\N{EN DASH}", "\N{EM DASH}")

_PAYLOAD_READERS = {
    LATEST_PAYLOAD: payloads.latest_rows,
    HISTORY_PAYLOAD: payloads.history_rows,
}
_DOCUMENT_COLUMNS = ("doc_id", "run_id", "kind", "fetched_at")
_ROWS = pa.list_(pa.list_(pa.string()))
# Small batches limit GC overhead: Python rescans every parsed row until it is converted to Arrow.
_PARSE_BATCH_SIZE = 128


class _DocumentLayout(NamedTuple):
    """Per-kind rules for building records from a row's ``label`` and each following ``cell``.

    ``numeral`` is the string to parse as the rate. ``holds_rates`` is a SQL predicate on a ``row``
    struct with the fields ``row_pos`` and ``cells``.
    """

    source: str
    rate_date: Column
    symbol: Column
    numeral: Column
    holds_rates: str = "true"
    n_rates: int = 1
    step: int = 1


def extract_table_rows(documents: DataFrame) -> DataFrame:
    """Extract every HTML page's table rows with full cell text, deduplicating redeliveries."""

    @arrow_udf("array<array<string>>")
    def parse_pages(pages: pa.Array) -> pa.Array:
        return pa.array(
            [html.read_table_rows(page or "") for page in pages.to_pylist()], _ROWS
        )

    rows = posexplode(parse_pages("body")).alias("row_pos", "cells")
    return documents.filter(_is_kind(*PAGES)).select("doc_id", rows).distinct()


def extract_records(
    documents: DataFrame,
    kinds: Sequence[str],
    first_year: int = defaults.FIRST_HISTORY_YEAR,
    cross_currencies: Sequence[str] = defaults.CROSS_CURRENCIES,
) -> DataFrame:
    """Extract one record per expected rate cell, setting ``reject_reason`` on invalid records.

    ``symbol`` is the pair, or the currency on a cross page. Only the first valid row of a daily
    page is kept. Rejected records carry the raw ``label`` and ``cell`` and the first applicable
    reason: an invalid ``rate_date`` or ``currency_pair``, a ``missing_cell``, a ``placeholder`` or
    an invalid ``rate``.

    Every fetched document yields at least one record. A document with no cell to parse yields a
    single rejected record with a null position: ``unreadable_body`` if it has no table rows or is
    not one complete JSON object, otherwise ``no_usable_rows``.
    """
    layouts = {kind: _get_layout(kind, first_year, cross_currencies) for kind in kinds}

    def get_layout_column(field: str) -> Column:
        cases = (
            when(_is_kind(kind), getattr(layout, field))
            for kind, layout in layouts.items()
        )
        return coalesce(*cases)

    rate_cells = posexplode_outer(F.slice("cells", 2, get_layout_column("n_rates")))
    cells = _extract_rate_rows(documents, layouts).select(
        "*", expr("get(cells, 0) AS label"), rate_cells.alias("cell_pos", "cell")
    )
    with_fields = cells.withColumns(
        {
            field: get_layout_column(field)
            for field in ("rate_date", "symbol", "numeral")
        }
    )
    parsed = with_fields.withColumn("rate", expr(parse_rate("numeral")))
    reject_reason = f"""CASE WHEN NOT is_readable THEN 'unreadable_body'
                             WHEN row_pos IS NULL THEN 'no_usable_rows'
                             WHEN rate_date IS NULL THEN 'rate_date'
                             WHEN symbol IS NULL THEN 'currency_pair'
                             WHEN cell IS NULL THEN 'missing_cell'
                             WHEN cell IN {PLACEHOLDERS} THEN 'placeholder'
                             WHEN rate IS NULL OR rate = 0 THEN 'rate' END"""
    records = _deduplicate_records(
        parsed.withColumn("reject_reason", expr(reject_reason))
    )
    return records.withColumns(
        {field: get_layout_column(field) for field in ("source", "step")}
    )


def valid_records(records: DataFrame) -> DataFrame:
    """Return the extracted records that passed validation."""
    return records.filter("reject_reason IS NULL")


def rejected_records(records: DataFrame) -> DataFrame:
    """Return the extracted records that failed validation."""
    return records.filter("reject_reason IS NOT NULL")


def submitted_records(records: DataFrame) -> DataFrame:
    """Return the valid records, excluding redundant fallback quotes.

    A daily page's quote, even a stale one, suppresses the fallback for the same run and pair.
    ``records`` is scanned more than once, so it should be materialized or cached.
    """
    valid = valid_records(records)
    join_key = ["run_id", "symbol"]
    is_fallback = _is_kind(LATEST_PAYLOAD)
    daily_keys = valid.filter(_is_kind(DAILY_PAGE)).select(*join_key).distinct()
    required_fallbacks = Lookup(daily_keys, join_key).join(
        valid.filter(is_fallback), "left_anti"
    )
    return valid.filter(~is_fallback).unionByName(required_fallbacks)


def summarize_runs(documents: DataFrame) -> DataFrame:
    """Count each run's documents, failed fetches and records submitted per step."""
    per_symbol = (
        valid_records(extract_records(documents, SCHEDULED_KINDS))
        .groupBy("run_id", "symbol")
        .agg(
            *(expr(f"count_if(kind = '{kind}') AS {kind}") for kind in SCHEDULED_KINDS)
        )
        .selectExpr(
            "run_id",
            f"{DAILY_PAGE} AS n_daily",
            f"IF({DAILY_PAGE} = 0, {LATEST_PAYLOAD}, 0) AS n_fallback",
            f"{MONTHLY_PAGE} AS n_monthly",
            f"{CROSS_PAGE} AS n_cross",
        )
    )
    fetches = (
        documents.selectExpr("doc_id", "run_id", "IF(body IS NULL, 1, 0) AS n_failed")
        .distinct()
        .selectExpr("run_id", "1 AS n_docs", "n_failed")
    )
    counts = fetches.unionByName(per_symbol, allowMissingColumns=True)
    totals = counts.groupBy("run_id").agg(
        *(expr(f"coalesce(sum({name}), 0) AS {name}") for name in counts.columns[1:])
    )
    return totals.selectExpr(
        "*", "n_daily + n_fallback + n_monthly + n_cross AS n_submitted"
    )


def count_outcomes_by_kind(documents: DataFrame) -> DataFrame:
    """Count documents and extracted records per kind and ``outcome``.

    The outcome is ``accepted`` or a reject reason. A document can have multiple outcomes.
    """
    outcome = expr("coalesce(reject_reason, 'accepted') AS outcome")
    per_document = (
        extract_records(documents, ALL_KINDS).groupBy("kind", outcome, "doc_id").count()
    )
    return per_document.groupBy("kind", "outcome").agg(
        expr("count(*) AS n_docs"),
        expr("sum(count) AS n_records"),
        expr("max(doc_id) AS last_doc_id"),
    )


def _is_kind(*kinds: str) -> Column:
    return expr(f"kind IN ({', '.join(map(repr, kinds))})")


def _get_layout(
    kind: str, first_year: int, cross_currencies: Sequence[str]
) -> _DocumentLayout:
    pair = col("currency_pair")
    label = "get(row.cells, 0)"
    if kind in _PAYLOAD_READERS:
        rate_date = expr(parse_iso_date("label"))
        rate_text = col("cell")
        return _DocumentLayout(defaults.FALLBACK_SOURCE, rate_date, pair, rate_text)

    rate_text = expr("replace(cell, ',', '')")
    if kind == DAILY_PAGE:
        # Skip single-cell rows as notes, unless the cell is a date (a quote with a missing rate).
        is_quote = f"size(row.cells) > 1 OR {parse_page_date(label)} IS NOT NULL"
        rate_date = expr(parse_page_date("label"))
        is_data_row = f"row.row_pos > 0 AND ({is_quote})"
        return _DocumentLayout(
            defaults.DAILY_PAGE_SOURCE, rate_date, pair, rate_text, is_data_row
        )
    if kind == MONTHLY_PAGE:
        month = expr(f"make_date({parse_year('label')}, coalesce(cell_pos, 0) + 1, 1)")
        is_year_in_range = f"{parse_year(label)} >= {first_year}"
        return _DocumentLayout(
            defaults.MONTHLY_PAGE_SOURCE,
            month,
            pair,
            rate_text,
            is_year_in_range,
            n_rates=12,
            step=2,
        )
    if kind == CROSS_PAGE:
        codes = ", ".join(map(repr, cross_currencies))
        is_tracked = f"length({label}) <= 3 AND array_contains(array({codes}), {parse_code(label)})"
        rate_date = utc_date("fetched_at")
        return _DocumentLayout(
            defaults.CROSS_PAGE_SOURCE,
            rate_date,
            clean_code("label"),
            rate_text,
            is_tracked,
        )
    raise ValueError(f"unknown kind of document {kind!r}")


def _extract_rate_rows(
    documents: DataFrame, layouts: dict[str, _DocumentLayout]
) -> DataFrame:
    """Extract each document's candidate rate rows, or one row of nulls if it has none."""
    parsers = {
        kind: _PAYLOAD_READERS.get(kind)
        or partial(_read_leading_cells, n_cells=1 + layout.n_rates)
        for kind, layout in layouts.items()
    }

    @arrow_udf("array<array<string>>")
    def parse_bodies(kinds: pa.Array, bodies: pa.Array) -> pa.Array:
        chunks = [pa.array([], _ROWS)]
        for start in range(0, len(bodies), _PARSE_BATCH_SIZE):
            batch_columns = (c.slice(start, _PARSE_BATCH_SIZE) for c in (kinds, bodies))
            batch = zip(
                *(column.to_numpy(zero_copy_only=False) for column in batch_columns)
            )
            chunks.append(
                pa.array([parsers[kind](body) for kind, body in batch], _ROWS)
            )
        return pa.concat_arrays(chunks)

    when_clauses = " ".join(
        f"WHEN '{kind}' THEN {layout.holds_rates}" for kind, layout in layouts.items()
    )
    indexed_rows_sql = "transform(rows, (cells, row_pos) -> struct(row_pos, cells))"
    return (
        documents.filter(_is_kind(*layouts) & col("body").isNotNull())
        .select(
            *_DOCUMENT_COLUMNS,
            clean_code("currency_pair").alias("currency_pair"),
            parse_bodies("kind", "body").alias("rows"),
        )
        .withColumn(
            "currency_pair", when(is_pair("currency_pair"), col("currency_pair"))
        )
        .selectExpr(
            "* EXCEPT (rows)",
            "rows IS NOT NULL AS is_readable",
            f"inline_outer(filter({indexed_rows_sql}, row -> CASE kind {when_clauses} END))",
        )
    )


def _read_leading_cells(page: str, n_cells: int) -> list[list[str]] | None:
    return html.read_leading_cells(page, n_cells) or None


def _deduplicate_records(records: DataFrame) -> DataFrame:
    """Deduplicate records, keeping only the first valid row of each daily page.

    Only rejected records retain their raw ``label`` and ``cell``. The aggregation buffers are
    fixed-width, so Spark uses hash aggregation instead of sort aggregation.
    """
    raw_columns = (
        expr(f"IF(reject_reason IS NULL, NULL, {c}) AS {c}") for c in ("label", "cell")
    )
    row_key = expr(
        f"IF(kind = '{DAILY_PAGE}' AND reject_reason IS NULL, NULL, row_pos) AS slot"
    )
    deduplicated = records.groupBy(
        *_DOCUMENT_COLUMNS, row_key, "cell_pos", "symbol", "reject_reason", *raw_columns
    ).agg(
        expr("min(row_pos) AS row_pos"),
        expr("min_by(rate_date, row_pos) AS rate_date"),
        expr("min_by(rate, row_pos) AS rate"),
    )
    return deduplicated.drop("slot")
