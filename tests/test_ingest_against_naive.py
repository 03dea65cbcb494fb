"""Compare the document plans with a reference ingest that processes one document at a time."""

from collections import Counter, defaultdict
from datetime import date

import pytest

from palitan.operators import extract
from palitan.plans import (
    alerts_sql,
    common_sql,
    contracts_sql,
    documents,
    loading,
    loading_sql,
    marts_sql,
    reports,
    reports_sql,
    streams,
)
from palitan.plans.common import read_corrupted_documents
from palitan.runtime import cached
from palitan.sources.inputs import CROSS_RATES, RATE_LOADS
from tests.support import naive_ingest
from tests.support.compare import DuckDbRunner, assert_same_rows, collect_sorted_tuples
from tests.support.rows import REPORT_DATE, make_arrow_table

FIELD_BY_COLUMN = {
    "currency_pair": "symbol",
    "base_currency": "symbol",
    "php_rate": "rate",
}
REJECT_COLUMNS = (
    "doc_id run_id fetched_at kind row_pos cell_pos label cell reject_reason".split()
)


@pytest.fixture(scope="session")
def docs(sql):
    return sql.dicts("SELECT DISTINCT * FROM landed_docs")


@pytest.fixture(scope="session")
def damaged(sql):
    return sql.dicts("SELECT DISTINCT * FROM damaged_docs")


@pytest.fixture(scope="session")
def ingested(docs):
    return naive_ingest.ingest_documents(docs)


@pytest.fixture(scope="session")
def stored(sql):
    queries = {"fx_daily": common_sql.CURRENT_RATES, "cross_rates": "FROM cross_rates"}
    tables = {
        name: [tuple(row.values()) for row in sql.dicts(q)]
        for name, q in queries.items()
    }
    return {name: {row[:2]: row[2:] for row in rows} for name, rows in tables.items()}


def assert_same_records(df, records):
    fields = [FIELD_BY_COLUMN.get(column, column) for column in df.columns]
    assert_same_rows(
        df, ([getattr(record, field) for field in fields] for record in records)
    )


def flatten_to_rows(table):
    return [(*key, *values) for key, values in table.items()]


def upsert_with_outcomes(existing, incoming):
    def get_outcome(key):
        return (
            "kept"
            if key not in incoming
            else "replaced" if key in existing else "inserted"
        )

    return [
        (*row, get_outcome(row[:2])) for row in flatten_to_rows(existing | incoming)
    ]


def test_html_table_rows(spark, data_dir, docs):
    expected = (
        (doc["doc_id"], row_pos, cells)
        for doc in docs
        if doc["kind"] in ("daily_html", "monthly_html", "cross_html")
        for row_pos, cells in enumerate(naive_ingest.table_rows(doc["body"] or ""))
    )
    assert_same_rows(documents.html_table_rows(spark, data_dir), expected)


@pytest.mark.parametrize(
    ("plan", "kind"),
    [
        (documents.extract_daily_quotes, "daily_html"),
        (documents.extract_monthly_history, "monthly_html"),
        (documents.extract_cross_rates, "cross_html"),
        (documents.extract_latest_json, "latest_json"),
        (documents.extract_history_json, "history_json"),
    ],
)
def test_extraction(spark, data_dir, docs, plan, kind):
    assert_same_records(
        plan(spark, data_dir), naive_ingest.extract_valid_records(docs, kind)
    )


def assert_same_rejects(df, docs):
    """Assert that rejected rows match the reference, allowing long cells to be abbreviated."""
    actual = {(r[0], r[4], r[5]): r for r in collect_sorted_tuples(df, *REJECT_COLUMNS)}
    expected = {(r[0], r[4], r[5]): r for r in naive_ingest.rejects(docs)}
    assert actual.keys() == expected.keys()
    for key, row in actual.items():
        for value, full_value in zip(row, expected[key], strict=True):
            assert (
                value == full_value
                or len(full_value) > 64
                and naive_ingest.is_abbreviation_of(value, full_value)
            )


def test_rejected_cells(spark, data_dir, docs):
    assert_same_rejects(documents.rejected_cells(spark, data_dir), docs)


def test_every_corrupted_document_yields_record_or_reject_reason(
    spark, data_dir, damaged
):
    records = extract.extract_records(
        read_corrupted_documents(spark, data_dir), extract.ALL_KINDS
    )
    fetched_docs = [
        d for d in damaged if d["body"] is not None and d["kind"] in extract.ALL_KINDS
    ]
    with cached(records):
        assert set(collect_sorted_tuples(records, "doc_id")) == {
            (doc["doc_id"],) for doc in fetched_docs
        }
        assert_same_rejects(extract.rejected_records(records), damaged)


def test_damage_report(spark, data_dir, damaged):
    doc_ids = defaultdict(list)
    for doc_id, _, _, kind, *_, reason in naive_ingest.rejects(damaged):
        doc_ids[kind, reason].append(doc_id)
    for kind in extract.ALL_KINDS:
        for record in naive_ingest.extract_valid_records(damaged, kind):
            doc_ids[kind, "accepted"].append(record.doc_id)
    expected = (
        (*key, len(set(ids)), len(ids), max(ids)) for key, ids in doc_ids.items()
    )
    assert_same_rows(documents.damage_report(spark, data_dir), expected)


def test_ingest_corrupted_documents(spark, data_dir, damaged):
    tables = naive_ingest.ingest_documents(damaged)
    expected = (
        (name, *row) for name, table in tables.items() for row in flatten_to_rows(table)
    )
    assert_same_rows(loading.ingest_damaged_documents(spark, data_dir), expected)


def test_source_fallback(spark, data_dir, docs):
    expected = naive_ingest.select_quotes_with_fallback(docs)
    assert_same_records(documents.source_fallback(spark, data_dir), expected)


@pytest.mark.usefixtures("nothing_fits_a_broadcast")
def test_source_fallback_with_shuffle_join(spark, data_dir, docs):
    expected = naive_ingest.select_quotes_with_fallback(docs)
    assert_same_records(documents.source_fallback(spark, data_dir), expected)


def test_run_totals(spark, data_dir, docs):
    records = naive_ingest.select_quotes_with_fallback(docs)
    for kind in ("monthly_html", "cross_html"):
        records += naive_ingest.extract_valid_records(docs, kind)
    submitted_counts = Counter((record.run_id, record.source) for record in records)
    failed_counts = Counter(doc["run_id"] for doc in docs if doc["body"] is None)
    expected = []
    for run_id, n_docs in Counter(doc["run_id"] for doc in docs).items():
        sources = ("bsp_rerb", "frankfurter", "bsp_table12", "bsp_table13")
        source_counts = [submitted_counts[run_id, source] for source in sources]
        expected.append(
            (run_id, n_docs, failed_counts[run_id], *source_counts, sum(source_counts))
        )
    assert_same_rows(documents.ingest_run_totals(spark, data_dir), expected)


@pytest.mark.parametrize("plan", [loading.ingest_all_sources, streams.stream_ingest])
def test_ingest_into_empty_tables(spark, data_dir, ingested, plan):
    expected = (
        (name, *row)
        for name, table in ingested.items()
        for row in flatten_to_rows(table)
    )
    assert_same_rows(plan(spark, data_dir), expected)


def test_fallback_only(spark, data_dir, docs, stored):
    incoming = naive_ingest.get_latest_by_key(
        naive_ingest.extract_valid_records(docs, "latest_json")
    )
    expected = flatten_to_rows(stored["fx_daily"] | incoming)
    assert_same_rows(loading.ingest_fallback_only(spark, data_dir), expected)


def test_backfill(spark, data_dir, docs, stored):
    records = naive_ingest.extract_valid_records(docs, "history_json")
    in_range = (r for r in records if date(2017, 1, 1) <= r.rate_date <= REPORT_DATE)
    expected = upsert_with_outcomes(
        stored["fx_daily"], naive_ingest.get_latest_by_key(in_range)
    )
    assert_same_rows(loading.backfill_history(spark, data_dir), expected)


def test_resumed_ingest(spark, data_dir, ingested, stored):
    expected = (
        (name, *row)
        for name in stored
        for row in upsert_with_outcomes(stored[name], ingested[name])
    )
    assert_same_rows(loading.ingest_resume(spark, data_dir), expected)


def test_daily_run(spark, data_dir, ingested, stored):
    merged_rates = make_arrow_table(
        RATE_LOADS, flatten_to_rows(stored["fx_daily"] | ingested["fx_daily"])
    )
    result = loading.ingest_and_refresh(spark, data_dir)
    expected = DuckDbRunner(data_dir, fx_daily=merged_rates).table(
        f"""SELECT {", ".join(result.columns)} FROM ({marts_sql.TREND_MART})
            JOIN ({marts_sql.VOLATILITY_MART}) USING (currency_pair, rate_date, rate)"""
    )
    assert_same_rows(result, expected)


def test_streamed_alerts(spark, data_dir, ingested):
    rates = make_arrow_table(RATE_LOADS, flatten_to_rows(ingested["fx_daily"]))
    all_dates_query = alerts_sql.alerts_for_days(
        "SELECT currency_pair, rate_date FROM rates"
    )
    expected = DuckDbRunner(data_dir, fx_daily=rates).table(all_dates_query)
    assert_same_rows(streams.stream_alerts(spark, data_dir), expected)


def test_corrected_rates(spark, data_dir, sql, ingested):
    latest_rates = {
        key: (*values, "document") for key, values in ingested["fx_daily"].items()
    }
    for day, pair, *values in map(
        dict.values, sql.dicts(loading_sql.LAST_ACCEPTED_RATES)
    ):
        if (day, pair) not in latest_rates or values[2] >= latest_rates[day, pair][2]:
            latest_rates[day, pair] = (*values, "record")
    assert_same_rows(
        streams.stream_corrected_rates(spark, data_dir), flatten_to_rows(latest_rates)
    )


def test_served_dashboard(spark, data_dir, ingested, stored):
    merged_tables = {
        source.name: make_arrow_table(
            source, flatten_to_rows(stored[source.name] | ingested[source.name])
        )
        for source in (RATE_LOADS, CROSS_RATES)
    }
    expected = DuckDbRunner(data_dir, **merged_tables).table(
        f"""SELECT k.* EXCLUDE (rate_date, direction), vol_30d, php_rate AS board_rate,
                   coalesce(chart_rows, 0) AS chart_rows, chart_real_sum,
                   coalesce(n_contracts, 0) AS n_contracts, value_now, year_swing
            FROM ({reports_sql.KPI_SNAPSHOT}) k
            JOIN ({marts_sql.VOLATILITY_MART}) USING (currency_pair, rate_date)
            LEFT JOIN (SELECT currency_pair, count(*) chart_rows, sum(real_rate) chart_real_sum
                       FROM ({reports_sql.TREND_OVERLAY}) GROUP BY ALL) USING (currency_pair)
            LEFT JOIN (SELECT currency_pair, count(*) n_contracts, sum(value_now) value_now,
                              sum(year_swing) year_swing
                       FROM ({contracts_sql.CURRENT_VALUES}) GROUP BY ALL) USING (currency_pair)
            LEFT JOIN ({reports_sql.LATEST_CROSS_RATES})
                   ON base_currency || '/PHP' = k.currency_pair"""
    )
    assert_same_rows(reports.serve_dashboard(spark, data_dir), expected)
