"""Streaming tests for late data, duplicate deliveries and failure recovery."""

import itertools
import threading
from datetime import date
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from palitan.jobs.ingest import ingest
from palitan.jobs.load import RATE_FEED, load_records
from palitan.operators import fetches
from palitan.operators.series import build_daily_series
from palitan.operators.valuation import RateHistory
from palitan.plans import loading_sql, streams_sql
from palitan.sources import inputs, tables
from palitan.sources.warehouse import Warehouse
from palitan.streaming import bookings, monitors, rates
from palitan.streaming.runner import ReplaySource, start
from tests.support.compare import DuckDbRunner, assert_same_rows, collect_sorted_tuples
from tests.support.rows import (
    make_arrow_table,
    make_daily_loads,
    make_dataframe,
    parse_utc_timestamp,
    make_quote_page,
)


@pytest.fixture
def deliver(spark, warehouse, tmp_path, monkeypatch):
    """Return a function that writes rows to an input directory and runs a streaming job on it.

    With ``crash_after``, the job first fails right after writing that table and is then restarted.
    """
    input_dir = tmp_path / "inbox"
    file_counter = itertools.count()
    input_dir.mkdir()
    original_write = Warehouse._write

    def run(job, source, rows, crash_after=None):
        def write_and_crash(self, table, *args):
            original_write(self, table, *args)
            if table.name == crash_after.name:
                raise ConnectionError("stopped")

        pq.write_table(
            make_arrow_table(source, rows), input_dir / f"{next(file_counter)}.parquet"
        )
        stream_df = source.read_stream(spark, str(input_dir))
        if crash_after:
            expect_crash = pytest.raises(StreamingQueryException, match="stopped")
            with monkeypatch.context() as patch, expect_crash:
                patch.setattr(Warehouse, "_write", write_and_crash)
                job(stream_df, warehouse).awaitTermination()
        job(stream_df, warehouse).awaitTermination()

    return run


def make_daily_document(run_id, day, rate):
    return (
        run_id,
        run_id,
        "daily_html",
        "USD/PHP",
        "2024-06-01",
        make_quote_page(day, rate),
    )


def make_failed_fetch(doc_id, fetched_at):
    return (doc_id, 1, "cross_html", None, fetched_at, None)


def test_late_run_inserts_new_keys_without_overwriting_newer_run(
    spark, deliver, warehouse
):
    run_batch = partial(deliver, rates.stream_ingest, inputs.DOCUMENTS)
    run_batch([make_daily_document(9, "2024-01-02", 59)], crash_after=tables.RATES)
    correction = [(1, "2024-03-01", "USD/PHP", 70.0, "manual", "2024-06-02")]
    load_records(
        RATE_FEED, make_dataframe(spark, inputs.RATE_RECORDS, correction), warehouse
    )
    older_runs = [
        make_daily_document(1, "2024-01-02", 51),
        make_daily_document(2, "2015-01-01", 42),
    ]
    run_batch([*older_runs, make_failed_fetch(3, "2024-01-01")])
    assert collect_sorted_tuples(warehouse.read(tables.RATES), "rate") == [
        (42,),
        (59,),
        (70,),
    ]


@pytest.mark.parametrize(
    "received_at", ["2024-06-02", "2024-05-01"], ids=["later", "earlier"]
)
def test_replayed_run_does_not_overwrite_correction(
    spark, deliver, warehouse, received_at
):
    run_batch = partial(deliver, rates.stream_ingest, inputs.DOCUMENTS)
    run_batch([make_daily_document(1, "2024-01-02", 5.6)])
    correction = [(1, "2024-01-02", "USD/PHP", 56.0, "manual", received_at)]
    load_records(
        RATE_FEED, make_dataframe(spark, inputs.RATE_RECORDS, correction), warehouse
    )
    run_batch([make_daily_document(1, "2024-01-02", 5.6)])
    assert collect_sorted_tuples(warehouse.read(tables.RATES), "rate") == [(56,)]


def test_documents_and_records_yield_same_rate_in_any_arrival_order(spark, warehouse):
    # Run 2 was fetched before run 1, so the later record takes precedence over run 2 but not run 1.
    candidates = [("run", 1, "10:00"), ("run", 2, "08:00")]
    candidates += [("record", 3, "08:00"), ("record", 4, "07:00")]
    arrival_orders = list(itertools.permutations(candidates))
    for step in range(len(candidates)):
        documents, records = [], []
        for n, (kind, rate, time) in enumerate(
            (order[step] for order in arrival_orders), start=2
        ):
            row_id = 10 * n + rate
            day = f"2024-01-{n:02}"
            timestamp = f"2024-06-01 {time}"
            if kind == "run":
                documents.append(
                    (
                        row_id,
                        rate,
                        "daily_html",
                        "USD/PHP",
                        timestamp,
                        make_quote_page(day, rate),
                    )
                )
            else:
                records.append((row_id, day, "USD/PHP", rate, "manual", timestamp))
        ingest(
            make_dataframe(spark, inputs.DOCUMENTS, documents),
            warehouse,
            unless_older=True,
        )
        records_df = make_dataframe(spark, inputs.RATE_RECORDS, records)
        load_records(RATE_FEED, records_df, warehouse, unless_older=True)
    assert collect_sorted_tuples(warehouse.read(tables.RATES), "rate") == [(3,)] * len(
        arrival_orders
    )


def test_documents_and_records_merge_concurrently_without_lost_updates(
    spark, warehouse, monkeypatch
):
    barrier = threading.Barrier(2, timeout=60)
    original_merge = Warehouse.merge

    def merge_after_barrier(*args, **kwargs):
        barrier.wait()
        original_merge(*args, **kwargs)

    monkeypatch.setattr(Warehouse, "merge", merge_after_barrier)
    documents = [
        make_daily_document(1, "2024-01-02", 51),
        make_daily_document(2, "2024-01-03", 5.2),
    ]
    records = [
        (n, f"2024-01-0{n}", "USD/PHP", 49 + n, "manual", "2024-06-02") for n in (3, 4)
    ]
    streams = []
    for source, rows in ((inputs.DOCUMENTS, documents), (inputs.RATE_RECORDS, records)):
        replay_source = ReplaySource(spark, source)
        next(
            replay_source.deliveries(
                make_dataframe(spark, source, rows), "currency_pair", 1
            )
        )
        streams.append(replay_source.stream)
    rates.stream_corrected_rates(*streams, warehouse).awaitTermination()
    assert collect_sorted_tuples(warehouse.read(tables.RATES), "rate") == [
        (51,),
        (52,),
        (53,),
    ]


def test_replay_splits_single_partition_into_multiple_files_for_parallelism(
    spark, warehouse
):
    documents_df = make_dataframe(
        spark,
        inputs.DOCUMENTS,
        [make_failed_fetch(n, "2024-01-01") for n in range(25_000)],
    )
    replay_source = ReplaySource(spark, inputs.DOCUMENTS)
    rows_per_file = []
    next(replay_source.deliveries(documents_df.coalesce(1), "run_id", 1))

    def count_rows_per_file(batch_df):
        rows_per_file.extend(
            collect_sorted_tuples(batch_df.groupBy("file_name").count(), "count")
        )

    file_names_df = replay_source.stream.select("_metadata.file_name")
    start(file_names_df, warehouse, "sizes", count_rows_per_file).awaitTermination()
    assert sorted(rows_per_file) == [(5_000,), (10_000,), (10_000,)]


def test_large_page_with_unclosed_tags_is_fully_parsed(deliver, warehouse):
    # Synthetic malformed HTML: each cell holds the rest of the page, so only the last row is valid.
    html_rows = "<tr><td>2024-01-03<td>56.1234" * 14_000
    page = f"<table><tr><th>Rates{html_rows}<tr><td>2024-01-04</td><td>57"
    malformed_document = (2, 2, "daily_html", "USD/PHP", "2024-06-01", page)
    deliver(
        rates.stream_ingest,
        inputs.DOCUMENTS,
        [make_daily_document(1, "2024-01-02", 56), malformed_document],
    )
    assert collect_sorted_tuples(warehouse.read(tables.RATES), "rate") == [(56,), (57,)]
    rejected_cells = collect_sorted_tuples(
        warehouse.read(tables.REJECTED_CELLS), "label", "cell"
    )
    assert len(rejected_cells) == 14_000
    assert sum(len(label + cell) for label, cell in rejected_cells) < len(page)


def test_late_and_revised_quotes_update_next_day_alert_across_year_boundary(
    deliver, warehouse
):
    def deliver_and_get_alerts(document, **kwargs):
        deliver(rates.stream_alerts, inputs.DOCUMENTS, [document], **kwargs)
        alert_rows = collect_sorted_tuples(
            warehouse.read(tables.ALERTS), "rate_date", "triggered", "change_pct"
        )
        return [row[1:] for row in alert_rows]

    assert deliver_and_get_alerts(make_daily_document(1, "2024-01-01", 51)) == [
        (False, None)
    ]
    assert deliver_and_get_alerts(make_daily_document(2, "2023-12-31", 50)) == [
        (False, None),
        (True, 2.0),
    ]
    revision = make_daily_document(3, "2024-01-01", 50.5)
    assert deliver_and_get_alerts(revision, crash_after=tables.RATES) == [
        (False, None),
        (False, 1.0),
    ]


def test_stale_record_is_ignored_and_rejected_records_are_deduplicated(
    deliver, warehouse
):
    def make_record(record_id, rate, received_at):
        return (record_id, "2024-01-01", "USD/PHP", rate, "manual", received_at)

    run_batch = partial(deliver, rates.stream_load, inputs.RATE_RECORDS)
    invalid_record = make_record(3, -1, "2024-03-01")
    run_batch(
        [make_record(1, 57, "2024-02-01"), invalid_record],
        crash_after=tables.REJECTED_RATES,
    )
    run_batch([make_record(2, 56, "2024-01-01"), invalid_record])
    assert collect_sorted_tuples(warehouse.read(tables.RATES), "rate") == [(57,)]
    assert collect_sorted_tuples(
        warehouse.read(tables.REJECTED_RATES), "record_id"
    ) == [(3,)]


def test_cards_discard_superseded_low_after_revision(deliver, warehouse):
    def make_quote(day, rate, loaded_at):
        return (day, "USD/PHP", rate, "manual", loaded_at)

    job = partial(rates.stream_cards, as_of=date(2024, 3, 1))
    run_batch = partial(deliver, job, inputs.RATE_LOADS)
    run_batch(
        [
            make_quote("2019-05-01", 55, "2019-05-01"),
            make_quote("2024-02-01", 5.6, "2024-02-01"),
        ]
    )
    assert collect_sorted_tuples(warehouse.read(tables.CARDS), "ytd_high") == [(55,)]
    late_quotes = [
        make_quote("2024-02-01", 56, "2024-02-02"),
        make_quote("2018-01-01", 1, "2024-02-03"),
    ]
    run_batch(late_quotes, crash_after=tables.CARD_QUOTES)
    assert collect_sorted_tuples(
        warehouse.read(tables.CARDS), "ytd_low", "ytd_high"
    ) == [(55, 56)]

    deliver(partial(rates.stream_cards, as_of=date(2025, 1, 1)), inputs.RATE_LOADS, [])
    assert collect_sorted_tuples(
        warehouse.read(tables.CARDS), "ytd_low", "ytd_high"
    ) == [(56, 56)]
    assert collect_sorted_tuples(warehouse.read(tables.CARD_QUOTES), "rate") == [(56,)]


def test_retried_bookings_batch_is_counted_once(spark, deliver, warehouse):
    def make_contract(contract_id, amount, signed_date):
        return (contract_id, 1, "USD/PHP", amount, 0, signed_date, None)

    loads_df = make_daily_loads(spark, date(2024, 1, 2), USD=[50])
    history = RateHistory(build_daily_series(loads_df, date(2024, 2, 1)))
    run_batch = partial(
        deliver, partial(bookings.stream_bookings, history=history), inputs.CONTRACTS
    )
    run_batch([make_contract(1, 10, "2024-01-20"), make_contract(2, 7, "2024-01-01")])
    run_batch([make_contract(3, 1, "2024-01-05")], crash_after=tables.BOOKINGS)
    assert collect_sorted_tuples(warehouse.read(tables.BOOKINGS)) == [
        ("USD/PHP", date(2024, 1, 1), 3, 1, 550)
    ]


def test_redelivered_document_is_counted_once(deliver, warehouse):
    run_batch = partial(deliver, monitors.stream_fetch_health, inputs.DOCUMENTS)
    document = (1, 1, "cross_html", None, "2024-01-01 00:00", "₱")
    run_batch([document], crash_after=tables.FETCH_LOG)
    run_batch([document, make_failed_fetch(2, "2024-01-01 23:59")])
    run_batch([])
    health_df = warehouse.read(tables.FETCH_HEALTH)
    assert collect_sorted_tuples(health_df) == [
        ("cross_html", date(2024, 1, 1), 2, 1, 0, 3)
    ]


def test_late_documents_recompute_only_affected_dates(deliver, monkeypatch):
    run_batch = partial(deliver, monitors.stream_fetch_health, inputs.DOCUMENTS)
    run_batch([make_failed_fetch(day, f"2024-01-0{day}") for day in range(1, 10)])
    recomputed_days = []
    original_daily_health = fetches.daily_health

    def spy_daily_health(log_df):
        recomputed_days.extend(
            day.day for (day,) in collect_sorted_tuples(log_df, "fetch_date")
        )
        return original_daily_health(log_df)

    monkeypatch.setattr(fetches, "daily_health", spy_daily_health)
    run_batch(
        [make_failed_fetch(11, "2024-01-01"), make_failed_fetch(19, "2024-01-09")]
    )
    assert recomputed_days == [1, 1, 9, 9]


@pytest.mark.parametrize(
    ("job", "source", "table", "query"),
    [
        (
            rates.stream_load,
            inputs.RATE_RECORDS,
            tables.RATES,
            loading_sql.LAST_ACCEPTED_RATES,
        ),
        (
            monitors.stream_outages,
            inputs.DOCUMENTS,
            tables.OUTAGES,
            streams_sql.OUTAGES,
        ),
    ],
    ids=["rates", "outages"],
)
def test_full_table_replay_is_idempotent(
    spark, awkward_dir, warehouse, job, source, table, query
):
    replay_source = ReplaySource(spark, source)
    source_df = source.read(spark, awkward_dir)
    for n_deliveries in (1, 2):
        for _ in replay_source.deliveries(
            source_df, source_df.columns[0], n_deliveries
        ):
            job(replay_source.stream, warehouse).awaitTermination()
    assert_same_rows(warehouse.read(table), DuckDbRunner(awkward_dir).table(query))


def test_late_failure_merges_two_outages(deliver, warehouse):
    run_batch = partial(deliver, monitors.stream_outages, inputs.DOCUMENTS)
    failures_eight_days_apart = [
        make_failed_fetch(1, "2024-01-01"),
        make_failed_fetch(2, "2024-01-09"),
    ]
    run_batch(failures_eight_days_apart, crash_after=tables.FAILURE_DAYS)
    assert collect_sorted_tuples(warehouse.read(tables.OUTAGES), "n_failures") == [
        (1,),
        (1,),
    ]
    late_failures = [
        make_failed_fetch(3, "2024-01-05"),
        make_failed_fetch(1, "2024-01-01"),
    ]
    run_batch(late_failures, crash_after=tables.FAILURE_LOG)
    run_batch([make_daily_document(4, "2024-01-01", 56)])
    assert collect_sorted_tuples(warehouse.read(tables.OUTAGES)) == [
        (
            "cross_html",
            None,
            parse_utc_timestamp("2024-01-01"),
            parse_utc_timestamp("2024-01-09"),
            3,
        )
    ]
