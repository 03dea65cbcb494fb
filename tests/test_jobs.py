"""Tests for how jobs update stored tables: idempotency, failure recovery and empty input."""

import itertools
import os
import shutil
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import expr

from palitan.jobs import export, ingest, load, refresh
from palitan.operators import extract
from palitan.operators.reports import latest_cross_rates
from palitan.operators.series import get_current_rates
from palitan.sources import inputs, landing, tables
from palitan.sources.warehouse import IncompleteWriteError, Warehouse
from tests.support.compare import assert_same_rows, collect_sorted_tuples
from tests.support.faults import simulate_interrupted_commit
from tests.support.rows import (
    make_daily_loads,
    make_dataframe,
    parse_utc_timestamp,
    make_quote_page,
)

AS_OF = date(2024, 1, 3)

DOCUMENTS = [
    (1, 1, "daily_html", "USD/PHP", "2024-01-02", make_quote_page("2024-01-01", 56)),
    (2, 1, "monthly_html", "USD/PHP", "2024-01-02", make_quote_page("2024", 55)),
    (3, 1, "cross_html", None, "2024-01-02", make_quote_page("EUR", 61)),
    (
        4,
        1,
        "latest_json",
        "USD/PHP",
        "2024-01-02",
        '{"date": "2024-01-02", "rates": {"PHP": 57}}',
    ),
    (5, 1, "daily_html", "EUR/PHP", "2024-01-02", make_quote_page("2024-01-01", "n/a")),
]


@pytest.fixture
def documents(spark):
    return make_dataframe(spark, inputs.DOCUMENTS, DOCUMENTS)


def rate_records(spark, *quotes):
    rows = [
        (record_id, day, "USD/PHP", rate, "manual", "2024-06-01")
        for record_id, (day, rate) in enumerate(quotes)
    ]
    return make_dataframe(spark, inputs.RATE_RECORDS, rows)


def list_parquet_files(directory):
    return {
        str(path.relative_to(directory)) for path in Path(directory).rglob("*.parquet")
    }


def inject_failure(df, column):
    return df.withColumn(
        column, expr(f"IF({column} > 0, raise_error('lost'), {column})")
    )


def test_missing_table_reads_as_empty_and_is_not_created(spark, warehouse):
    assert (
        warehouse.read(tables.RATES).dtypes
        == make_dataframe(spark, inputs.RATE_LOADS, []).dtypes
    )
    assert warehouse.read(tables.RATES).isEmpty()
    assert not os.path.exists(warehouse.root)


def test_empty_batch_creates_table_without_data_files(spark, warehouse):
    report = load.load_records(load.RATE_FEED, rate_records(spark), warehouse)
    assert (report.n_submitted, report.n_rejected) == (0, 0)
    assert os.path.isdir(warehouse.path(tables.RATES))
    assert not list_parquet_files(warehouse.root)


def test_load_is_idempotent_and_deduplicates_rejects(spark, warehouse):
    records = rate_records(
        spark, ("2024-01-01", 56), ("2024-01-01", 57), ("2024-01-01", -1)
    )
    for _ in range(2):
        report = load.load_records(load.RATE_FEED, records.union(records), warehouse)
        assert (report.n_submitted, report.n_rejected) == (2, 1)
        assert collect_sorted_tuples(warehouse.read(tables.RATES), "rate") == [(57,)]
        rejects = warehouse.read(tables.REJECTED_RATES)
        assert collect_sorted_tuples(rejects, "rate", "reject_reason") == [(-1, "rate")]


def test_upsert_rewrites_only_affected_partitions(spark, warehouse):
    warehouse.replace(
        tables.RATES, make_daily_loads(spark, date(2023, 12, 31), USD=[50, 51, 52])
    )
    files_before = list_parquet_files(warehouse.path(tables.RATES))
    load.load_records(
        load.RATE_FEED, rate_records(spark, ("2024-01-01", 60)), warehouse
    )
    unchanged_files = files_before & list_parquet_files(warehouse.path(tables.RATES))
    assert {os.path.dirname(name) for name in unchanged_files} == {
        "part=20232",
        "part=20241",
    }
    assert collect_sorted_tuples(warehouse.read(tables.RATES), "rate") == [
        (50,),
        (52,),
        (60,),
    ]


def test_monthly_and_daily_ingest_rewrites_under_ten_percent_of_rates(spark, warehouse):
    n_days = 3_200
    codes = ["USD", *(f"XA{letter}" for letter in "ABCDEFGHIJK")]
    existing_rates = make_daily_loads(
        spark, date(2017, 1, 1), **dict.fromkeys(codes, [50] * n_days)
    )
    warehouse.replace(tables.RATES, existing_rates)
    table_dir = warehouse.path(tables.RATES)
    files_before = list_parquet_files(table_dir)

    year_rows = "".join(
        f"<tr><td>{year}</td>{'<td>55</td>' * 12}</tr>" for year in range(2017, 2025)
    )
    pages = [
        (1, 1, "monthly_html", "USD/PHP", "2025-10-02", f"<table>{year_rows}</table>"),
        (
            2,
            1,
            "daily_html",
            "USD/PHP",
            "2025-10-02",
            make_quote_page("2025-10-02", 56),
        ),
    ]
    ingest.ingest(make_dataframe(spark, inputs.DOCUMENTS, pages), warehouse)
    new_file_metadata = (
        pq.read_metadata(f"{table_dir}/{name}")
        for name in list_parquet_files(table_dir) - files_before
    )
    assert (
        sum(metadata.num_rows for metadata in new_file_metadata)
        < n_days * len(codes) / 10
    )
    counts = collect_sorted_tuples(warehouse.read(tables.RATES).groupBy("rate").count())
    assert counts == [(50, n_days * len(codes) - 97), (55, 96), (56, 1)]


@pytest.mark.parametrize("small_batch_rows", [0, 100])
def test_upsert_result_is_same_with_and_without_broadcast(
    spark, warehouse, monkeypatch, small_batch_rows
):
    monkeypatch.setattr("palitan.sources.warehouse.SMALL_BATCH_ROWS", small_batch_rows)
    warehouse.replace(
        tables.RATES, make_daily_loads(spark, date(2024, 1, 2), USD=[50, 51])
    )
    records = rate_records(spark, ("2024-01-03", 60), ("2024-01-04", 61))
    report = load.load_records(load.RATE_FEED, records, warehouse)
    outcomes = collect_sorted_tuples(
        warehouse.read_outcomes(tables.RATES, report.load_id), "rate", "outcome"
    )
    assert outcomes == [(50, "kept"), (60, "replaced"), (61, "inserted")]


def test_compaction_reduces_file_count_and_preserves_rows(spark, warehouse):
    for n_records in (1, 2, 3):
        records = rate_records(spark, *[("2024-01-01", -1)] * n_records)
        load.load_records(load.RATE_FEED, records, warehouse)
    assert len(list_parquet_files(warehouse.root)) == 3
    warehouse.compact(tables.REJECTED_RATES)
    assert len(list_parquet_files(warehouse.root)) == 1
    assert collect_sorted_tuples(
        warehouse.read(tables.REJECTED_RATES), "record_id"
    ) == [(0,), (1,), (2,)]


def test_failed_write_leaves_table_unchanged(spark, warehouse):
    rates = make_daily_loads(spark, date(2023, 12, 31), USD=[50, 51])
    warehouse.replace(tables.RATES, rates)
    with pytest.raises(PySparkException, match="lost"):
        warehouse.replace(
            tables.RATES, inject_failure(warehouse.read(tables.RATES), "rate")
        )
    assert collect_sorted_tuples(warehouse.read(tables.RATES)) == collect_sorted_tuples(
        rates
    )


def test_interrupted_commit_is_fully_readable_and_completed_by_next_write(
    spark, warehouse
):
    warehouse.replace(
        tables.RATES, make_daily_loads(spark, date(2023, 12, 31), USD=[1, 2, 3])
    )
    table_dir = Path(warehouse.path(tables.RATES))
    old_partition = shutil.copytree(
        table_dir / "part=20232", table_dir.with_name("old")
    )
    warehouse.replace(
        tables.RATES, make_daily_loads(spark, date(2023, 12, 31), USD=[50, 51, 52])
    )
    staging_dir = simulate_interrupted_commit(warehouse, tables.RATES)
    old_partition.rename(table_dir / "part=20232")

    assert collect_sorted_tuples(warehouse.read(tables.RATES), "rate") == [
        (50,),
        (51,),
        (52,),
    ]
    with pytest.raises(IncompleteWriteError):
        warehouse.require_whole(tables.RATES)
    load.load_records(
        load.RATE_FEED, rate_records(spark, ("2024-01-03", 60)), warehouse
    )
    assert collect_sorted_tuples(warehouse.read(tables.RATES), "rate") == [
        (50,),
        (51,),
        (52,),
        (60,),
    ]
    assert not (staging_dir / "_SUCCESS").exists()
    warehouse.require_whole(tables.RATES)


def test_mart_update_recovers_from_interrupted_commits_on_all_tables(spark, warehouse):
    existing_rates = make_daily_loads(
        spark, date(2023, 12, 31), USD=[50, 51], EUR=[60, 61, 62, 63]
    )
    warehouse.replace(tables.RATES, existing_rates)
    cpi_rows = [("2024-01-01", 125, None, "psa_openstat", None)]
    warehouse.replace(tables.HOME_CPI, make_dataframe(spark, inputs.HOME_CPI, cpi_rows))
    refresh.refresh_from_warehouse(warehouse, AS_OF)
    report = load.load_records(
        load.RATE_FEED, rate_records(spark, ("2024-01-02", 55)), warehouse
    )
    rebuilt_warehouse = Warehouse.temporary(spark)
    refresh.refresh_marts(
        *map(warehouse.read, (tables.RATES, tables.HOME_CPI)), rebuilt_warehouse, AS_OF
    )

    for table in (tables.RATES, tables.HOME_CPI, *tables.MARTS):
        simulate_interrupted_commit(warehouse, table)
    refresh.update_marts(
        warehouse, warehouse.read_written(tables.RATES, report.load_id), AS_OF
    )
    warehouse.require_whole(*tables.MARTS)
    for mart in tables.MARTS:
        assert collect_sorted_tuples(warehouse.read(mart)) == collect_sorted_tuples(
            rebuilt_warehouse.read(mart)
        )


def test_orphaned_files_from_interrupted_append_are_ignored(spark, warehouse):
    records = rate_records(spark, ("2024-01-01", -1))
    load.load_records(load.RATE_FEED, records, warehouse)
    rejects_dir = Path(warehouse.path(tables.REJECTED_RATES))
    committed_task_dir = rejects_dir / "_temporary" / "0" / "task_1"
    committed_task_dir.mkdir(parents=True)
    (rejects_dir / "part=2024").rename(committed_task_dir / "part=2024")

    load.load_records(load.RATE_FEED, records, warehouse)
    assert warehouse.read(tables.REJECTED_RATES).count() == 1


def test_monthly_mean_overrides_same_run_quote_and_stale_quote_overrides_fallback(
    documents, warehouse
):
    for mode in ("all", "bsp"):
        report = ingest.ingest(documents, warehouse, mode)
        assert (report.n_submitted, report.n_rejected) == (3, 1)
        assert collect_sorted_tuples(
            warehouse.read(tables.RATES), "rate", "source"
        ) == [(55, "bsp_table12")]
        assert collect_sorted_tuples(
            warehouse.read(tables.REJECTED_CELLS), "doc_id", "cell"
        ) == [(5, "n/a")]


def test_fallback_mode_does_not_write_cross_rates(documents, warehouse):
    assert ingest.ingest(documents, warehouse, "frankfurter").n_submitted == 1
    assert collect_sorted_tuples(warehouse.read(tables.RATES), "rate", "source") == [
        (57, "frankfurter")
    ]
    assert not list_parquet_files(warehouse.path(tables.CROSS_RATES))


def test_ingest_tolerates_pathological_bodies(spark, documents, warehouse):
    # Synthetic bodies that could make a parser overflow its stack, run out of memory or hang.
    bodies = [
        "[" * 200_000,
        '{"rates":' * 50_000 + "1" + "}" * 50_000,
        '{"date": "' + " " * 400_000,
        '{"date": "2024-01-05", "rates": {"PHP": ' + "9" * 5_000 + "}}",
        "<table>" + "<tr><td>x<td>y" * 30_000,
        "<table>" + "<tr>" * 20_000 + "<td>x</td><td>" + "y" * 200_000,
        make_quote_page("9" * 100_000, "9" * 100_000),
    ]
    cases = enumerate(itertools.product(extract.SCHEDULED_KINDS, bodies), start=100)
    rows = [
        (doc_id, 2, kind, "EUR/PHP", "2024-01-03", body)
        for doc_id, (kind, body) in cases
    ]
    report = ingest.ingest(
        documents.union(make_dataframe(spark, inputs.DOCUMENTS, rows)), warehouse
    )
    assert report.n_submitted == 3


def test_redelivered_unreadable_document_is_rejected_once(spark, warehouse):
    # Synthetic responses that simulate a source outage.
    bodies = [
        ("daily_html", "<p>Back shortly</p>"),
        ("latest_json", '{"message": "not found"}'),
    ]
    rows = [
        (i, 1, kind, "USD/PHP", "2024-01-03", body)
        for i, (kind, body) in enumerate(bodies)
    ]
    for _ in range(2):
        ingest.ingest(make_dataframe(spark, inputs.DOCUMENTS, rows * 2), warehouse)
    rejects = collect_sorted_tuples(
        warehouse.read(tables.REJECTED_CELLS), "doc_id", "row_pos", "reject_reason"
    )
    assert rejects == [(0, None, "unreadable_body"), (1, None, "no_usable_rows")]


def test_invalid_arguments_fail_before_any_write(documents, warehouse):
    with pytest.raises(ValueError, match="unknown mode"):
        ingest.ingest(documents, warehouse, "everything")
    with pytest.raises(ValueError, match="after its end"):
        ingest.backfill(documents, warehouse, date(2024, 1, 2), date(2024, 1, 1))
    assert not os.path.exists(warehouse.root)


@pytest.mark.parametrize("is_written", [False, True])
@pytest.mark.parametrize(
    ("stops_at", "n_left"),
    [(tables.RATES, 2), (tables.CROSS_RATES, 1), (tables.REJECTED_CELLS, 3)],
)
def test_ingest_resumes_from_any_failure_point(
    documents, warehouse, monkeypatch, stops_at, is_written, n_left
):
    original_write = Warehouse._write

    def write_or_fail(self, table, *args):
        if is_written or table.name != stops_at.name:
            original_write(self, table, *args)
        if table.name == stops_at.name:
            raise ConnectionError("stopped")

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Warehouse, "_write", write_or_fail)
        ingest.ingest(documents, warehouse, load_id="monday")

    assert ingest.ingest(documents, warehouse, load_id="monday").n_submitted == n_left
    assert ingest.ingest(documents, warehouse, load_id="monday").n_submitted == 0
    for table in (tables.RATES, tables.CROSS_RATES):
        assert collect_sorted_tuples(
            warehouse.read_outcomes(table, "monday"), "outcome"
        ) == [("inserted",)]
    assert warehouse.read(tables.REJECTED_CELLS).count() == 1


def test_daily_run_can_skip_mart_refresh(documents, warehouse):
    ingest.run_daily_ingest(documents, warehouse, AS_OF, skip_refresh=True)
    assert [warehouse.read(mart).count() for mart in tables.MARTS] == [0, 0, 0]
    ingest.run_daily_ingest(documents, warehouse, AS_OF)
    assert [warehouse.read(mart).count() for mart in tables.MARTS] == [3, 3, 1]


def test_refresh_failure_fails_daily_run_but_preserves_rates(documents, warehouse):
    # Simulate corruption by adding a non-Parquet file to the CPI table.
    corrupted_partition = Path(warehouse.path(tables.HOME_CPI), "part=0")
    corrupted_partition.mkdir(parents=True)
    (corrupted_partition / "broken.parquet").write_text("not a Parquet file")
    with pytest.raises(Exception, match="broken.parquet"):
        ingest.run_daily_ingest(documents, warehouse, AS_OF)
    assert collect_sorted_tuples(warehouse.read(tables.RATES), "rate") == [(55,)]
    with pytest.raises(IncompleteWriteError):
        warehouse.require_whole(tables.TREND_MART)


def test_full_refresh_removes_stale_rows(spark, warehouse):
    loads = make_daily_loads(spark, date(2023, 12, 31), USD=[50], EUR=[None, 60])
    for as_of, n_days in ((AS_OF, 7), (date(2023, 12, 31), 1), (date(2020, 1, 1), 0)):
        refresh.refresh_marts(loads, warehouse.read(tables.HOME_CPI), warehouse, as_of)
        counts = [warehouse.read(mart).count() for mart in tables.MARTS]
        assert counts == [n_days, n_days, min(n_days, 3)]


def test_incremental_mart_update_matches_full_refresh(spark, awkward_dir, warehouse):
    as_of = date(2025, 10, 15)
    warehouse.replace(
        tables.RATES, get_current_rates(inputs.RATE_LOADS.read(spark, awkward_dir))
    )
    warehouse.replace(tables.HOME_CPI, inputs.HOME_CPI.read(spark, awkward_dir))
    refresh.refresh_from_warehouse(warehouse, as_of)
    records = inputs.RATE_RECORDS.read(spark, awkward_dir)
    report = load.load_records(load.RATE_FEED, records, warehouse)
    upserted_rates = warehouse.read_written(tables.RATES, report.load_id)

    refresh.update_marts(warehouse, upserted_rates, as_of)
    assert refresh.update_daily_mart(
        warehouse, tables.TREND_MART, upserted_rates, as_of
    ).isEmpty()
    updated_marts = {mart: warehouse.read(mart).toArrow() for mart in tables.MARTS}
    refresh.refresh_from_warehouse(warehouse, as_of)
    for mart, rows in updated_marts.items():
        assert_same_rows(warehouse.read(mart), rows)


def test_export_is_sorted_overwrites_previous_and_matches_across_formats(
    spark, awkward_dir, tmp_path
):
    sources = (inputs.RATE_LOADS, inputs.HOME_CPI, inputs.CROSS_RATES)
    loads, cpi, cross_rates = (source.read(spark, awkward_dir) for source in sources)
    parquet_dir = str(tmp_path / "parquet")
    csv_dir = str(tmp_path / "csv")
    export.export_report(loads, cpi, cross_rates, parquet_dir, date(2012, 1, 1))
    export.export_report(loads, cpi, cross_rates, parquet_dir, date(2025, 10, 15))
    export.export_report(loads, cpi, cross_rates, csv_dir, date(2025, 10, 15), "csv")

    for dataset in export.DATASETS:
        parquet_df = export.read_dataset(spark, parquet_dir, dataset)
        assert_same_rows(
            export.read_dataset(spark, csv_dir, dataset, "csv"), parquet_df.toArrow()
        )
        rows_in_file_order = pq.read_table(f"{parquet_dir}/{dataset.name}").to_pandas()
        for _, days in rows_in_file_order.groupby(dataset.symbol)[dataset.day]:
            assert list(days) == sorted(days, reverse=dataset.name.startswith("recent"))
    exported_cross_rates = pq.read_table(
        f"{parquet_dir}/latest_cross_rates"
    ).to_pylist()
    assert [
        tuple(row.values()) for row in exported_cross_rates
    ] == collect_sorted_tuples(latest_cross_rates(cross_rates))


def test_bundle_round_trip_preserves_documents(spark, tmp_path):
    # Synthetic bodies that text serialization could corrupt.
    bodies = [
        None,
        "",
        "null",
        "a\r\nb\rc\n",
        '"\\',
        "\N{BYTE ORDER MARK}₱😀\0",
        "x" * 25_000_000,
    ]
    rows = [
        (i, 1, " odd ", None, "1969-12-31 23:59:59.999999", b)
        for i, b in enumerate(bodies)
    ]
    documents = make_dataframe(spark, inputs.DOCUMENTS, rows)
    landing.write_bundles(documents, str(tmp_path))
    assert_same_rows(landing.read_bundles(spark, str(tmp_path)), documents.toArrow())


def test_reads_response_directory_as_documents(spark, tmp_path):
    files = {
        "run_id=7/kind=daily_html/currency_pair=USD%2FPHP/1.html": "<p>₱\r\n</p>",
        "run_id=7/kind=latest_json/currency_pair=USD%2FPHP/2.failed": "timed out",
        "run_id=8/kind=cross_html/currency_pair=none/3.html": "<table>",
    }
    fetched_at = parse_utc_timestamp("2024-01-02 09:00")
    for name, text in files.items():
        (tmp_path / name).parent.mkdir(parents=True)
        (tmp_path / name).write_bytes(text.encode())
        os.utime(tmp_path / name, (0, fetched_at.timestamp()))
    assert collect_sorted_tuples(landing.read_responses(spark, str(tmp_path))) == [
        (1, 7, "daily_html", "USD/PHP", fetched_at, "<p>₱\r\n</p>"),
        (2, 7, "latest_json", "USD/PHP", fetched_at, None),
        (3, 8, "cross_html", None, fetched_at, "<table>"),
    ]
