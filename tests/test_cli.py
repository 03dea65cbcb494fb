"""End-to-end CLI tests that run commands in sequence against a single warehouse."""

import re
from datetime import date

import pyarrow.parquet as pq
import pytest

from palitan.cli import main
from palitan.jobs.export import build_manifest
from palitan.sources import inputs, tables
from tests.support.compare import collect_sorted_tuples
from tests.support.rows import make_arrow_table, make_quote_page

AS_OF_ARGS = ("--as-of", "2024-01-02")


@pytest.fixture
def palitan(warehouse):
    return lambda *args: main([*map(str, args), "--warehouse", warehouse.root])


@pytest.fixture
def saved(tmp_path):
    def write_input(source, rows):
        input_dir = tmp_path / source.name
        input_dir.mkdir()
        pq.write_table(make_arrow_table(source, rows), input_dir / "rows.parquet")
        return input_dir

    return write_input


def test_daily_workflow_end_to_end(
    spark, palitan, saved, warehouse, tmp_path, capsys, caplog
):
    history_json = '{"rates": {"2023-06-01": {"PHP": 40}, "2024-01-01": {"PHP": 56}}}'
    documents_dir = saved(
        inputs.DOCUMENTS,
        [
            (
                1,
                1,
                "daily_html",
                "USD/PHP",
                "2024-01-02",
                make_quote_page("2024-01-02", 57.12),
            ),
            (2, 1, "history_json", "USD/PHP", "2024-01-02", history_json),
        ],
    )
    assert (
        palitan(
            "backfill", documents_dir, "--start", "2024-01-01", "--end", "2024-12-31"
        )
        == 0
    )
    assert palitan("ingest", documents_dir, *AS_OF_ARGS) == 0
    assert collect_sorted_tuples(
        warehouse.read(tables.TREND_MART), "daily_change_pct"
    ) == [(None,), (2,)]
    assert palitan("check", *AS_OF_ARGS) == 0

    assert palitan("alert", *AS_OF_ARGS) == 0
    assert "Peso weakened by 2.00%" in capsys.readouterr().out
    assert palitan("status", *AS_OF_ARGS) == 0
    assert "57.1200" in capsys.readouterr().out
    assert palitan("export", tmp_path / "report", "--format", "csv") == 0
    assert build_manifest(spark, str(tmp_path / "report"), "csv").count() == 3

    untracked_rate = (1, "2024-01-01", "XTS/PHP", 2.0, "manual", "2024-01-02")
    assert palitan("load", "rates", saved(inputs.RATE_RECORDS, [untracked_rate])) == 0
    load_id = re.findall(r"load (\w+):", caplog.text)[-1]
    assert palitan("refresh", "--after-load", load_id, *AS_OF_ARGS) == 0
    assert warehouse.read(tables.VOLATILITY_MART).count() == 4
    assert palitan("refresh", *AS_OF_ARGS) == 0
    assert palitan("check", *AS_OF_ARGS) == 1
    assert (
        "FAIL staged_rates.currency_pair accepted_values: 1" in capsys.readouterr().out
    )
    assert palitan("check", "--pairs", "USD/PHP", "XTS/PHP", *AS_OF_ARGS) == 0

    contracts_dir = saved(
        inputs.CONTRACTS, [(1, 1, "XTS/PHP", 10, 0, "2024-01-02", None)]
    )
    assert palitan("stream", "bookings", contracts_dir, *AS_OF_ARGS) == 0
    assert collect_sorted_tuples(warehouse.read(tables.BOOKINGS)) == [
        ("XTS/PHP", date(2024, 1, 1), 1, 0, 20)
    ]
    assert palitan("compact") == 0

    capsys.readouterr()
    assert palitan("dashboard", "--pair", "XTS/PHP", "--contracts", contracts_dir) == 0
    stdout = capsys.readouterr().out
    assert "20.00" in stdout and "USD/PHP" not in stdout


def test_published_report_reflects_streamed_corrections(
    spark, palitan, saved, tmp_path
):
    document = (
        1,
        1,
        "daily_html",
        "USD/PHP",
        "2024-01-02",
        make_quote_page("2024-01-02", 5.6),
    )
    corrections_dir = saved(
        inputs.RATE_RECORDS, [(1, "2024-01-02", "USD/PHP", 56, "manual", "2024-01-03")]
    )
    documents_dir = saved(inputs.DOCUMENTS, [document])
    assert (
        palitan("stream", "ingest", documents_dir, "--corrections", corrections_dir)
        == 0
    )
    cpi_dir = saved(
        inputs.CPI_RECORDS, [(1, "2024-01-01", 112.0, None, None, "2024-01-03")]
    )
    assert palitan("publish", tmp_path / "report", "--cpi", cpi_dir, *AS_OF_ARGS) == 0
    sums = collect_sorted_tuples(
        build_manifest(spark, str(tmp_path / "report")),
        "dataset",
        "rate_sum",
        "measure_sum",
    )
    assert sums[1:] == [("recent_daily_rates", 56, 56), ("recent_real_rates", 56, 50)]


@pytest.mark.parametrize(
    ("command", "complaint"),
    [
        ("ingest {documents} --mode everything", "invalid choice"),
        ("ingest {documents} --load-id ../outside", "a load id has only"),
        ("ingest {documents}/missing", "does not exist"),
        ("load rates {documents}", "it lacks record_id"),
        ("refresh", "there is no warehouse"),
    ],
)
def test_invalid_arguments_exit_with_usage_error(
    palitan, saved, capsys, command, complaint
):
    documents_dir = saved(inputs.DOCUMENTS, [])
    with pytest.raises(SystemExit, match="2"):
        palitan(*(arg.format(documents=documents_dir) for arg in command.split()))
    assert complaint in capsys.readouterr().err


def test_listed_plan_runs_by_name(spark, awkward_dir, tmp_path, capsys):
    assert main(["plans"]) == 0
    assert "warehouse_status" in capsys.readouterr().out
    output_dir = str(tmp_path / "status")
    assert main(["run", "warehouse_status", awkward_dir, "--out", output_dir]) == 0
    assert spark.read.parquet(output_dir).count() == 3
