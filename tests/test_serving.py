"""Tests for serving and publishing from a persisted warehouse."""

import shutil
from datetime import date
from pathlib import Path

import pytest

from palitan.clock import override_today
from palitan.jobs import export, load, refresh
from palitan.jobs.serve import Dashboard
from palitan.plans import audits_sql, loading_sql, reports, reports_sql
from palitan.sources import inputs, tables
from palitan.sources.warehouse import IncompleteWriteError, Warehouse
from tests.support.compare import DuckDbRunner, assert_same_rows, collect_sorted_tuples
from tests.support.faults import simulate_interrupted_commit
from tests.support.rows import REPORT_DATE, make_daily_loads, make_dataframe

AS_OF = date(2024, 1, 2)
YEARS = (2024, 2024)


@pytest.fixture(scope="module")
def refreshed(spark):
    """Return a warehouse with marts for two pairs and one rate loaded after the refresh."""
    warehouse = Warehouse.temporary(spark)
    rates = make_daily_loads(spark, date(2023, 12, 31), USD=[50, 50, 51], EUR=[60])
    cross_rates = [
        ("2024-01-02", "EUR", 61, "manual", None),
        ("2023-01-02", "USD", 49, "manual", None),
    ]
    warehouse.replace(tables.RATES, rates)
    warehouse.replace(
        tables.CROSS_RATES, make_dataframe(spark, inputs.CROSS_RATES, cross_rates)
    )
    refresh.refresh_from_warehouse(warehouse, AS_OF)
    late_records = [(1, "2024-01-02", "USD/PHP", 99.0, "manual", "2024-01-03")]
    load.load_records(
        load.RATE_FEED,
        make_dataframe(spark, inputs.RATE_RECORDS, late_records),
        warehouse,
    )
    return warehouse


def get_local_path(warehouse):
    return Path(warehouse.root.removeprefix("file:"))


def test_filtered_overview_matches_full_overview_and_writes_no_files(spark, refreshed):
    contracts = make_dataframe(
        spark, inputs.CONTRACTS, [(1, 1, "USD/PHP", 10, 0, None, None)]
    )
    files_before = set(get_local_path(refreshed).rglob("*"))
    columns = (
        "currency_pair",
        "rate",
        "triggered",
        "board_rate",
        "chart_rows",
        "value_now",
    )
    usd_row = ("USD/PHP", 51, True, None, 2, 510)
    all_pairs = Dashboard(refreshed, YEARS).overview(contracts)
    assert collect_sorted_tuples(all_pairs, *columns) == [
        ("EUR/PHP", 60, False, 61, 2, None),
        usd_row,
    ]
    one_pair = Dashboard(refreshed, YEARS, pair="USD/PHP").overview(contracts)
    assert collect_sorted_tuples(one_pair, *columns) == [usd_row]
    assert set(get_local_path(refreshed).rglob("*")) == files_before


def test_pair_filter_is_pushed_down_to_every_mart_scan(refreshed, capsys):
    dashboard = Dashboard(refreshed, YEARS, threshold_pct=5, pair="USD/PHP")
    assert collect_sorted_tuples(dashboard.cards(), "triggered") == [(False,)]
    for df in (dashboard.cards(), dashboard.chart()):
        df.explain("formatted")
        pushed_filters = [
            line
            for line in capsys.readouterr().out.splitlines()
            if "PushedFilters" in line
        ]
        assert pushed_filters and all(
            "EqualTo(currency_pair,USD/PHP)" in line for line in pushed_filters
        )


def test_export_excludes_rates_loaded_after_mart_refresh(spark, refreshed, tmp_path):
    export.export_from_marts(refreshed, str(tmp_path))
    daily_rates = export.read_dataset(spark, str(tmp_path), export.RECENT_DAILY_RATES)
    assert set(collect_sorted_tuples(daily_rates, "rate")) == {(50,), (51,), (60,)}


@pytest.mark.parametrize(
    "table", [*tables.MARTS, tables.CROSS_RATES], ids=lambda table: table.name
)
def test_missing_or_partially_written_table_raises(
    refreshed, warehouse, table, tmp_path
):
    source_dir = get_local_path(refreshed)
    shutil.copytree(
        source_dir, warehouse.root, ignore=shutil.ignore_patterns(table.name)
    )
    with pytest.raises(FileNotFoundError, match=table.name):
        Dashboard(warehouse, YEARS)

    shutil.copytree(source_dir / table.name, warehouse.path(table))
    simulate_interrupted_commit(warehouse, table)
    with pytest.raises(IncompleteWriteError, match=table.name):
        Dashboard(warehouse, YEARS)
    with pytest.raises(IncompleteWriteError, match=table.name):
        export.export_from_marts(warehouse, str(tmp_path / "report"))


def test_published_manifest_matches_loaded_tables(spark, data_dir, sql):
    loaded_db = DuckDbRunner(
        data_dir,
        fx_daily=sql.table(loading_sql.LOADED_RATES),
        cross_rates=sql.table(loading_sql.LOADED_CROSS_RATES),
        cpi_monthly=sql.table(loading_sql.LOADED_CPI),
    )
    expected = loaded_db.table(
        f"""WITH failed AS MATERIALIZED (FROM ({audits_sql.QUALITY_REPORT}) WHERE failures > 0),
            measures (dataset, symbol, measure, marts) AS (
                SELECT 'monthly_summary', currency_pair, avg_volatility,
                       ['trend_mart', 'volatility_mart'] FROM ({reports_sql.MONTHLY_SUMMARY})
                UNION ALL SELECT 'recent_daily_rates', currency_pair, avg_30d, ['trend_mart']
                FROM ({reports_sql.RECENT_DAILY_RATES})
                UNION ALL SELECT 'recent_real_rates', currency_pair, real_rate, ['real_rate_mart']
                FROM ({reports_sql.RECENT_REAL_RATES}))
            SELECT * EXCLUDE (marts),
                   (SELECT count(*) FROM failed WHERE list_contains(marts, relation)) failed_checks
            FROM ({reports_sql.REPORT_MANIFEST})
            LEFT JOIN (SELECT dataset, symbol, marts, sum(measure) AS measure_sum
                       FROM measures GROUP BY ALL) USING (dataset, symbol)"""
    )
    assert_same_rows(reports.load_and_publish(spark, data_dir), expected)


def test_report_date_defaults_to_today(spark, awkward_dir):
    override_today(None)
    assert max(
        collect_sorted_tuples(reports.latest_rates(spark, awkward_dir), "rate_date")
    ) > (REPORT_DATE,)
