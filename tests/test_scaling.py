"""Tests that force large-input code paths on small datasets and check physical plans."""

import random
import re
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import expr

from palitan.operators import comovement, lookup, revisions, trend, volatility
from palitan.operators.components import find_connected_components
from palitan.operators.lookup import Lookup
from palitan.operators.series import build_daily_series, get_quotes_as_of
from palitan.operators.valuation import RateHistory, compute_historical_values
from palitan.plans import (
    alerts,
    audits,
    audits_sql,
    documents,
    markets,
    markets_sql,
    marts,
    reports,
)
from palitan.runtime import cached, get_parallelism
from palitan.sources.inputs import CONTRACTS, RATE_LOADS
from tests.support.compare import DuckDbRunner, assert_same_rows, collect_sorted_tuples
from tests.support.rows import (
    REPORT_DATE,
    make_arrow_table,
    make_daily_loads,
    parse_utc_timestamp,
)


def get_physical_plan(df, capsys):
    df.explain()
    return capsys.readouterr().out


@pytest.mark.usefixtures("nothing_fits_a_broadcast")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_unsalted_join(spark, how):
    facts = spark.range(3_000).selectExpr(
        "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS k", "id"
    )
    lookup_table = spark.range(0, 3_000, 2).selectExpr("int(id) AS k", "-id AS value")
    salted = Lookup(lookup_table, ["k"]).join(facts, how)
    assert collect_sorted_tuples(salted) == collect_sorted_tuples(
        facts.join(lookup_table, "k", how)
    )


@pytest.mark.usefixtures("nothing_fits_a_broadcast")
def test_salted_lookup_supports_self_join(spark):
    facts = spark.range(30).groupBy("id").agg(expr("min(id % 2) AS k"))
    joined = Lookup(facts.groupBy("k").count(), ["k"]).join(facts)
    assert collect_sorted_tuples(joined, "count") == [(15,)] * 30


def test_lookup_is_broadcast_only_when_measured_size_is_within_limit(
    spark, monkeypatch, capsys
):
    monkeypatch.setattr(lookup, "BROADCAST_LIMIT_BYTES", 100_000)
    for length, is_shuffled in ((10, False), (10_000, True)):
        lookup_table = spark.range(10).selectExpr(
            "id", f"sequence(1, {length}) AS values"
        )
        joined = Lookup(lookup_table, ["id"]).join(spark.range(100))
        assert ("SortMergeJoin" in get_physical_plan(joined, capsys)) == is_shuffled


@pytest.mark.usefixtures("nothing_fits_a_broadcast")
@pytest.mark.parametrize("hot_key", ["0", "NULL"])
def test_salted_lookup_spreads_hot_key_across_partitions(spark, settings, hot_key):
    if get_parallelism(spark) < 4:
        pytest.skip("with so few cores, no key exceeds a task's share")
    settings(
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "64"}
    )
    facts = spark.range(20_000).selectExpr(f"IF(id % 4 > 0, {hot_key}, id) AS k", "id")
    joined = Lookup(spark.range(100).toDF("k"), ["k"]).join(facts)
    partition_sizes = (
        joined.selectExpr("spark_partition_id() AS task")
        .toArrow()["task"]
        .value_counts()
    )
    assert max(partition_sizes.field("counts").to_pylist()) < 9_000


@pytest.mark.usefixtures("nothing_fits_a_broadcast")
def test_historical_values_scan_contracts_only_twice(spark, awkward_dir):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    contracts = CONTRACTS.read(spark, awkward_dir)
    history = RateHistory(
        build_daily_series(RATE_LOADS.read(spark, awkward_dir), REPORT_DATE)
    )
    instrumented = contracts.mapInArrow(count_rows, contracts.schema)
    n_contracts = len(
        collect_sorted_tuples(
            compute_historical_values(instrumented, history, REPORT_DATE)
        )
    )
    assert rows_read.value == 2 * n_contracts


@pytest.mark.parametrize("shape", ["chain", "star", "random"])
def test_connected_components_match_set_union_reference(spark, shape):
    rng = random.Random(1)
    nodes = rng.sample(range(1_000), 120)
    edges = {
        "chain": list(zip(nodes, nodes[1:])),
        "star": [(max(nodes), node) for node in nodes],
        "random": [(rng.choice(nodes), rng.choice(nodes)) for _ in range(70)],
    }[shape]
    component_by_node = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = component_by_node[src] | component_by_node[dst]
        component_by_node.update(dict.fromkeys(merged, merged))
    expected = [
        (node, min(group))
        for node, group in component_by_node.items()
        if node != min(group)
    ]
    assert_same_rows(
        find_connected_components(spark.createDataFrame(edges, "a int, b int")),
        expected,
    )


def test_long_chain_converges_to_single_component(spark):
    roots = find_connected_components(
        spark.range(20_000).selectExpr("id", "id + 1 AS next")
    )
    assert collect_sorted_tuples(roots.groupBy("root").count()) == [(0, 20_000)]


def test_peers_and_blocs_are_independent_of_block_size(spark, data_dir, sql):
    vectors = comovement.build_return_vectors(
        RATE_LOADS.read(spark, data_dir), REPORT_DATE
    )
    peers = comovement.find_closest_peers(vectors, block_size=2)
    assert_same_rows(peers, sql.table(markets_sql.CLOSEST_PEERS))
    blocs = comovement.find_currency_blocs(vectors, block_size=2)
    assert_same_rows(blocs, sql.table(markets_sql.CURRENCY_BLOCS))


def test_revision_history_merges_hot_key_versions_across_slices(spark, awkward_dir):
    rng = random.Random(2)
    start = parse_utc_timestamp("2024-01-01")
    rows = []
    for pair, change_probability in {
        "STEADY": 0,
        "RARE": 0.01,
        "OFTEN": 0.3,
        "ALWAYS": 1,
    }.items():
        rate = 1
        for step in range(600):
            rate = 3 - rate if rng.random() < change_probability else rate
            loaded_at = start + timedelta(seconds=step**2)
            rows += [
                ("2024-01-01", pair, rate, rng.choice("ab"), loaded_at)
            ] * rng.randint(1, 2)
    rows += [("2024-01-01", "COPIES", 5, "a", start)] * 200
    rows += [("2024-01-01", "QUIET", 5, "a", start)]
    loads = make_arrow_table(RATE_LOADS, rows)
    versions = revisions.build_revision_history(
        spark.createDataFrame(loads), max_loads_per_task=100
    )
    assert_same_rows(
        versions,
        DuckDbRunner(awkward_dir, fx_daily=loads).table(audits_sql.REVISION_HISTORY),
    )


@pytest.mark.parametrize("mart", [trend.trend_mart, volatility.volatility_mart])
def test_mart_rows_are_unaffected_by_duplicates_row_order_and_other_pairs(
    spark, awkward_dir, mart
):
    loads = RATE_LOADS.read(spark, awkward_dir)
    pair_filter = "currency_pair = 'TIE/PHP'"
    single_pair_mart = mart(
        build_daily_series(loads.where(pair_filter).distinct(), REPORT_DATE)
    )
    duplicated_loads = loads.union(loads).repartition(7, "loaded_at")
    with cached(mart(build_daily_series(duplicated_loads, REPORT_DATE))) as full_mart:
        assert_same_rows(full_mart.where(pair_filter), single_pair_mart.toArrow())


@pytest.mark.parametrize("decay", [0.01, 0.94])
def test_ewma_volatility_carries_state_across_blocks(spark, decay):
    rates = np.random.default_rng(3).uniform(50, 60, 8_000).round(4)
    quotes = get_quotes_as_of(
        make_daily_loads(spark, date(2000, 1, 1), USD=rates), REPORT_DATE
    )
    squared_returns = pd.Series(np.log(rates[1:] / rates[:-1]) ** 2)
    actual = collect_sorted_tuples(
        volatility.compute_ewma_volatility(quotes, decay), "rate_date", "ewma_vol"
    )
    expected = squared_returns.ewm(alpha=1 - decay, adjust=False).mean() ** 0.5
    np.testing.assert_allclose([vol for _, vol in actual], expected, rtol=1e-9)


@pytest.mark.parametrize(
    "plan",
    [
        marts.staged_rates,
        marts.trend_mart,
        marts.volatility_mart,
        marts.real_rate_mart,
        marts.trading_day_metrics,
        reports.kpi_snapshot,
        reports.monthly_summary,
        alerts.alert_threshold_sweep,
        audits.source_disagreement,
        audits.month_end_restatements,
        markets.regime_spells,
        markets.yearly_drawdown,
        markets.ewma_volatility,
    ],
)
def test_series_plans_preaggregate_loads_and_shuffle_by_pair_once(
    spark, awkward_dir, capsys, plan
):
    plan_text = get_physical_plan(plan(spark, awkward_dir), capsys)
    pair_exchange, quote_exchange = re.findall(r"\bExchange (\w+\(.*\))", plan_text)
    assert re.fullmatch(r"hashpartitioning\(currency_pair#\d+, \d+\)", pair_exchange)
    assert "partial_" in plan_text[plan_text.index(quote_exchange) :]
    assert "PushedFilters: [IsNotNull" in plan_text
    assert not re.search("Python|Pandas|Cartesian|NestedLoop", plan_text)


def test_pages_are_parsed_once_for_all_document_types(spark, awkward_dir, capsys):
    plan_text = get_physical_plan(documents.rejected_cells(spark, awkward_dir), capsys)
    assert (plan_text.count("FileScan"), plan_text.count("read_bodies(")) == (1, 1)
