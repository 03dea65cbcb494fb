"""Aggregate exchange-rate exposure of contracts, per exporter and per alert."""

import math
from datetime import date, timedelta

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, sort_array

from palitan.functions.arrays import collect_in_order
from palitan.functions.dates import date_sql
from palitan.functions.windows import PAIR_DATE_WINDOW
from palitan.operators.lookup import Lookup
from palitan.operators.series import build_daily_series
from palitan.operators.valuation import round_pesos_sql, with_current_values
from palitan.runtime import get_parallelism


def filter_open_contracts(contracts: DataFrame, as_of: date) -> DataFrame:
    """Return the contracts signed on or before ``as_of`` and due on or after it."""
    return contracts.filter(
        f"signed_date <= {date_sql(as_of)} AND due_date >= {date_sql(as_of)}"
    )


def compute_exporter_exposure(
    contracts: DataFrame, latest_rates: DataFrame, as_of: date
) -> DataFrame:
    """Compute each exporter's open contract value in pesos, yearly swing and top pair by value."""
    open_contracts = filter_open_contracts(contracts, as_of).filter(
        "exporter_id IS NOT NULL"
    )
    per_pair = (
        with_current_values(open_contracts, latest_rates)
        .groupBy("exporter_id", "currency_pair")
        .agg(
            expr("count(*) AS n_contracts"),
            expr("count_if(value_now IS NULL) AS n_unpriced"),
            expr("sum(value_now) AS value"),
            expr("sum(year_swing) AS swing"),
        )
    )
    totals = per_pair.groupBy("exporter_id").agg(
        expr("sum(n_contracts) AS n_contracts"),
        expr("sum(n_unpriced) AS n_unpriced"),
        expr("sum(value) AS value_now"),
        expr("sum(swing) AS year_swing"),
        expr(
            "min(struct(-value, currency_pair, value)) FILTER (WHERE value IS NOT NULL) AS top"
        ),
    )
    return totals.selectExpr(
        "* EXCEPT (top)", "top.currency_pair AS top_pair", "top.value AS top_pair_value"
    )


def break_even(contracts: DataFrame, latest_rates: DataFrame, as_of: date) -> DataFrame:
    """Compute each open contract's break-even rate and its distance from the current rate.

    ``headroom_pct`` is the drop in the current rate that would reduce the margin to zero; it is
    negative if the margin is. Contracts need a positive amount, a cost and a rate to be included.
    """
    contracts_with_cost = filter_open_contracts(contracts, as_of).filter(
        "amount > 0 AND cost_php IS NOT NULL"
    )
    rate_lookup = Lookup(
        latest_rates.select("currency_pair", "rate", "ytd_low"), ["currency_pair"]
    )
    return rate_lookup.join(contracts_with_cost, "inner").selectExpr(
        "contract_id",
        "currency_pair",
        f"{round_pesos_sql('amount * rate - cost_php')} AS margin_now",
        f"{round_pesos_sql('amount * ytd_low - cost_php')} AS margin_at_ytd_low",
        "double(cost_php) / amount AS break_even_rate",
        "100 * double(amount * rate - cost_php) / (amount * rate) AS headroom_pct",
    )


def compute_value_at_risk(
    contracts: DataFrame,
    loads: DataFrame,
    as_of: date,
    horizon_days: int = 30,
    n_scenarios: int = 365,
) -> DataFrame:
    """Compute the value at risk of each exporter's open contracts by historical simulation.

    Contracts are netted per exporter and pair, then repartitioned by exporter before the scenario
    join widens the rows. Each position's scenario gains form one vector, and vectors are summed in
    a fixed-size aggregation buffer regardless of how many pairs an exporter holds.
    """
    positions = (
        filter_open_contracts(contracts, as_of)
        .filter("exporter_id IS NOT NULL AND amount IS NOT NULL")
        .groupBy("exporter_id", "currency_pair")
        .agg(expr("count(*) AS n_positions"), expr("double(sum(amount)) AS amount"))
        .repartition(get_parallelism(contracts.sparkSession), "exporter_id")
    )
    scenarios = _scenario_gains(loads, as_of, horizon_days, n_scenarios)
    position_scenarios = Lookup(scenarios, ["currency_pair"]).join(positions, "inner")
    gains = array_to_vector(expr("transform(unit_gains, gain -> gain * amount)"))
    totals = position_scenarios.groupBy("exporter_id").agg(
        expr("sum(n_positions) AS n_positions"),
        sort_array(vector_to_array(Summarizer.sum(gains))).alias("gains"),
    )
    n_tail = math.ceil(n_scenarios / 20)
    return totals.selectExpr(
        "exporter_id",
        "n_positions",
        "0 - gains[0] AS worst_loss",
        f"0 - gains[{n_tail - 1}] AS var_95",
        f"aggregate(slice(gains, 1, {n_tail}), 0D, (loss, gain) -> loss - gain) / {n_tail}"
        " AS expected_shortfall",
    )


def compute_alert_impact(alerts: DataFrame, contracts: DataFrame) -> DataFrame:
    """Compute the affected contract and exporter counts and peso impact of each triggered alert.

    To avoid joining alerts to contracts, each pair's open position is tracked as running totals
    of daily deltas and sampled on the alert dates.
    """
    rate_changes = alerts.filter("triggered").selectExpr(
        "currency_pair",
        "rate_date",
        "CAST(today_rate AS DECIMAL(12, 4)) - CAST(yesterday_rate AS DECIMAL(12, 4)) AS move",
    )
    timeline = _daily_position_deltas(contracts).unionByName(
        rate_changes, allowMissingColumns=True
    )
    # The range frame includes deltas on the same date as the alert.
    running_totals = timeline.selectExpr(
        "currency_pair",
        "rate_date",
        f"coalesce(sum(contracts) OVER {PAIR_DATE_WINDOW}, 0) AS n_contracts",
        f"coalesce(sum(exporters) OVER {PAIR_DATE_WINDOW}, 0) AS n_exporters",
        f"coalesce(sum(amount) OVER {PAIR_DATE_WINDOW}, 0) AS open_amount",
        "move",
    )
    return running_totals.filter("move IS NOT NULL").selectExpr(
        "* EXCEPT (move)", "CAST(open_amount * move AS DECIMAL(38, 2)) AS peso_change"
    )


def _daily_position_deltas(contracts: DataFrame) -> DataFrame:
    """Compute the change in open contract count, exporter count and amount per pair and day."""
    events = contracts.filter(
        "currency_pair IS NOT NULL AND amount IS NOT NULL AND signed_date <= due_date"
    ).selectExpr(
        "currency_pair",
        "exporter_id",
        "stack(2, signed_date, 1, amount, date_add(due_date, 1), -1, -amount)"
        " AS (rate_date, contracts, amount)",
    )
    sum_exprs = (expr("sum(contracts) AS contracts"), expr("sum(amount) AS amount"))
    open_count_sql = "sum(contracts) OVER (PARTITION BY exporter_id, currency_pair ORDER BY rate_date)"
    holdings = (
        events.groupBy("exporter_id", "currency_pair", "rate_date")
        .agg(*sum_exprs)
        .selectExpr("*", f"{open_count_sql} AS held")
    )
    exporter_delta_sql = (
        "IF(exporter_id IS NULL, 0, int(held > 0) - int(held - contracts > 0))"
    )
    return holdings.groupBy("currency_pair", "rate_date").agg(
        *sum_exprs, expr(f"sum({exporter_delta_sql}) AS exporters")
    )


def _scenario_gains(
    loads: DataFrame, as_of: date, horizon_days: int, n_scenarios: int
) -> DataFrame:
    """Compute each pair's peso gain per unit in each scenario, zero-padding short histories."""
    start_date = as_of - timedelta(days=n_scenarios + horizon_days - 1)
    returns = build_daily_series(loads, as_of, start_date).selectExpr(
        "*",
        f"coalesce(ticks / lag(ticks, {horizon_days}) OVER {PAIR_DATE_WINDOW} - 1, 0) AS move",
    )
    return_vectors = (
        returns.filter(f"datediff({date_sql(as_of)}, rate_date) < {n_scenarios}")
        .groupBy("currency_pair")
        .agg(
            expr("double(max_by(rate, rate_date)) AS rate"),
            collect_in_order("move", "rate_date").alias("moves"),
        )
    )
    padding = f"array_repeat(0D, {n_scenarios} - size(moves))"
    return return_vectors.selectExpr(
        "currency_pair",
        f"concat({padding}, transform(moves, move -> move * rate)) AS unit_gains",
    )
