"""Approximate quantiles and distinct counts from mergeable sketches, in bounded memory per group."""

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import expr

from palitan.operators.series import with_previous

# The relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000

# 2^15 HyperLogLog registers give distinct counts a standard error of 0.6 percent.
REGISTER_BITS = 15


def estimate_move_quantiles(quotes: DataFrame) -> DataFrame:
    """Estimate yearly quantiles of the absolute percent change between consecutive quotes."""
    lagged = with_previous(quotes).filter("previous_ticks IS NOT NULL")
    by_year = lagged.groupBy(expr("year(rate_date) AS year"))
    return _estimate_quantiles(
        by_year, "100 * abs(ticks - previous_ticks) / previous_ticks", "n_moves"
    )


def estimate_contract_quantiles(valuations: DataFrame) -> DataFrame:
    """Estimate contract value quantiles per pair and overall. The overall row has a null pair."""
    priced = valuations.filter("value_now IS NOT NULL")
    return _estimate_quantiles(
        priced.rollup("currency_pair"), "double(value_now)", "n_contracts"
    )


def profile_loads(loads: DataFrame) -> DataFrame:
    """Count loads and estimate distinct pairs and quotes per source and year.

    Rows with a null year are totals across all years. They merge the yearly sketches, so each load
    is hashed only once.
    """
    yearly_sketches = loads.groupBy("source", expr("year(rate_date) AS year")).agg(
        expr("count(*) AS n_loads"),
        expr(f"hll_sketch_agg(xxhash64(currency_pair), {REGISTER_BITS}) AS pairs"),
        expr(
            f"hll_sketch_agg(xxhash64(currency_pair, rate_date), {REGISTER_BITS}) AS quotes"
        ),
    )
    return yearly_sketches.groupingSets(
        [["source", "year"], ["source"]], "source", "year"
    ).agg(
        expr("sum(n_loads) AS n_loads"),
        expr("hll_sketch_estimate(hll_union_agg(pairs)) AS approx_pairs"),
        expr("hll_sketch_estimate(hll_union_agg(quotes)) AS approx_quotes"),
    )


def _estimate_quantiles(
    grouped: GroupedData, value_expr: str, count_alias: str
) -> DataFrame:
    summaries = grouped.agg(
        expr(f"count(*) AS {count_alias}"),
        expr(
            f"percentile_approx({value_expr}, array(0.5, 0.9, 0.99), {QUANTILE_ACCURACY}) AS cuts"
        ),
    )
    return summaries.selectExpr(
        "* EXCEPT (cuts)", "cuts[0] AS p50", "cuts[1] AS p90", "cuts[2] AS p99"
    )
