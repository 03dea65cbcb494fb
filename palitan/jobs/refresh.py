"""Full and incremental refreshes of the marts from the raw tables."""

from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import date_sub, expr, lit

from palitan.jobs.load import new_load_id
from palitan.operators.lookup import Lookup
from palitan.operators.monthly import deflated_months
from palitan.operators.series import (
    by_pair,
    build_daily_series,
    forward_fill_daily,
    get_quotes_as_of,
    filter_valid_loads,
    with_ticks,
)
from palitan.operators.trend import LOOKBACK_DAYS, trend_mart
from palitan.operators.volatility import volatility_mart
from palitan.runtime import cached, run_concurrently
from palitan.sources.tables import (
    HOME_CPI,
    MARTS,
    RATES,
    REAL_RATE_MART,
    TREND_MART,
    VOLATILITY_MART,
    Table,
)
from palitan.sources.warehouse import Warehouse

# The (date, rate, main measure) columns used in each mart's control totals.
_CONTROL_TOTAL_COLUMNS = {
    TREND_MART: ("rate_date", "rate", "avg_30d"),
    VOLATILITY_MART: ("rate_date", "rate", "vol_30d"),
    REAL_RATE_MART: ("month", "nominal_rate", "real_rate"),
}

_DAILY_MARTS = {TREND_MART: trend_mart, VOLATILITY_MART: volatility_mart}
# Also store the CPI date, which is the sort tiebreaker when a month has two CPI values.
_DATED_REAL_RATES = REAL_RATE_MART.with_columns(*REAL_RATE_MART.origin)


def refresh_marts(
    raw_rates: DataFrame, cpi: DataFrame, warehouse: Warehouse, as_of: date
) -> None:
    """Rebuild all three marts through ``as_of``, cleaning the raw rates only once.

    If a mart fails to build, it keeps its previous data and the job fails. The marts may then be
    inconsistent, so none is served or exported until a refresh succeeds.
    """
    builders = {**_DAILY_MARTS, _DATED_REAL_RATES: partial(deflated_months, cpi=cpi)}

    def rebuild(mart: Table, series: DataFrame) -> None:
        warehouse.replace(mart, builders[mart](series))

    with warehouse.changing(*MARTS), cached(
        get_quotes_as_of(raw_rates, as_of)
    ) as quotes:
        series = forward_fill_daily(quotes, as_of)
        run_concurrently(
            warehouse.spark, *(partial(rebuild, mart, series) for mart in builders)
        )


def refresh_from_warehouse(warehouse: Warehouse, as_of: date) -> None:
    """Rebuild the marts from the raw tables of the same warehouse."""
    refresh_marts(warehouse.read(RATES), warehouse.read(HOME_CPI), warehouse, as_of)


def update_marts(warehouse: Warehouse, touched: DataFrame, as_of: date) -> None:
    """Incrementally update marts built through ``as_of`` after ``touched`` rates are written."""
    with warehouse.changing(*MARTS):
        run_concurrently(
            warehouse.spark,
            *(
                partial(update_daily_mart, warehouse, mart, touched, as_of)
                for mart in _DAILY_MARTS
            ),
            partial(_update_real_rates, warehouse, touched, as_of),
        )


def update_daily_mart(
    warehouse: Warehouse, mart: Table, touched: DataFrame, as_of: date
) -> DataFrame:
    """Update the trend or volatility mart and return the changed rows with their ``outcome``.

    Only pairs in ``touched`` are recomputed, each from the start of its earliest affected year,
    because one rate can change the range for the whole year. The result reads the mart lazily, so
    consume it before the next write.
    """
    start_expr = expr("trunc(min(rate_date), 'year') AS start")
    start_dates = Lookup(
        touched.groupBy("currency_pair").agg(start_expr), ["currency_pair"]
    )
    first_year = touched.selectExpr(
        f"least(year(min(rate_date)), {as_of.year})"
    ).first()[0]

    quotes = with_ticks(
        by_pair(start_dates.join(filter_valid_loads(warehouse.read(RATES)), "inner"))
    )
    series = forward_fill_daily(quotes, as_of, since=date_sub("start", LOOKBACK_DAYS))
    recomputed = start_dates.join(_DAILY_MARTS[mart](series), "inner").filter(
        "rate_date >= start"
    )

    years = range(first_year, as_of.year + 1)
    load_id = new_load_id()
    warehouse.merge(mart, recomputed, years, load_id=load_id, unless_equal=True)
    changes = warehouse.read_outcomes(mart, load_id, years).filter("outcome != 'kept'")
    return changes.replace("replaced", "updated", "outcome")


def compute_control_totals(warehouse: Warehouse) -> DataFrame:
    """Compute row counts, date ranges and sums per stored mart, currency pair and year."""
    totals = (
        warehouse.read(mart)
        .groupBy(
            lit(mart.name).alias("mart"),
            "currency_pair",
            expr(f"year({date_col}) AS year"),
        )
        .agg(
            expr("count(*) AS n_rows"),
            expr(f"min({date_col}) AS first_date"),
            expr(f"max({date_col}) AS last_date"),
            expr(f"CAST(sum({rate_col}) AS DECIMAL(38, 4)) AS rate_sum"),
            expr(f"round(double(sum({measure_col})), 6) AS measure_sum"),
        )
        for mart, (date_col, rate_col, measure_col) in _CONTROL_TOTAL_COLUMNS.items()
    )
    return reduce(DataFrame.unionByName, totals)


def _update_real_rates(warehouse: Warehouse, touched: DataFrame, as_of: date) -> None:
    affected_pairs = Lookup(
        touched.select("currency_pair").distinct(), ["currency_pair"]
    )
    series = build_daily_series(
        affected_pairs.join(warehouse.read(RATES), "left_semi"), as_of
    )
    warehouse.recover(REAL_RATE_MART)
    unchanged = affected_pairs.join(warehouse.read(_DATED_REAL_RATES), "left_anti")
    recomputed = deflated_months(series, warehouse.read(HOME_CPI)).select(
        unchanged.columns
    )
    warehouse.replace(_DATED_REAL_RATES, unchanged.union(recomputed))
