"""Data quality checks and profiling for the raw tables, staged series and marts."""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date
from functools import reduce
from itertools import starmap

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_distinct, count_if, expr, lit, when

from palitan.defaults import MAJOR_PAIRS, REGIMES
from palitan.functions.dates import date_sql, count_weekdays
from palitan.functions.fixed_point import (
    TICKS_PER_UNIT,
    TICKS_PER_100_PERCENT,
    scalar_to_ticks,
)
from palitan.functions.text import is_pair
from palitan.functions.windows import PAIR_DATE_WINDOW
from palitan.operators.monthly import real_rate_mart
from palitan.operators.series import (
    forward_fill_daily,
    mark_filled_days,
    staged_rates,
    with_ticks,
)
from palitan.operators.trend import with_trend, with_year_range
from palitan.operators.volatility import with_volatility


@dataclass(frozen=True)
class QualityChecks:
    """Column constraints for a relation. ``unique`` is checked within each currency pair."""

    not_null: Sequence[str] = ()
    unique: Sequence[str] = ()
    accepted_values: Mapping[str, Sequence[str]] = field(default_factory=dict)


def build_quality_checks(
    pairs: Sequence[str] = MAJOR_PAIRS,
) -> dict[str, QualityChecks]:
    """Build the checks for the staged series and marts, with ``pairs`` as the accepted pairs."""
    return {
        "staged_rates": QualityChecks(
            not_null=("rate_date", "currency_pair", "rate", "source"),
            unique=("rate_date",),
            accepted_values={"currency_pair": pairs},
        ),
        "trend_mart": QualityChecks(
            not_null=("rate_date", "rate", "avg_30d", "ytd_low", "ytd_high"),
            unique=("rate_date",),
        ),
        "volatility_mart": QualityChecks(
            not_null=("rate_date", "vol_regime"),
            unique=("rate_date",),
            accepted_values={"vol_regime": REGIMES},
        ),
        "real_rate_mart": QualityChecks(
            not_null=("month", "nominal_rate"), unique=("month",)
        ),
    }


def build_relations(
    loads: DataFrame, cpi: DataFrame, as_of: date
) -> dict[str, DataFrame]:
    """Build the staged series and the three marts, keyed by name.

    The three daily relations have the same rows, so they share one DataFrame with all their
    columns. A query over all relations scans the load log once.
    """
    series = forward_fill_daily(
        with_ticks(staged_rates(loads, as_of, fill=False)), as_of
    )
    daily = with_volatility(
        with_trend(with_year_range(with_ticks(mark_filled_days(series))))
    )
    return {
        **dict.fromkeys(["staged_rates", "trend_mart", "volatility_mart"], daily),
        "real_rate_mart": real_rate_mart(series, cpi),
    }


def quality_report(
    relations: Mapping[str, DataFrame],
    checks: Mapping[str, QualityChecks] | None = None,
) -> DataFrame:
    """Run the checks for each relation and return one row per check with its failure count.

    Relations that share a DataFrame are checked in a single pass.
    """
    checks = checks or build_quality_checks()
    checks_by_df = defaultdict(dict)
    for name, relation in relations.items():
        checks_by_df[relation][name] = checks[name]
    return reduce(DataFrame.unionByName, starmap(_run_checks, checks_by_df.items()))


def build_raw_quality_report(loads: DataFrame, as_of: date) -> DataFrame:
    """Count invalid values and duplicate keys in the raw load log, per source.

    Counts are rolled up from key to pair to source, so the log is read once.
    """
    row_predicates = {
        "n_rows": "true",
        "null_rates": "rate IS NULL",
        "nonpositive_rates": "rate <= 0",
        "null_load_times": "loaded_at IS NULL",
        "future_dates": f"rate_date > {date_sql(as_of)}",
    }
    sum_exprs = [expr(f"sum({name}) AS {name}") for name in row_predicates]
    return (
        loads.groupBy("source", "currency_pair", "rate_date")
        .agg(
            *(
                expr(f"count_if({pred}) AS {name}")
                for name, pred in row_predicates.items()
            )
        )
        .groupBy("source", "currency_pair")
        .agg(*sum_exprs, expr("count_if(n_rows > 1) AS repeated_keys"))
        .groupBy("source")
        .agg(
            *sum_exprs,
            expr("sum(repeated_keys) AS repeated_keys"),
            count_if(~is_pair("currency_pair")).alias("bad_pairs"),
        )
    )


def get_raw_table_status(
    rates: DataFrame, cross_rates: DataFrame, cpi: DataFrame
) -> DataFrame:
    """Return the row count and freshness of the three raw tables, before any cleaning."""
    tables = {
        "fx_daily": (rates, "rate_date"),
        "cross_rates": (cross_rates, "rate_date"),
        "cpi_monthly": (cpi, "period_date"),
    }
    statuses = (
        table.select(
            lit(name).alias("table_name"),
            expr("count(*) AS n_rows"),
            expr(f"max({date_col}) AS latest_date"),
            expr("max(loaded_at) AS last_loaded_at"),
        )
        for name, (table, date_col) in tables.items()
    )
    return reduce(DataFrame.unionByName, statuses)


def compute_series_coverage(quotes: DataFrame, as_of: date) -> DataFrame:
    """Compute each pair's date range, staleness and gaps between quotes, without forward filling."""
    next_date = (
        f"lead(rate_date, 1, date_add({date_sql(as_of)}, 1)) OVER {PAIR_DATE_WINDOW}"
    )
    gaps = quotes.selectExpr(
        "*",
        "date_add(rate_date, 1) AS gap_start",
        f"datediff({next_date}, rate_date) - 1 AS gap",
    )
    totals = gaps.groupBy("currency_pair").agg(
        expr("min(rate_date) AS first_date"),
        expr("max(rate_date) AS last_date"),
        expr("count(*) AS n_quotes"),
        expr("sum(gap) AS missing_days"),
        F.sum(count_weekdays("gap_start", "gap")).alias("missing_weekdays"),
        expr("min(struct(-gap, gap_start, gap)) AS longest"),
    )
    return totals.selectExpr(
        "* EXCEPT (longest)",
        f"datediff({date_sql(as_of)}, last_date) AS stale_days",
        "longest.gap AS longest_gap",
        "IF(longest.gap > 0, longest.gap_start, NULL) AS gap_start",
    )


def find_outlier_quotes(
    quotes: DataFrame, half_window: int = 5, tolerance_pct: float = 20
) -> DataFrame:
    """Find quotes that deviate from a centred rolling median by more than ``tolerance_pct``.

    The window covers the quote itself and ``half_window`` quotes on each side.
    """
    neighbours = [
        f"lag(ticks, {n}) OVER {PAIR_DATE_WINDOW}"
        for n in range(-half_window, half_window + 1)
        if n
    ]
    pct_scale = TICKS_PER_100_PERCENT
    tolerance = scalar_to_ticks(tolerance_pct)
    # Only sort windows whose range exceeds the tolerance; the rest cannot contain an outlier.
    candidates = quotes.selectExpr(
        "*", f"array(ticks, {', '.join(neighbours)}) AS around"
    ).filter(
        f"(array_max(around) - array_min(around)) * {pct_scale} > array_min(around) * {tolerance}"
    )
    twice_median = (
        "ranked[int((size(ranked) - 1) div 2)] + ranked[int(size(ranked) div 2)]"
    )
    outliers = (
        candidates.selectExpr("*", "sort_array(array_compact(around)) AS ranked")
        .selectExpr("*", f"IF(size(ranked) >= 3, {twice_median}, NULL) AS twice_median")
        .filter(
            f"abs(2 * ticks - twice_median) * {pct_scale} > twice_median * {tolerance}"
        )
    )
    return outliers.selectExpr(
        "currency_pair",
        "rate_date",
        "rate",
        "source",
        f"twice_median / {2 * TICKS_PER_UNIT} AS median_rate",
        "100 * (2 * ticks - twice_median) / twice_median AS deviation_pct",
    )


def _run_checks(
    relation: DataFrame, checks_by_name: Mapping[str, QualityChecks]
) -> DataFrame:
    """Run all checks on a DataFrame in a single pass."""
    failure_counts, duplicate_flags = {}, {}
    for name, checks in checks_by_name.items():
        for column in checks.not_null:
            failure_counts[name, column, "not_null"] = expr(
                f"count_if({column} IS NULL)"
            )
        for column, values in checks.accepted_values.items():
            invalid_value = when(~col(column).isin(*values), col(column))
            failure_counts[name, column, "accepted_values"] = count_distinct(
                invalid_value
            )
        for column in checks.unique:
            # Count each duplicated value once, at its second row, using the marts' sort order.
            window = f"(PARTITION BY currency_pair ORDER BY {column})"
            lag_1, lag_2 = (f"lag({column}, {n}) OVER {window}" for n in (1, 2))
            is_first_duplicate = f"{column} = {lag_1} AND NOT ({column} <=> {lag_2})"
            duplicate_flags[f"{column}_repeats"] = expr(is_first_duplicate)
            failure_counts[name, column, "unique"] = count_if(f"{column}_repeats")

    stack_args = ", ".join(
        f"'{name}', '{column}', '{check}', counts[{index}]"
        for index, (name, column, check) in enumerate(failure_counts)
    )
    counts = relation.withColumns(duplicate_flags).agg(
        array(*failure_counts.values()).alias("counts")
    )
    return counts.selectExpr(
        f"stack({len(failure_counts)}, {stack_args}) AS (relation, column_name, check_name, failures)"
    )
