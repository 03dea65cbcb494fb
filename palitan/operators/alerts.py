"""Alerts on large daily rate changes."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from palitan.defaults import ALERT_THRESHOLD_PCT
from palitan.functions.arrays import search_sorted_right
from palitan.functions.dates import date_sql
from palitan.functions.fixed_point import TICKS_PER_UNIT
from palitan.functions.windows import FRAME_TO_PREVIOUS_ROW, PAIR_DATE_WINDOW
from palitan.operators.lookup import Lookup
from palitan.operators.series import get_last_loaded_rate, with_change

# Alert message templates.
TRIGGERED_MESSAGE = "⚠️ ALERT: Peso %s by %s%% today (₱%s → ₱%s)"
NO_ALERT_MESSAGE = "No alert. Daily move: %s%s%%"
NO_DATA_MESSAGE = "Insufficient data for alert check."

# Users choose a threshold in tenths of a percent, from 0.1 to 10.0.
THRESHOLD_STEPS = 100

_MOVES_PER_TIER = 128


def direction_sql(change: str) -> str:
    """Return a SQL expression for whether a rate change weakened or strengthened the peso."""
    return f"IF({change} > 0, 'weakened', 'strengthened')"


def check_daily_alerts(
    loads: DataFrame, as_of: date, threshold_pct: float = ALERT_THRESHOLD_PCT
) -> DataFrame:
    """Check whether each pair's day-over-day change on ``as_of`` meets the threshold."""
    today = date_sql(as_of)
    yesterday = date_sql(as_of - timedelta(days=1))
    # Group all other dates under NULL so that pairs with no quote on either day stay in the result.
    tagged_loads = loads.selectExpr(
        "*", f"IF(rate_date IN ({today}, {yesterday}), rate_date, NULL) AS day"
    )
    rates = (
        get_last_loaded_rate(tagged_loads, "currency_pair", "day")
        .groupBy("currency_pair")
        .agg(
            expr(f"max(IF(day = {today}, rate, NULL)) AS rate"),
            expr(f"max(IF(day = {yesterday}, rate, NULL)) AS day_before"),
        )
    )
    return _evaluate_alerts(rates, ["currency_pair"], threshold_pct)


def build_alert_history(
    quotes: DataFrame,
    threshold_pct: float = ALERT_THRESHOLD_PCT,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Run the daily check for every pair and quoted date, passing through the ``keep`` columns."""
    is_next_day = f"datediff(rate_date, lag(rate_date) OVER {PAIR_DATE_WINDOW}) = 1"
    rates = quotes.selectExpr(
        "*", f"IF({is_next_day}, lag(rate) OVER {PAIR_DATE_WINDOW}, NULL) AS day_before"
    )
    return _evaluate_alerts(rates, ["currency_pair", "rate_date", *keep], threshold_pct)


def with_alert_banner(
    trend: DataFrame, threshold_pct: float = ALERT_THRESHOLD_PCT
) -> DataFrame:
    """Add ``triggered`` and ``direction`` to trend rows based on their rounded daily change."""
    triggered = f"coalesce(abs(daily_change_pct) >= {threshold_pct}, false)"
    return trend.selectExpr(
        "*",
        f"{triggered} AS triggered",
        f"IF({triggered}, {direction_sql('daily_change_pct')}, NULL) AS direction",
    )


def sweep_thresholds(quotes: DataFrame, as_of: date) -> DataFrame:
    """Compute the alert count and last alert date for each pair and selectable threshold.

    Forward-filled days have zero change, so only quotes are needed. Each quote is bucketed by the
    highest threshold step it meets, then counts are accumulated in descending step order.
    """
    moves = with_change(quotes).selectExpr(
        "*",
        f"least(coalesce(abs(change), 0) div {TICKS_PER_UNIT // 10}, {THRESHOLD_STEPS}) AS reach",
    )
    buckets = moves.groupBy("currency_pair", "reach").agg(
        expr("count(*) AS n_moves"),
        expr("min(rate_date) AS first_date"),
        expr("max(rate_date) AS last_date"),
    )
    descending_window = "(PARTITION BY currency_pair ORDER BY reach DESC)"
    preceding_window = (
        f"(PARTITION BY currency_pair ORDER BY reach DESC {FRAME_TO_PREVIOUS_ROW})"
    )
    # Each row covers the steps in (reach, next_reach]. A pair's first quote always falls in
    # bucket 0, so together the ranges cover every step.
    step_ranges = buckets.selectExpr(
        "currency_pair",
        "reach",
        f"lag(reach, 1, {THRESHOLD_STEPS}) OVER {descending_window} AS next_reach",
        "min(first_date) OVER (PARTITION BY currency_pair) AS first_date",
        f"coalesce(sum(n_moves) OVER {preceding_window}, 0) AS n_alerts",
        f"max(last_date) OVER {preceding_window} AS last_alert",
    )
    steps = step_ranges.filter("reach < next_reach").selectExpr(
        "*", "explode(sequence(reach + 1, next_reach)) AS step"
    )
    return steps.selectExpr(
        "currency_pair",
        "CAST(step * 0.1 AS DECIMAL(3, 1)) AS threshold_pct",
        f"CAST(datediff({date_sql(as_of)}, first_date) AS BIGINT) AS n_days",
        "n_alerts",
        "last_alert",
    )


def summarize_subscriber_alerts(
    rules: DataFrame, series: DataFrame, default_pct: float = ALERT_THRESHOLD_PCT
) -> DataFrame:
    """Summarise the alerts each rule has triggered on its pair since it became active.

    To avoid joining rules to daily rows, each pair's moves are ranked by magnitude and packed into
    tiers. A rule scans only the tiers that meet its threshold, filters the one that straddles it,
    and locates its start date in each by binary search.
    """
    resolved_rules = rules.selectExpr(
        "rule_id",
        "currency_pair",
        f"coalesce(threshold_pct, {default_pct}D) AS threshold",
        f"coalesce(unix_date(active_from), {-(2**31)}L) AS first_day",
    )
    tiers = Lookup(_build_move_tiers(series, resolved_rules), ["currency_pair"])
    # Always keep tier 0, or the unmatched row, so that every rule appears in the result.
    candidates = tiers.join(resolved_rules).filter(
        "coalesce(tier, 0) = 0 OR largest >= threshold"
    )
    qualifying_moves = candidates.selectExpr(
        "rule_id",
        "first_day",
        """IF(smallest >= threshold, days,
              filter(days, (day, i) -> abs(pcts[i]) >= threshold)) AS days""",
        """IF(smallest >= threshold, rises,
              filter(days, (day, i) -> pcts[i] > 0 AND pcts[i] >= threshold)) AS rises""",
    )
    pre_activation_counts = {
        "early_days": search_sorted_right("days", "first_day - 1", _MOVES_PER_TIER),
        "early_rises": search_sorted_right("rises", "first_day - 1", _MOVES_PER_TIER),
    }
    return (
        qualifying_moves.withColumns(pre_activation_counts)
        .groupBy("rule_id")
        .agg(
            expr("coalesce(sum(array_size(days) - early_days), 0) AS n_alerts"),
            expr("coalesce(sum(array_size(rises) - early_rises), 0) AS n_weakened"),
            expr("date_from_unix_date(min(get(days, early_days))) AS first_alert"),
            expr(
                "date_from_unix_date(max(IF(early_days < size(days), element_at(days, -1), NULL)))"
                " AS last_alert"
            ),
        )
    )


def get_due_notifications(
    rules: DataFrame, latest: DataFrame, default_pct: float = ALERT_THRESHOLD_PCT
) -> DataFrame:
    """Return the active rules whose threshold is met by their pair's ``latest`` trend row."""
    moves = latest.select("currency_pair", "rate_date", "rate", "daily_change_pct")
    threshold = f"coalesce(threshold_pct, {default_pct}D)"
    matched = Lookup(moves, ["currency_pair"]).join(rules, "inner")
    triggered_rules = matched.filter(
        f"abs(daily_change_pct) >= {threshold} AND coalesce(active_from <= rate_date, true)"
    )
    return triggered_rules.selectExpr(
        "rule_id",
        "exporter_id",
        *moves.columns,
        f"{threshold} AS threshold_pct",
        f"{direction_sql('daily_change_pct')} AS direction",
    )


def _build_move_tiers(series: DataFrame, rules: DataFrame) -> DataFrame:
    """Pack each pair's moves into tiers of up to ``_MOVES_PER_TIER``, by descending magnitude.

    Moves below the pair's lowest rule threshold are dropped. Each tier's arrays are sorted by day.
    """
    min_thresholds = rules.groupBy("currency_pair").agg(
        expr("min(threshold) AS least_threshold")
    )
    moves = (
        with_change(series)
        .selectExpr(
            "*", "unix_date(rate_date) AS day", f"change / {TICKS_PER_UNIT} AS pct"
        )
        .join(min_thresholds.hint("merge"), "currency_pair")
        .filter("abs(pct) >= least_threshold")
    )
    rank = (
        "row_number() OVER (PARTITION BY currency_pair ORDER BY abs(pct) DESC, day) - 1"
    )
    tiers = (
        moves.selectExpr("*", f"({rank}) div {_MOVES_PER_TIER} AS tier")
        .groupBy("currency_pair", "tier")
        .agg(
            expr("min(abs(pct)) AS smallest"),
            expr("max(abs(pct)) AS largest"),
            expr("sort_array(collect_list(struct(day, pct))) AS moves"),
        )
    )
    return tiers.selectExpr(
        "* EXCEPT (moves)",
        "moves.day AS days",
        "moves.pct AS pcts",
        "filter(moves, move -> move.pct > 0).day AS rises",
    )


def _evaluate_alerts(
    rates: DataFrame, key_cols: list[str], threshold_pct: float
) -> DataFrame:
    """Build alerts from ``rate`` and ``day_before``, computing the change in floating point."""
    paired = rates.selectExpr(
        "*",
        "IF(day_before IS NULL, NULL, double(rate)) AS today_rate",
        "IF(rate IS NULL, NULL, double(day_before)) AS yesterday_rate",
    )
    moves = paired.selectExpr(
        "*", "(today_rate - yesterday_rate) / yesterday_rate * 100 AS change"
    )
    triggered = f"abs(change) >= {threshold_pct}D"
    magnitude = "CAST(abs(change) AS DECIMAL(18, 2))"
    return moves.selectExpr(
        *key_cols,
        f"coalesce({triggered}, false) AS triggered",
        "today_rate",
        "yesterday_rate",
        "round(change, 4) AS change_pct",
        f"""CASE WHEN change IS NULL THEN '{NO_DATA_MESSAGE}'
                 WHEN {triggered} THEN format_string(
                     '{TRIGGERED_MESSAGE}', {direction_sql("change")}, {magnitude}, day_before, rate)
                 ELSE format_string('{NO_ALERT_MESSAGE}', IF(change < 0, '-', '+'), {magnitude})
            END AS message""",
    )
