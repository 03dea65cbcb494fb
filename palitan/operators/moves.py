"""Rate movement analytics: implied dollar rates, top movers, drawdowns and swings."""

from fractions import Fraction

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from palitan.defaults import USD_PAIR
from palitan.functions.fixed_point import from_ticks, percent_change
from palitan.functions.windows import PAIR_DATE_WINDOW, YTD_WINDOW
from palitan.operators.alerts import direction_sql
from palitan.operators.series import with_change, with_previous


def compute_implied_dollar_rates(
    series: DataFrame, dollar_pair: str = USD_PAIR
) -> DataFrame:
    """Convert each non-dollar pair to units per dollar, removing the effect of peso movements."""
    is_dollar = col("currency_pair") == dollar_pair
    dollar_rates = series.where(is_dollar).selectExpr(
        "rate_date", "ticks AS dollar_ticks", "is_filled AS dollar_is_filled"
    )
    # The dollar series has one row per day, so it is small enough to broadcast.
    joined = series.where(~is_dollar).join(broadcast(dollar_rates), "rate_date")
    return joined.selectExpr("*", "dollar_ticks / ticks AS units").selectExpr(
        "currency_pair",
        "rate_date",
        "units AS units_per_usd",
        f"100 * (units / lag(units, 30) OVER {PAIR_DATE_WINDOW} - 1) AS change_30d_pct",
        "is_filled OR dollar_is_filled AS is_filled",
    )


def get_top_daily_movers(quotes: DataFrame, n_movers: int = 5) -> DataFrame:
    """Return each day's top pairs by absolute percentage change.

    Forward-filled days have no change, so only the quotes are needed.
    """
    rank = "row_number() OVER (PARTITION BY rate_date ORDER BY abs(change) DESC, currency_pair)"
    ranked = (
        with_change(quotes).where("change != 0").selectExpr("*", f"{rank} AS move_rank")
    )
    return ranked.where(f"move_rank <= {n_movers}").select(
        "rate_date",
        "move_rank",
        "currency_pair",
        "rate",
        from_ticks("change", precision=18).alias("daily_change_pct"),
        F.expr(f"{direction_sql('change')} AS direction"),
    )


def compute_yearly_drawdown(series: DataFrame) -> DataFrame:
    """Compute the maximum drawdown and its recovery date per pair and year."""
    with_running_peak = (
        with_previous(series)
        .selectExpr("*", "year(rate_date) AS year")
        .selectExpr("*", f"max(ticks) OVER {YTD_WINDOW} AS peak")
    )
    # A recovery can only occur on a day when the rate rises to its year-to-date high.
    recovery_candidate_sql = (
        "IF(ticks = peak AND ticks > previous_ticks, struct(rate_date, ticks), NULL)"
    )
    per_peak = with_running_peak.groupBy("currency_pair", "year", "peak").agg(
        F.expr("min(rate_date) AS peak_date"),
        F.expr("min(struct(ticks, rate_date)) AS trough"),
        F.expr(f"collect_list({recovery_candidate_sql}) AS climbs"),
    )
    # A scale of 26 decimal places preserves the exact ordering of any two distinct tick ratios.
    trough_ratio_sql = (
        "CAST(trough.ticks AS DECIMAL(25, 13)) / CAST(peak AS DECIMAL(12, 0))"
    )
    drawdown_sql = (
        f"struct({trough_ratio_sql}, trough.rate_date, trough.ticks, peak, peak_date)"
    )
    per_year = per_peak.groupBy("currency_pair", "year").agg(
        F.expr(f"min({drawdown_sql}) AS worst"),
        F.expr("flatten(collect_list(climbs)) AS climbs"),
    )
    lookahead_window = "(PARTITION BY currency_pair ORDER BY year DESC)"
    with_candidates = per_year.selectExpr(
        "*", f"flatten(collect_list(climbs) OVER {lookahead_window}) AS later_climbs"
    )
    is_recovery = (
        "climb -> climb.rate_date > worst.rate_date AND climb.ticks >= worst.peak"
    )
    has_drawdown = "worst.ticks < worst.peak"
    date_exprs = {
        "peak_date": "worst.peak_date",
        "trough_date": "worst.rate_date",
        "recovered_on": f"array_min(filter(later_climbs, {is_recovery}).rate_date)",
    }
    return with_candidates.select(
        "currency_pair",
        "year",
        F.abs(percent_change("worst.ticks", "worst.peak")).alias("drawdown_pct"),
        *(
            F.expr(f"IF({has_drawdown}, {expr}, NULL) AS {name}")
            for name, expr in date_exprs.items()
        ),
    )


def detect_rate_swings(quotes: DataFrame, swing_pct: float = 5) -> DataFrame:
    """Detect alternating peaks and troughs separated by swings of at least ``swing_pct``.

    Each swing's start depends on the previous swing's end, so each pair is scanned sequentially.
    """
    threshold = Fraction(str(swing_pct)) / 100

    def find_pair_turning_points(pair_pdf: pd.DataFrame) -> pd.DataFrame:
        pair_pdf = pair_pdf.sort_values("day", ignore_index=True)
        points = _find_turning_points(pair_pdf["ticks"].tolist(), threshold)
        if not points:
            return pd.DataFrame()
        turn_indices, kinds, confirmation_indices = map(list, zip(*points))
        confirmation_days = pair_pdf["day"].to_numpy()[confirmation_indices]
        return pair_pdf.iloc[turn_indices].assign(
            turn_kind=kinds, confirmed=confirmation_days
        )

    daily_ticks = quotes.selectExpr(
        "currency_pair", "unix_date(rate_date) AS day", "ticks"
    )
    turning_points = daily_ticks.groupBy("currency_pair").applyInPandas(
        find_pair_turning_points,
        "currency_pair string, day int, ticks bigint, turn_kind string, confirmed int",
    )
    return turning_points.select(
        "currency_pair",
        F.expr("date_from_unix_date(day) AS turn_date"),
        "turn_kind",
        from_ticks("ticks").alias("rate"),
        F.expr("date_from_unix_date(confirmed) AS confirmed_on"),
    )


def _find_turning_points(
    ticks: list[int], threshold: Fraction
) -> list[tuple[int, str, int]]:
    """Return ``(index, kind, confirmation_index)`` for each confirmed turning point."""
    denominator = threshold.denominator
    numerator = threshold.numerator
    turning_points = []
    low_idx = high_idx = 0
    last_kind = None
    for idx, rate in enumerate(ticks):
        if last_kind != "trough" and rate * denominator >= ticks[low_idx] * (
            denominator + numerator
        ):
            turning_points.append((low_idx, "trough", idx))
            last_kind, high_idx = "trough", idx
        elif last_kind != "peak" and rate * denominator <= ticks[high_idx] * (
            denominator - numerator
        ):
            turning_points.append((high_idx, "peak", idx))
            last_kind, low_idx = "peak", idx
        elif rate < ticks[low_idx]:
            low_idx = idx
        elif rate > ticks[high_idx]:
            high_idx = idx
    return turning_points
