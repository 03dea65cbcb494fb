"""Tests for the models and sketches, using brute-force references and expected properties."""

import itertools
import math
from collections import defaultdict
from datetime import date

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from palitan.models import alert_risk, bands, basket, clusters, eras, seasonal
from palitan.operators.series import get_quotes_as_of
from palitan.plans import audits, contracts, markets, modelling
from palitan.plans.common_sql import BY_DATE, QUOTES
from palitan.plans.contracts_sql import CURRENT_VALUES
from palitan.plans.marts_sql import MONTHLY_TOTALS, VOLATILITY_MART
from palitan.sources.inputs import RATE_LOADS
from tests.support.compare import assert_same_rows, dicts, collect_sorted_tuples
from tests.support.rows import REPORT_DATE, make_arrow_table, make_daily_loads

MONTHLY_MEANS = (
    f"SELECT *, month AS rate_date, total / n / 1e4 AS mean FROM ({MONTHLY_TOTALS})"
)


def group_by_pair(df, sort_column):
    groups = defaultdict(list)
    for row in sorted(dicts(df), key=lambda row: row[sort_column]):
        groups[row["currency_pair"]].append(row)
    return groups


def sum_squared_deviations(*groups):
    return sum(((group - group.mean(axis=0)) ** 2).sum() for group in groups)


def make_synthetic_quotes(spark, start_date=date(2025, 1, 1), **rates):
    return get_quotes_as_of(make_daily_loads(spark, start_date, **rates), REPORT_DATE)


def generate_random_walk(seed, n_days, step_std=0.01):
    return (
        50 * np.exp(np.random.default_rng(seed).normal(0, step_std, n_days).cumsum())
    ).tolist()


def test_rate_swings_match_brute_force_search(spark, data_dir, sql):
    expected = []
    for pair, (days, rates) in sql.by_pair(QUOTES, "rate_date", "rate").items():
        start, next_kinds = 0, {"peak", "trough"}
        for i, rate in enumerate(rates):
            low = min(rates[start : i + 1])
            high = max(rates[start : i + 1])
            if "trough" in next_kinds and 100 * rate >= 105 * low:
                expected.append(
                    (pair, days[rates.index(low, start)], "trough", low, days[i])
                )
                start, next_kinds = i, {"peak"}
            elif "peak" in next_kinds and 100 * rate <= 95 * high:
                expected.append(
                    (pair, days[rates.index(high, start)], "peak", high, days[i])
                )
                start, next_kinds = i, {"trough"}
    assert_same_rows(markets.rate_swings(spark, data_dir), expected)


def compute_reference_garch(squared_returns, alpha, beta):
    long_run_variance = squared_returns.mean()
    variance = long_run_variance + 0 * alpha
    log_likelihood = 0
    for squared_return in squared_returns:
        log_likelihood = log_likelihood - 0.5 * (
            np.log(variance) + squared_return / variance
        )
        variance = (
            long_run_variance * (1 - alpha - beta)
            + alpha * squared_return
            + beta * variance
        )
    return log_likelihood, np.sqrt(variance)


def test_garch_likelihood_is_no_worse_than_grid_search(spark, data_dir, sql):
    returns = sql.by_pair(f"FROM ({QUOTES}) WHERE p IS NOT NULL", "ln(u / p)")
    eligible = {
        pair: np.square(r) for pair, (r,) in returns.items() if len(r) >= 100 and any(r)
    }
    grid = np.array([(a, b) for a in range(50) for b in range(50 - a)]).T * 0.02
    fits = dicts(modelling.garch_volatility(spark, data_dir))
    assert sorted(fit["currency_pair"] for fit in fits) == sorted(eligible)
    for fit in fits:
        squared_returns = eligible[fit["currency_pair"]]
        alpha = fit["alpha"]
        beta = fit["beta"]
        assert fit["n_returns"] == len(squared_returns)
        assert min(alpha, beta) >= 0 and alpha + beta <= 0.99
        actual = (fit["log_likelihood"], fit["next_vol"])
        assert actual == pytest.approx(
            compute_reference_garch(squared_returns, alpha, beta), rel=1e-9
        )
        assert (
            fit["log_likelihood"]
            >= compute_reference_garch(squared_returns, *grid)[0].max() - 1e-6
        )


def test_basket_weights_match_least_squares_on_returns(spark, data_dir, sql):
    consecutive_sql = (
        f"FROM ({QUOTES}) QUALIFY rate_date - lag(rate_date) OVER ({BY_DATE}) = 1"
    )
    series = sql.by_pair(consecutive_sql, "rate_date", "ln(u / p)")
    returns = {pair: dict(zip(*columns)) for pair, columns in series.items()}
    anchors = [returns.pop(f"{code}/PHP", {}) for code in ("USD", "EUR", "JPY", "GBP")]
    expected = []
    for pair, pair_returns in returns.items():
        days = [day for day in pair_returns if all(day in anchor for anchor in anchors)]
        if len(days) >= 30:
            x = np.array([[*(anchor[day] for anchor in anchors), 1] for day in days])
            y = np.array([pair_returns[day] for day in days])
            weights = np.linalg.lstsq(x, y)[0]
            r_squared = 1 - np.var(y - x @ weights) / np.var(y) if np.ptp(y) else None
            expected.append((pair, len(days), *weights, r_squared))
    assert_same_rows(modelling.basket_weights(spark, data_dir), expected, atol=1e-10)


@pytest.mark.parametrize(
    "pound", [generate_random_walk(1, 40), [70] * 40], ids=["as dollar", "constant"]
)
def test_basket_weights_are_null_when_rank_deficient(spark, pound):
    walks = {
        code: generate_random_walk(seed, 40)
        for seed, code in enumerate(("XAA", "USD", "EUR", "JPY"))
    }
    fits = basket.fit_basket_weights(make_synthetic_quotes(spark, GBP=pound, **walks))
    assert collect_sorted_tuples(fits) == [("XAA/PHP", 39, *[None] * 6)]


def test_clusters_converge_with_low_within_cluster_variance(spark, data_dir, sql):
    result = modelling.cluster_pairs(spark, data_dir)
    profiles_sql = f"""
        SELECT currency_pair, avg(abs(ln(u / p))) AS mean_move, avg(ln(u / p)) AS drift,
               avg((1000 * abs(u - p) >= 15 * p)::INT) AS alert_share
        FROM ({QUOTES}) GROUP BY currency_pair HAVING count(p) >= 30"""
    assert_same_rows(result.drop("cluster_id"), sql.table(profiles_sql))

    rows = np.array(collect_sorted_tuples(result, *clusters.FEATURES, "cluster_id"))
    points = rows[:, :3] / rows[:, :3].std(axis=0)
    labels = rows[:, 3].astype(int)
    assert set(labels) == set(range(5))
    members = [points[labels == label] for label in range(5)]
    distances = np.array(
        [np.linalg.norm(points - m.mean(axis=0), axis=1) for m in members]
    )
    assert (distances.argmin(axis=0) == labels).all()
    assert sum_squared_deviations(*members) <= 0.6 * sum_squared_deviations(points)


@pytest.mark.parametrize("n_distinct", [1, 2, 4, 5])
def test_creates_one_cluster_per_distinct_profile_up_to_five(spark, n_distinct):
    profiles = spark.range(60).selectExpr(
        "string(id) AS currency_pair",
        f"pow(10, least(id, {n_distinct - 1})) AS mean_move",
        "0.1D AS drift",
        "0D AS alert_share",
    )
    assignments = set(
        collect_sorted_tuples(
            clusters.cluster_profiles(profiles), "cluster_id", "mean_move"
        )
    )
    assert sorted(label for label, _ in assignments) == list(range(n_distinct))


def test_clustering_raises_when_max_spread_is_exceeded(spark, monkeypatch):
    monkeypatch.setattr(clusters, "MAX_STARTS", 2)
    profiles = spark.range(12).selectExpr(
        *(f"double(id) AS {name}" for name in clusters.FEATURES)
    )
    with pytest.raises(ValueError, match="no 2 tight clusters"):
        clusters.cluster_profiles(profiles, n_clusters=2, max_spread=0.1)


def test_alert_risk_scores_every_holdout_quote(spark, data_dir, sql):
    result = modelling.alert_risk_model(spark, data_dir)
    holdout_sql = f"""
        SELECT currency_pair, rate_date, 1000 * abs(u - p) >= 15 * p AS big_move FROM ({QUOTES})
        WHERE p IS NOT NULL AND rate_date >= DATE '2025-07-01'"""
    assert_same_rows(result.drop("probability"), sql.table(holdout_sql))

    scored = pd.DataFrame(dicts(result))
    n_positive = scored.big_move.sum()
    n_negative = (~scored.big_move).sum()
    roc_auc = (
        scored.probability.rank()[scored.big_move].mean() - (n_positive + 1) / 2
    ) / n_negative
    assert scored.probability.between(0, 1).all()
    assert roc_auc >= 0.62
    assert scored.probability.mean() == pytest.approx(scored.big_move.mean(), abs=0.08)


def test_alert_risk_has_no_target_leakage(spark):
    def predict_probabilities(last_rate):
        walks = {
            "XAA": [*generate_random_walk(1, 220), last_rate],
            "XBB": generate_random_walk(2, 220),
        }
        quotes = make_synthetic_quotes(spark, **walks)
        return collect_sorted_tuples(
            alert_risk.predict_alert_risk(quotes, date(2025, 7, 1)), "probability"
        )

    np.testing.assert_allclose(
        predict_probabilities(50), predict_probabilities(5000), rtol=1e-9
    )


def test_alert_risk_defaults_to_fifty_percent_without_training_data(spark):
    scored = alert_risk.predict_alert_risk(
        make_synthetic_quotes(spark, XAA=[50, 50.75, 50.8]), date(2024, 1, 1)
    )
    assert collect_sorted_tuples(scored, "big_move", "probability") == [
        (False, 0.5),
        (True, 0.5),
    ]


def test_learned_regimes_maximize_explained_variance(spark, data_dir, sql):
    mart = sql.by_pair(VOLATILITY_MART, "vol_30d")
    vols_by_pair = {pair: np.sort(vols) for pair, (vols,) in mart.items()}
    regimes_by_pair = group_by_pair(
        modelling.learned_regimes(spark, data_dir), "vol_min"
    )
    assert set(regimes_by_pair) == {
        pair for pair, vols in vols_by_pair.items() if len(set(vols)) >= 3
    }
    for pair, rows in regimes_by_pair.items():
        vols = vols_by_pair[pair]
        *groups, unassigned = np.split(vols, np.cumsum([row["n_days"] for row in rows]))
        assert not len(unassigned)
        assert [row["vol_regime"] for row in rows] == ["low", "moderate", "high"]
        assert all(
            lower["vol_max"] < upper["vol_min"]
            for lower, upper in itertools.pairwise(rows)
        )
        for row, group in zip(rows, groups):
            assert (row["vol_min"], row["vol_max"]) == (group[0], group[-1])
            assert row["vol_mean"] == pytest.approx(group.mean(), rel=1e-9)

        n, cum_sums = len(vols), np.concatenate([[0], np.cumsum(vols - vols.mean())])
        max_explained_ss = max(
            np.max(cum_sums[i] ** 2 / i + (cum_sums[j] - cum_sums[i]) ** 2 / (j - i))
            + cum_sums[j] ** 2 / (n - j)
            for j in range(2, n)
            for i in [np.arange(1, j)]
        )
        total_ss = sum_squared_deviations(vols)
        assert total_ss - sum_squared_deviations(*groups) == pytest.approx(
            max_explained_ss, rel=1e-9
        )


@settings(max_examples=300, deadline=None, derandomize=True)
@given(st.dictionaries(st.integers(0, 60), st.integers(1, 9), min_size=3, max_size=18))
def test_optimal_breaks_match_brute_force_cost(value_counts):
    values, counts = map(np.array, zip(*sorted(value_counts.items())))

    def cost(breaks):
        return sum_squared_deviations(
            *map(np.repeat, np.split(values, breaks), np.split(counts, breaks))
        )

    min_cost = min(map(cost, itertools.combinations(range(1, len(values)), 2)))
    assert cost(bands.find_optimal_breaks(values, counts)) == pytest.approx(
        min_cost, abs=1e-9
    )


def test_level_shifts_segment_each_series_at_minimum_cost(spark, data_dir, sql):
    monthly_series = sql.by_pair(MONTHLY_MEANS, "month", "ln(mean)")
    segments_by_pair = group_by_pair(
        modelling.level_shifts(spark, data_dir), "start_month"
    )
    assert set(segments_by_pair) == set(monthly_series)
    for pair, rows in segments_by_pair.items():
        months, levels = map(np.array, monthly_series[pair])
        ends = np.cumsum([row["n_months"] for row in rows])
        assert ends[-1] == len(months)
        segments = np.split(levels, ends[:-1])
        for row, segment_months, segment in zip(
            rows, np.split(months, ends[:-1]), segments
        ):
            assert (row["start_month"], row["end_month"]) == (
                segment_months[0],
                segment_months[-1],
            )
            assert row["level_rate"] == pytest.approx(
                math.exp(segment.mean()), rel=1e-9
            )

        min_costs = [0.0]
        for end in range(1, len(levels) + 1):
            tail = levels[:end][::-1] - levels[end - 1]
            costs = np.cumsum(tail**2) - np.cumsum(tail) ** 2 / np.arange(1, end + 1)
            min_costs.append((costs[::-1] + min_costs).min() + 0.02)
        assert (
            sum_squared_deviations(*segments) + 0.02 * len(rows) <= min_costs[-1] + 1e-9
        )


@settings(max_examples=100, deadline=None, derandomize=True)
@given(st.lists(st.integers(0, 30), min_size=1, max_size=8))
def test_segment_boundaries_match_brute_force_cost(hundredths):
    values = np.array(hundredths) / 100

    def cost(breaks):
        return sum_squared_deviations(*np.split(values, breaks)) + 0.02 * len(breaks)

    positions = range(1, len(values))
    splits = (
        breaks
        for n in range(len(values))
        for breaks in itertools.combinations(positions, n)
    )
    assert (
        cost(eras.find_segment_boundaries(values, 0.02)[1:-1])
        <= min(map(cost, splits)) + 1e-12
    )


def test_decomposition_components_sum_to_monthly_mean(spark, data_dir, sql):
    result = modelling.seasonal_decomposition(spark, data_dir).selectExpr(
        "currency_pair",
        "month",
        "trend + coalesce(seasonal, 0) + remainder AS mean",
        "weight BETWEEN 0 AND 1 AS ok",
    )
    expected = sql.table(
        f"SELECT currency_pair, month, mean, true AS ok FROM ({MONTHLY_MEANS})"
    )
    assert_same_rows(result, expected)


def test_decomposition_recovers_seasonality_and_flags_short_series(spark, tmp_path):
    def seasonal_effect(month):
        return 1.5 * math.sin(month * math.pi / 6)

    rows = [
        (day, pair, 50 + n / 20 + seasonal_effect(day.month), "manual", None)
        for pair, n_months in {"OLD/PHP": 96, "TWO/PHP": 24, "NEW/PHP": 23}.items()
        for n in range(96 - n_months, 96)
        for day in [date(2017 + n // 12, n % 12 + 1, 1)]
    ]
    pq.write_table(make_arrow_table(RATE_LOADS, rows), RATE_LOADS.path(str(tmp_path)))
    components = modelling.seasonal_decomposition(
        spark, str(tmp_path), date(2024, 12, 31)
    )
    actual = collect_sorted_tuples(
        components, "currency_pair", "month", "seasonal", "has_season"
    )
    assert len(actual) == len(rows)
    for pair, month, *estimate in actual:
        expected = [pytest.approx(seasonal_effect(month.month), abs=0.01), True]
        assert estimate == ([None, False] if pair == "NEW/PHP" else expected)


@pytest.mark.parametrize("n_months", [96, 125])
def test_stl_recovers_trend_and_seasonality_despite_outliers(n_months):
    months = np.arange(n_months)
    trend = 50 + 0.05 * months + np.sin(months / 30)
    seasonality = 1.5 * np.sin(months * np.pi / 6)
    observed = trend + seasonality + np.random.default_rng(0).normal(0, 0.05, n_months)
    observed[[40, 67]] += (30, -20)

    fitted_trend, fitted_seasonality, weights = seasonal.stl(observed)
    np.testing.assert_allclose(fitted_trend, trend, atol=0.15)
    np.testing.assert_allclose(fitted_seasonality, seasonality, atol=0.15)
    assert not weights[[40, 67]].any()


@pytest.mark.parametrize("n_months", [1, 2, 23, 24, 25, 60])
def test_stl_treats_linear_series_as_pure_trend(n_months):
    linear_series = 40 + 0.5 * np.arange(n_months)
    trend, seasonality, _ = seasonal.stl(linear_series)
    np.testing.assert_allclose(trend, linear_series, atol=1e-8)
    np.testing.assert_allclose(seasonality, 0, atol=1e-8)


def assert_quantiles_within_rank_bounds(df, exact_groups):
    values_by_key = {row["key"]: sorted(row["found"]) for row in exact_groups}
    rows = collect_sorted_tuples(df)
    assert len(rows) == len(values_by_key)
    for key, n, *estimates in rows:
        values = values_by_key[key]
        assert n == len(values) and estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            min_rank = max(math.floor((quantile - 0.005) * n - 1), 1)
            max_rank = min(math.ceil((quantile + 0.005) * n + 1), n)
            assert values[min_rank - 1] <= estimate <= values[max_rank - 1]


def test_move_quantiles(spark, data_dir, sql):
    moves_sql = f"""SELECT year(rate_date) AS key, list(100 * abs(u - p) / p) AS found
                FROM ({QUOTES}) WHERE p IS NOT NULL GROUP BY ALL"""
    result = markets.approx_move_quantiles(spark, data_dir)
    assert_quantiles_within_rank_bounds(result, sql.dicts(moves_sql))


def test_contract_quantiles(spark, data_dir, sql):
    values_sql = f"""SELECT currency_pair AS key, list(value_now::VARCHAR::DOUBLE) AS found
                 FROM ({CURRENT_VALUES}) WHERE value_now IS NOT NULL GROUP BY ROLLUP (key)"""
    result = contracts.approx_contract_quantiles(spark, data_dir)
    assert_quantiles_within_rank_bounds(result, sql.dicts(values_sql))


def test_load_profile_is_within_five_percent(spark, data_dir, sql):
    exact_counts = sql.dicts(
        """SELECT source, year(rate_date) AS year, count(*) AS n,
                  count(DISTINCT currency_pair) AS p,
                  count(DISTINCT (currency_pair, rate_date)) AS q
           FROM fx_daily GROUP BY source, ROLLUP (year) ORDER BY source, year NULLS FIRST"""
    )
    for row, expected in zip(
        collect_sorted_tuples(audits.approx_load_profile(spark, data_dir)),
        exact_counts,
        strict=True,
    ):
        assert row[:3] == (expected["source"], expected["year"], expected["n"])
        assert row[3:] == pytest.approx((expected["p"], expected["q"]), rel=0.05, abs=2)
