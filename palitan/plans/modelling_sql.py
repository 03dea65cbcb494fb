"""DuckDB SQL for the mean-reverting forecast."""

from palitan.plans.common_sql import BY_DATE, SERIES, TODAY


def _fit_models_sql(origin_predicate: str) -> str:
    """Return SQL that refits the AR(1) model ``x[t+1] = a + b * x[t]`` at each forecast origin."""
    return f"""
WITH series AS MATERIALIZED (SELECT *, lead(rate, 30) OVER ({BY_DATE}) AS actual FROM ({SERIES})),
sums AS (
    SELECT o.currency_pair, o.rate_date, o.rate, o.actual, min(s.p) = max(s.p) AS is_flat,
           avg(ln(s.p / 1e4)) AS mean_x, avg(ln(s.u / 1e4)) AS mean_next,
           regr_slope(ln(s.u / o.u), ln(s.p / o.u)) AS slope
    FROM (FROM series WHERE {origin_predicate}) o
    JOIN series s ON s.currency_pair = o.currency_pair AND s.rate_date <= o.rate_date
    WHERE s.p IS NOT NULL GROUP BY ALL HAVING count(*) >= 30)
SELECT *, if(is_flat, 1, least(1, greatest(0, slope))) AS b,
       if(is_flat, 0, mean_next - b * mean_x) AS a
FROM sums
"""


def _forecast_rate_sql(horizon_days: str) -> str:
    """Return SQL that forecasts the rate by applying the AR(1) recurrence once per day."""
    steps = f"list_prepend(ln(rate), range({horizon_days})::DOUBLE[])"
    return f"exp(list_reduce({steps}, lambda x, step: a + b * x))"


_TODAYS_MODELS = _fit_models_sql(f"rate_date = {TODAY}")

RATE_FORECAST = f"""
SELECT currency_pair, {TODAY} + days_ahead AS forecast_date, days_ahead,
       {_forecast_rate_sql("days_ahead")} AS forecast_rate
FROM (SELECT *, unnest(range(1, 31))::INT AS days_ahead FROM ({_TODAYS_MODELS}))
"""

FORECAST_BACKTEST = f"""
SELECT currency_pair, count(*) AS n_origins,
       avg(abs(100 * ({_forecast_rate_sql("30")} - actual) / actual)) AS model_mape,
       avg(abs(100 * (rate - actual) / actual)) AS naive_mape
FROM ({_fit_models_sql("rate_date = last_day(rate_date) AND actual IS NOT NULL")}) GROUP BY currency_pair
"""

CONTRACT_FORECAST = f"""
SELECT contract_id, days_ahead, forecast_rate, amount * forecast_rate AS forecast_value,
       amount * forecast_rate - cost_php AS forecast_margin
FROM (SELECT *, {_forecast_rate_sql("days_ahead")} AS forecast_rate
      FROM (SELECT *, (due_date - {TODAY})::INT AS days_ahead FROM export_contracts)
      LEFT JOIN ({_TODAYS_MODELS}) USING (currency_pair) WHERE days_ahead > 0)
"""
