"""DuckDB SQL for the staged series and the marts."""

from palitan.plans.common_sql import (
    BY_DATE,
    MONTH,
    QUOTES,
    SERIES,
    divide_to_decimal,
    trailing_window,
    percent_change,
    daily_series_sql,
    units,
)
from palitan.plans.loading_sql import LOADED_RATES


def scaled_variance_sql(n_rows: int) -> str:
    """Return SQL for the variance of ``u`` over the last ``n_rows`` rows, times count squared."""
    window = trailing_window(n_rows)
    total = f"sum(u) OVER {window}"
    return f"count(*) OVER {window} * sum(u * u) OVER {window} - {total} * {total}"


def deviation(scaled_variance: str, row_count: str) -> str:
    """Return SQL for the population standard deviation in pesos, rounded to six decimal places."""
    return f"floor(sqrt({scaled_variance} * 10000) / {row_count} + 0.5) / 1e6"


def regime_sql(scaled_variance: str, row_count: str) -> str:
    """Return SQL that classifies the volatility regime from the unrounded scaled variance."""
    return f"""CASE WHEN {scaled_variance} > 15000 * 15000 * {row_count} * {row_count} THEN 'high'
                    WHEN {scaled_variance} > 9000 * 9000 * {row_count} * {row_count} THEN 'moderate' ELSE 'low' END"""


def _trend_sql(series_sql: str) -> str:
    window_columns = ", ".join(
        f"sum(u) OVER {trailing_window(n)} AS s{n}, count(*) OVER {trailing_window(n)} AS n{n},"
        f" lag(u, {n}) OVER ({BY_DATE}) AS p{n}"
        for n in (7, 30, 90)
    )
    return f"""
SELECT currency_pair, rate_date, rate,
       {divide_to_decimal("s7", "n7")} AS avg_7d,
       {divide_to_decimal("s30", "n30")} AS avg_30d,
       {divide_to_decimal("s90", "n90")} AS avg_90d,
       min(rate) OVER (PARTITION BY currency_pair, year(rate_date)) AS ytd_low,
       max(rate) OVER (PARTITION BY currency_pair, year(rate_date)) AS ytd_high,
       {percent_change("u", "p")} AS daily_change_pct,
       {percent_change("u", "p7")} AS change_7d_pct,
       {percent_change("u", "p30")} AS change_30d_pct,
       {percent_change("u", "p90")} AS change_90d_pct,
       year(rate_date)::INT AS year, month(rate_date)::INT AS month
FROM (SELECT *, {window_columns} FROM ({series_sql}))
"""


def _volatility_sql(series_sql: str) -> str:
    return f"""
SELECT currency_pair, rate_date, rate,
       {deviation("s30", "n30")} AS vol_30d,
       {deviation("s7", "n7")} AS vol_7d,
       {deviation("s30 * 252", "n30")} AS annualized_vol,
       {regime_sql("s30", "n30")} AS vol_regime,
       round(ln(u / p), 6) AS log_return
FROM (SELECT *, {scaled_variance_sql(30)} AS s30, count(*) OVER {trailing_window(30)} AS n30,
                {scaled_variance_sql(7)} AS s7, count(*) OVER {trailing_window(7)} AS n7 FROM ({series_sql}))
"""


STAGED_RATES = f"SELECT rate_date, currency_pair, rate, source FROM ({SERIES})"

QUOTED_RATES = f"SELECT rate_date, currency_pair, rate, source FROM ({QUOTES})"

TREND_MART = _trend_sql(SERIES)

VOLATILITY_MART = _volatility_sql(SERIES)

MONTHLY_TOTALS = f"""
SELECT currency_pair, {MONTH} AS month, sum(u) AS total, count(*) AS n FROM ({SERIES}) GROUP BY ALL
"""

DEFLATED_MONTHS = f"""
SELECT currency_pair, month, {divide_to_decimal("total", "n")} AS nominal_rate,
       {divide_to_decimal("total * 1000000", "n * k", 18)} AS real_rate,
       {divide_to_decimal("total * k - total * 1000000", "n * k", 18)} AS inflation_gap,
       cpi_index, inflation_pct, period_date, total, n
FROM ({MONTHLY_TOTALS})
LEFT JOIN (SELECT *, date_trunc('month', period_date)::DATE AS month,
                  if(cpi_index > 0, {units("cpi_index")}, NULL) AS k
           FROM cpi_monthly WHERE source = 'psa_openstat') USING (month)
"""

REAL_RATE_MART = f"SELECT * EXCLUDE (period_date, total, n) FROM ({DEFLATED_MONTHS})"

REBASED_REAL_RATES = f"""
SELECT m.* EXCLUDE (period_date, total, n), {divide_to_decimal("b.total", "b.n")} AS base_nominal,
       {divide_to_decimal("m.total * b.n * 1000000", "m.n * b.total", 18)} AS nominal_index
FROM ({DEFLATED_MONTHS}) m
JOIN ({MONTHLY_TOTALS}) b ON b.currency_pair = m.currency_pair AND b.month = DATE '2010-01-01'
"""

INFLATION_DIFFERENTIAL = f"""
WITH indexed AS (
    SELECT m.*,
           (SELECT arg_max(cpi_index, period_date) FROM cpi_monthly
            WHERE source = 'psa_openstat' AND cpi_index > 0
              AND date_trunc('month', period_date) = m.month) AS home_index,
           (SELECT arg_max(cpi_index, period_date) FROM foreign_cpi
            WHERE base_currency || '/PHP' = m.currency_pair AND cpi_index > 0
              AND date_trunc('month', period_date) = m.month) AS foreign_index
    FROM ({MONTHLY_TOTALS}) m
    WHERE currency_pair IN (SELECT base_currency || '/PHP' FROM foreign_cpi))
SELECT currency_pair, month, {divide_to_decimal("total", "n")} AS nominal_rate, home_index, foreign_index,
       total / n / 10000 * foreign_index / home_index AS real_rate
FROM indexed
"""

TRADING_DAY_METRICS = f"""
SELECT currency_pair, rate_date, rate, avg_7d, avg_30d, avg_90d, daily_change_pct, change_30d_pct,
       vol_30d, annualized_vol, log_return
FROM ({_trend_sql(QUOTES)}) JOIN ({_volatility_sql(QUOTES)}) USING (currency_pair, rate_date, rate)
"""

RUNNING_YEAR_RANGE = f"""
SELECT currency_pair, rate_date, rate, min(rate) OVER w AS ytd_low, max(rate) OVER w AS ytd_high,
       (min({{'u': u, 'day': rate_date}}) OVER w).day AS low_date,
       (min({{'u': -u, 'day': rate_date}}) OVER w).day AS high_date
FROM ({SERIES})
WINDOW w AS (PARTITION BY currency_pair, year(rate_date) ORDER BY rate_date)
"""

MART_CONTROL_TOTALS = f"""
SELECT mart, currency_pair, year(day)::INT AS year, count(*) AS n_rows, min(day) AS first_date,
       max(day) AS last_date, sum(rate) AS rate_sum, sum(measure) AS measure_sum
FROM (SELECT 'trend_mart' AS mart, currency_pair, rate_date AS day, rate, avg_30d::DOUBLE AS measure
      FROM ({TREND_MART})
      UNION ALL SELECT 'volatility_mart', currency_pair, rate_date, rate, vol_30d
      FROM ({VOLATILITY_MART})
      UNION ALL SELECT 'real_rate_mart', currency_pair, month, nominal_rate, real_rate::DOUBLE
      FROM ({REAL_RATE_MART}))
GROUP BY ALL
"""

TREND_MART_CHANGES = f"""
WITH earlier AS MATERIALIZED ({TREND_MART}), later AS ({_trend_sql(daily_series_sql(LOADED_RATES))})
SELECT c.*, if(e.rate IS NULL, 'inserted', 'updated') AS outcome
FROM (FROM later EXCEPT FROM earlier) c LEFT JOIN earlier e USING (currency_pair, rate_date)
"""
