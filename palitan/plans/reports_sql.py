"""DuckDB SQL for the dashboard datasets and the report manifest."""

from palitan.plans.common_sql import (
    MONTH,
    QUOTES,
    TODAY,
    divide_to_decimal,
    trailing_window,
    divide_rounded,
    units,
)
from palitan.plans.marts_sql import (
    DEFLATED_MONTHS,
    MONTHLY_TOTALS,
    REAL_RATE_MART,
    TREND_MART,
    VOLATILITY_MART,
    deviation,
    regime_sql,
    scaled_variance_sql,
)

KPI_SNAPSHOT = f"""
SELECT currency_pair, rate_date, rate, daily_change_pct, avg_30d, ytd_low, ytd_high, change_30d_pct,
       (abs(daily_change_pct) >= 1.5) IS TRUE AS triggered,
       CASE WHEN daily_change_pct >= 1.5 THEN 'weakened'
            WHEN daily_change_pct <= -1.5 THEN 'strengthened' END AS direction
FROM ({TREND_MART}) WHERE rate_date = {TODAY}
"""

MONTHLY_SUMMARY = f"""
SELECT currency_pair, month, {divide_to_decimal("total", "n")} AS avg_rate, min_rate, max_rate,
       {divide_rounded("millionths", "n")} / 1e6 AS avg_volatility
FROM (SELECT currency_pair, {MONTH} AS month, sum({units("rate")}) AS total, count(*) AS n,
             min(rate) AS min_rate, max(rate) AS max_rate,
             sum(round(vol_30d * 1e6)::BIGINT) AS millionths
      FROM ({VOLATILITY_MART}) GROUP BY ALL)
"""

SIX_MONTH_VOLATILITY = f"""
WITH means AS (
    SELECT currency_pair, month AS rate_date, {divide_rounded("total", "n")} AS u FROM ({MONTHLY_TOTALS}))
SELECT currency_pair, rate_date AS month, {divide_to_decimal("u")} AS avg_rate,
       {deviation("s", "n")} AS vol_6m, {regime_sql("s", "n")} AS vol_regime
FROM (SELECT *, {scaled_variance_sql(6)} AS s, count(*) OVER {trailing_window(6)} AS n FROM means)
"""

RECENT_DAILY_RATES = f"""
SELECT currency_pair, rate_date, rate, avg_7d, avg_30d, ytd_low, ytd_high, daily_change_pct,
       change_30d_pct
FROM ({TREND_MART})
QUALIFY row_number() OVER (PARTITION BY currency_pair ORDER BY rate_date DESC) <= 365
"""

RECENT_REAL_RATES = f"""
SELECT currency_pair, month, nominal_rate, real_rate, inflation_gap, inflation_pct
FROM ({DEFLATED_MONTHS})
QUALIFY row_number() OVER (PARTITION BY currency_pair ORDER BY month DESC, period_date DESC) <= 60
"""

LATEST_RATES = f"""
SELECT * EXCLUDE (u, p), ({TODAY} - rate_date)::INT AS age_days FROM ({QUOTES})
QUALIFY rate_date = max(rate_date) OVER (PARTITION BY currency_pair)
"""

LATEST_CROSS_RATES = """
SELECT base_currency, php_rate, rate_date FROM cross_rates
QUALIFY rank() OVER (ORDER BY rate_date DESC) = 1
"""

TREND_OVERLAY = f"""
SELECT t.currency_pair, t.rate_date, t.rate, t.avg_30d, v.vol_30d, r.real_rate
FROM ({TREND_MART}) t
JOIN ({VOLATILITY_MART}) v USING (currency_pair, rate_date)
LEFT JOIN ({REAL_RATE_MART}) r ON r.currency_pair = t.currency_pair AND r.month = t.rate_date
WHERE t.year BETWEEN 2020 AND year({TODAY})
"""

REPORT_MANIFEST = f"""
SELECT dataset, symbol, count(*) AS n_rows, min(day) AS first_date, max(day) AS last_date,
       sum(rate) AS rate_sum
FROM (SELECT 'monthly_summary' AS dataset, currency_pair AS symbol, month AS day, avg_rate AS rate
      FROM ({MONTHLY_SUMMARY})
      UNION ALL SELECT 'recent_daily_rates', currency_pair, rate_date, rate
      FROM ({RECENT_DAILY_RATES})
      UNION ALL SELECT 'recent_real_rates', currency_pair, month, nominal_rate
      FROM ({RECENT_REAL_RATES})
      UNION ALL SELECT 'latest_cross_rates', base_currency, rate_date, php_rate
      FROM ({LATEST_CROSS_RATES}))
GROUP BY ALL
"""
