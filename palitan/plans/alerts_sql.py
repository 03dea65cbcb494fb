"""DuckDB reference queries for alerts."""

from palitan.plans.common_sql import CURRENT_RATES, QUOTES, TODAY, round_double
from palitan.plans.marts_sql import TREND_MART


def alerts_for_days(days_query: str) -> str:
    """Return alert SQL for each pair and date in ``days_query``, which may use the ``rates`` CTE."""
    abs_change = f"{round_double('abs(change)', 2)}::VARCHAR"
    return f"""
WITH rates AS MATERIALIZED ({CURRENT_RATES}),
moves AS (
    SELECT t.currency_pair, t.rate_date, t.rate AS today, y.rate AS yesterday,
           (t.rate::DOUBLE - y.rate::DOUBLE) / y.rate::DOUBLE * 100 AS change
    FROM rates t
    JOIN rates y ON y.currency_pair = t.currency_pair AND y.rate_date = t.rate_date - 1)
SELECT currency_pair, rate_date, (abs(change) >= 1.5) IS TRUE AS triggered,
       today::DOUBLE AS today_rate, yesterday::DOUBLE AS yesterday_rate,
       {round_double("change", 4)}::DOUBLE AS change_pct,
       CASE WHEN change IS NULL THEN 'Insufficient data for alert check.'
            WHEN abs(change) >= 1.5 THEN
                '⚠️ ALERT: Peso ' || if(change > 0, 'weakened', 'strengthened') || ' by ' || {abs_change}
                || '% today (₱' || yesterday || ' → ₱' || today || ')'
            ELSE 'No alert. Daily move: ' || if(change < 0, '-', '+') || {abs_change} || '%'
       END AS message
FROM ({days_query}) LEFT JOIN moves USING (currency_pair, rate_date)
"""


TODAYS_ALERTS = f"""
SELECT * EXCLUDE (rate_date)
FROM ({alerts_for_days(f"SELECT DISTINCT currency_pair, {TODAY} AS rate_date FROM rates")})
"""

ALERT_HISTORY = alerts_for_days(
    f"SELECT currency_pair, rate_date FROM rates WHERE rate_date <= {TODAY}"
)

THRESHOLD_SWEEP = f"""
SELECT currency_pair, threshold_pct, count(daily_change_pct) AS n_days,
       count(*) FILTER (abs(daily_change_pct) >= threshold_pct) AS n_alerts,
       max(rate_date) FILTER (abs(daily_change_pct) >= threshold_pct) AS last_alert
FROM (SELECT *, (unnest(range(1, 101)) * 0.1)::DECIMAL(3, 1) AS threshold_pct FROM ({TREND_MART}))
GROUP BY ALL
"""

SUBSCRIBER_ALERTS = f"""
SELECT rule_id, count(rate_date) AS n_alerts, count(*) FILTER (daily_change_pct > 0) AS n_weakened,
       min(rate_date) AS first_alert, max(rate_date) AS last_alert
FROM alert_rules r
LEFT JOIN ({TREND_MART}) t
  ON t.currency_pair = r.currency_pair
 AND rate_date >= coalesce(active_from, DATE '0001-01-01')
 AND abs(daily_change_pct)::DOUBLE >= coalesce(threshold_pct, 1.5)
GROUP BY rule_id
"""

DUE_NOTIFICATIONS = f"""
SELECT rule_id, exporter_id, currency_pair, rate_date, rate, daily_change_pct,
       coalesce(threshold_pct, 1.5) AS threshold_pct,
       if(daily_change_pct > 0, 'weakened', 'strengthened') AS direction
FROM alert_rules JOIN ({SUBSCRIBER_ALERTS}) USING (rule_id)
JOIN ({TREND_MART}) USING (currency_pair)
WHERE last_alert = {TODAY} AND rate_date = {TODAY}
"""

ALERT_IMPACT = f"""
WITH alerts AS (
    SELECT currency_pair, rate_date, (u - p)::DECIMAL(14, 0) * 0.0001 AS move
    FROM ({ALERT_HISTORY}) JOIN ({QUOTES}) USING (currency_pair, rate_date) WHERE triggered)
SELECT a.currency_pair, rate_date, count(contract_id) AS n_contracts,
       count(DISTINCT exporter_id) AS n_exporters, coalesce(sum(amount), 0) AS open_amount,
       round(coalesce(sum(amount), 0) * move, 2) AS peso_change
FROM alerts a
LEFT JOIN (FROM export_contracts WHERE amount IS NOT NULL) c
  ON c.currency_pair = a.currency_pair AND rate_date >= signed_date AND rate_date <= due_date
GROUP BY a.currency_pair, rate_date, move
"""
