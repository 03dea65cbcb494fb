"""DuckDB SQL for export contract valuation and risk metrics."""

from palitan.plans.common_sql import BY_DATE, SERIES, TODAY
from palitan.plans.reports_sql import KPI_SNAPSHOT

WIDE_CONTRACTS = (
    "SELECT * REPLACE (amount::DECIMAL(24, 2) AS amount) FROM export_contracts"
)

_IS_OPEN = f"{TODAY} BETWEEN signed_date AND due_date"


def round_pesos_sql(amount: str) -> str:
    """Return SQL that rounds a decimal peso amount to two decimal places."""
    return f"round({amount}, 2)::DECIMAL(28, 2)"


CURRENT_VALUES = f"""
SELECT contract_id, currency_pair,
       {round_pesos_sql("amount * rate")} AS value_now,
       {round_pesos_sql("amount * avg_30d")} AS value_at_avg_30d,
       {round_pesos_sql("amount * ytd_low")} AS value_at_ytd_low,
       {round_pesos_sql("amount * ytd_high")} AS value_at_ytd_high,
       {round_pesos_sql("amount * rate - amount * avg_30d")} AS diff_vs_avg,
       {round_pesos_sql("amount * ytd_high - amount * ytd_low")} AS year_swing
FROM ({WIDE_CONTRACTS}) LEFT JOIN ({KPI_SNAPSHOT}) USING (currency_pair)
"""

HISTORICAL_VALUES = f"""
WITH series AS MATERIALIZED ({SERIES})
SELECT contract_id, s.rate AS signed_rate, d.rate AS due_rate,
       {round_pesos_sql("amount * s.rate")} AS signed_value, {round_pesos_sql("amount * d.rate")} AS due_value,
       {round_pesos_sql("amount * d.rate - amount * s.rate")} AS fx_gain
FROM ({WIDE_CONTRACTS}) c
LEFT JOIN series s ON s.currency_pair = c.currency_pair AND s.rate_date = signed_date
LEFT JOIN series d ON d.currency_pair = c.currency_pair
                  AND d.rate_date = if(due_date > {TODAY}, {TODAY}, due_date)
"""

MARGIN_EROSION = f"""
WITH days AS (
    SELECT contract_id, rate_date, amount * rate - cost_php AS margin
    FROM ({WIDE_CONTRACTS}) JOIN ({SERIES}) USING (currency_pair)
    WHERE rate_date BETWEEN signed_date AND due_date)
SELECT contract_id, count(*) AS n_days, {round_pesos_sql("min(margin)")} AS worst_margin,
       min({{'margin': margin, 'day': rate_date}}).day AS worst_date,
       count(*) FILTER (margin < 0) AS loss_days,
       min(rate_date) FILTER (margin < 0) AS first_loss_date
FROM days WHERE margin IS NOT NULL GROUP BY contract_id
"""

BREAK_EVEN = f"""
SELECT contract_id, currency_pair, {round_pesos_sql("amount * rate - cost_php")} AS margin_now,
       {round_pesos_sql("amount * ytd_low - cost_php")} AS margin_at_ytd_low,
       cost_php / amount AS break_even_rate,
       100 * (amount * rate - cost_php)::DOUBLE / (amount * rate) AS headroom_pct
FROM ({WIDE_CONTRACTS}) JOIN ({KPI_SNAPSHOT}) USING (currency_pair)
WHERE {_IS_OPEN} AND amount > 0 AND cost_php IS NOT NULL
"""

EXPORTER_EXPOSURE = f"""
WITH held AS MATERIALIZED (
    SELECT exporter_id, v.* FROM export_contracts JOIN ({CURRENT_VALUES}) v USING (contract_id)
    WHERE {_IS_OPEN} AND exporter_id IS NOT NULL),
top AS (
    SELECT exporter_id, currency_pair AS top_pair, sum(value_now) AS top_pair_value
    FROM held WHERE value_now IS NOT NULL GROUP BY exporter_id, currency_pair
    QUALIFY row_number() OVER (PARTITION BY exporter_id ORDER BY top_pair_value DESC, top_pair) = 1)
FROM (SELECT exporter_id, count(*) AS n_contracts, count(*) - count(value_now) AS n_unpriced,
             sum(value_now) AS value_now, sum(year_swing) AS year_swing
      FROM held GROUP BY exporter_id)
LEFT JOIN top USING (exporter_id)
"""

VALUE_AT_RISK = f"""
WITH series AS MATERIALIZED (
    SELECT *, u / lag(u, 30) OVER ({BY_DATE}) - 1 AS move FROM ({SERIES})),
exposed AS (
    SELECT exporter_id, currency_pair, (amount * rate)::DOUBLE AS value,
           {TODAY} - unnest(range(365))::INT AS rate_date
    FROM ({WIDE_CONTRACTS}) JOIN series s USING (currency_pair)
    WHERE s.rate_date = {TODAY} AND {_IS_OPEN} AND exporter_id IS NOT NULL AND amount IS NOT NULL),
scenarios AS (
    SELECT exporter_id, count(*) AS n, sum(value * coalesce(move, 0)) AS gain,
           row_number() OVER (PARTITION BY exporter_id ORDER BY gain) AS place
    FROM exposed LEFT JOIN series USING (currency_pair, rate_date) GROUP BY exporter_id, rate_date)
SELECT exporter_id, max(n) AS n_positions, -min(gain) AS worst_loss, -max(gain) AS var_95,
       -avg(gain) AS expected_shortfall
FROM scenarios WHERE place <= 19 GROUP BY exporter_id
"""

MONTHLY_REVALUATION = f"""
WITH series AS MATERIALIZED ({SERIES}),
held AS (
    SELECT c.*, s.rate AS signed_rate, unnest(generate_series(
               date_trunc('month', signed_date), least(due_date, {TODAY}), INTERVAL 1 MONTH
           ))::DATE AS month
    FROM ({WIDE_CONTRACTS}) c
    JOIN series s ON s.currency_pair = c.currency_pair AND s.rate_date = signed_date
    WHERE exporter_id IS NOT NULL AND amount IS NOT NULL AND due_date >= signed_date),
valued AS (
    SELECT exporter_id, month, signed_date < month AS is_old, due_date = e.rate_date AS is_paid,
           {round_pesos_sql("amount * if(signed_date < month, b.rate, signed_rate)")} AS v0,
           {round_pesos_sql("amount * e.rate")} AS v1
    FROM held h
    LEFT JOIN series b ON b.currency_pair = h.currency_pair AND b.rate_date = month - 1
    JOIN series e ON e.currency_pair = h.currency_pair
                 AND e.rate_date = least(due_date, last_day(month), {TODAY}))
SELECT exporter_id, month, count(*) AS n_contracts,
       sum(if(is_old, v0, 0)) AS opening_php, sum(if(is_old, 0, v0)) AS booked_php,
       sum(if(is_paid, v1, 0)) AS settled_php, sum(if(is_paid, 0, v1)) AS closing_php,
       sum(if(is_paid, v1 - v0, 0)) AS realised_gain,
       sum(if(is_paid, 0, v1 - v0)) AS unrealised_gain
FROM valued GROUP BY ALL
"""
