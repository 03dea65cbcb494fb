"""DuckDB SQL that computes the streaming jobs' final tables as batch queries."""

from palitan.plans.common_sql import SERIES
from palitan.plans.contracts_sql import WIDE_CONTRACTS, round_pesos_sql
from palitan.plans.reports_sql import KPI_SNAPSHOT

CARDS = f"SELECT * EXCLUDE (rate_date, triggered, direction) FROM ({KPI_SNAPSHOT})"

MONTHLY_BOOKINGS = f"""
SELECT c.currency_pair, date_trunc('month', signed_date)::DATE AS month, count(*) AS n_contracts,
       count(*) - count(amount * rate) AS n_unpriced, sum({round_pesos_sql("amount * rate")}) AS booked_php
FROM ({WIDE_CONTRACTS}) c
LEFT JOIN ({SERIES}) s ON s.currency_pair = c.currency_pair AND rate_date = signed_date
WHERE c.currency_pair IS NOT NULL AND signed_date IS NOT NULL GROUP BY ALL
"""

FETCH_HEALTH = """
SELECT kind, make_timestamp(epoch_us(fetched_at))::DATE AS fetch_date, count(*) AS n_docs,
       count(*) - count(body) AS n_failed, count(*) FILTER (body = '') AS n_empty,
       coalesce(sum(strlen(body)), 0)::BIGINT AS body_bytes
FROM (SELECT DISTINCT * FROM landed_docs) GROUP BY ALL
"""

OUTAGES = """
WITH pauses AS (
    SELECT *, epoch_us(fetched_at) - epoch_us(lag(fetched_at) OVER w) AS pause
    FROM (SELECT DISTINCT * FROM landed_docs WHERE body IS NULL)
    WINDOW w AS (PARTITION BY kind, currency_pair ORDER BY fetched_at))
SELECT kind, currency_pair, min(fetched_at) AS first_failed_at, max(fetched_at) AS last_failed_at,
       count(*) AS n_failures
FROM (SELECT *, count(*) FILTER (pause > 96 * 3600 * 1e6) OVER w AS outage FROM pauses
      WINDOW w AS (PARTITION BY kind, currency_pair ORDER BY fetched_at))
GROUP BY kind, currency_pair, outage
"""
