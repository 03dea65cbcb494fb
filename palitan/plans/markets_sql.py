"""DuckDB SQL for rate moves, volatility regime periods and correlations."""

from palitan.plans.common_sql import BY_DATE, QUOTES, SERIES, TODAY, divide_to_decimal
from palitan.plans.marts_sql import TREND_MART, VOLATILITY_MART

IMPLIED_DOLLAR_RATES = f"""
WITH series AS MATERIALIZED ({SERIES}),
implied AS MATERIALIZED (
    SELECT s.currency_pair, rate_date, d.u / s.u AS units, s.is_filled OR d.is_filled AS is_filled
    FROM series s JOIN series d USING (rate_date)
    WHERE d.currency_pair = 'USD/PHP' AND s.currency_pair != 'USD/PHP')
SELECT i.currency_pair, i.rate_date, i.units AS units_per_usd,
       100 * (i.units / e.units - 1) AS change_30d_pct, i.is_filled
FROM implied i
LEFT JOIN implied e ON e.currency_pair = i.currency_pair AND e.rate_date = i.rate_date - 30
"""

TOP_DAILY_MOVERS = f"""
SELECT rate_date,
       row_number() OVER (
           PARTITION BY rate_date ORDER BY abs(daily_change_pct) DESC, currency_pair
       )::INT AS move_rank,
       currency_pair, rate, daily_change_pct,
       if(daily_change_pct > 0, 'weakened', 'strengthened') AS direction
FROM ({TREND_MART}) WHERE daily_change_pct != 0 QUALIFY move_rank <= 5
"""

YEARLY_DRAWDOWN = f"""
WITH days AS MATERIALIZED (
    SELECT *, year(rate_date)::INT AS year,
           max(u) OVER (PARTITION BY currency_pair, year(rate_date) ORDER BY rate_date) AS peak
    FROM ({SERIES})),
troughs AS (
    FROM days QUALIFY row_number() OVER (
        PARTITION BY currency_pair, year ORDER BY u * {10**25} // peak, rate_date) = 1)
SELECT currency_pair, year, {divide_to_decimal("(peak - u) * 1000000", "peak", 18)} AS drawdown_pct,
       (SELECT min(d.rate_date) FROM days d WHERE t.u < t.peak
           AND d.currency_pair = t.currency_pair AND d.year = t.year AND d.u = t.peak) AS peak_date,
       if(u < peak, rate_date, NULL) AS trough_date,
       (SELECT min(d.rate_date) FROM days d WHERE t.u < t.peak AND d.u >= t.peak
           AND d.currency_pair = t.currency_pair AND d.rate_date > t.rate_date) AS recovered_on
FROM troughs t
"""

REGIME_SPELLS = f"""
SELECT currency_pair, min(rate_date) AS start_date, max(rate_date) AS end_date, count(*) AS n_days,
       vol_regime, max(vol_30d) AS peak_vol_30d,
       lead(vol_regime) OVER (PARTITION BY currency_pair ORDER BY min(rate_date)) AS next_regime
FROM (SELECT *, rate_date - row_number() OVER (
                    PARTITION BY currency_pair, vol_regime ORDER BY rate_date)::INT AS spell
      FROM ({VOLATILITY_MART}))
GROUP BY currency_pair, vol_regime, spell
"""

EWMA_VOLATILITY = f"""
WITH RECURSIVE moves AS MATERIALIZED (
    SELECT currency_pair, rate_date, ln(u / p) AS r, row_number() OVER ({BY_DATE}) AS i
    FROM ({QUOTES}) WHERE p IS NOT NULL),
smoothed AS (
    SELECT *, r * r AS v FROM moves WHERE i = 1
    UNION ALL
    SELECT m.*, 0.94 * s.v + 0.06 * m.r * m.r
    FROM smoothed s JOIN moves m ON m.currency_pair = s.currency_pair AND m.i = s.i + 1)
SELECT currency_pair, rate_date, r AS log_return,
       sqrt(v) AS ewma_vol, sqrt(v * 252) AS annualized_vol
FROM smoothed
"""

_PAST_YEAR_RETURNS = f"""
SELECT currency_pair, rate_date, ln(u / p) AS r FROM ({SERIES}) WHERE rate_date > {TODAY} - 365
WINDOW w AS (PARTITION BY currency_pair)
QUALIFY count(r) OVER w = 365 AND min(r) OVER w < max(r) OVER w
"""

_CORRELATIONS = f"""
WITH moves AS MATERIALIZED ({_PAST_YEAR_RETURNS})
SELECT a.currency_pair, b.currency_pair AS peer_pair, corr(a.r, b.r) AS correlation
FROM moves a JOIN moves b USING (rate_date) GROUP BY ALL
"""

CLOSEST_PEERS = f"""
SELECT currency_pair,
       row_number() OVER (
           PARTITION BY currency_pair ORDER BY round(correlation, 9) DESC, peer_pair
       )::INT AS peer_rank,
       peer_pair, correlation
FROM ({_CORRELATIONS}) WHERE peer_pair != currency_pair QUALIFY peer_rank <= 3
"""

CURRENCY_BLOCS = f"""
WITH RECURSIVE links AS MATERIALIZED (
    SELECT currency_pair, peer_pair FROM ({_CORRELATIONS}) WHERE correlation >= 0.8),
reached AS (
    FROM links
    UNION SELECT r.currency_pair, l.peer_pair
    FROM reached r JOIN links l ON l.currency_pair = r.peer_pair)
FROM (SELECT currency_pair, min(peer_pair) AS bloc, count(*) AS bloc_size FROM reached GROUP BY ALL)
JOIN (SELECT currency_pair, count(*) - 1 AS n_links FROM links GROUP BY ALL) USING (currency_pair)
"""
