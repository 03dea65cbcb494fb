"""DuckDB reference queries for data quality checks, coverage, reconciliations and revisions."""

from palitan.defaults import MAJOR_PAIRS
from palitan.plans.common_sql import (
    BY_DATE,
    MONTH,
    QUOTES,
    SERIES,
    TODAY,
    divide_to_decimal,
    percent_change,
    units,
)
from palitan.plans.marts_sql import (
    REAL_RATE_MART,
    STAGED_RATES,
    TREND_MART,
    VOLATILITY_MART,
)

RAW_TABLE_STATUS = """
SELECT 'fx_daily' AS table_name, count(*) AS n_rows, max(rate_date) AS latest_date,
       max(loaded_at) AS last_loaded_at FROM fx_daily
UNION ALL SELECT 'cross_rates', count(*), max(rate_date), max(loaded_at) FROM cross_rates
UNION ALL SELECT 'cpi_monthly', count(*), max(period_date), max(loaded_at) FROM cpi_monthly
"""


def _quality_checks_sql(relation: str, date_col: str, not_null_cols: str) -> str:
    not_null_checks = [
        f"SELECT '{relation}', '{name}', 'not_null', count(*) FROM {relation} WHERE {name} IS NULL"
        for name in (date_col, *not_null_cols.split())
    ]
    duplicates = f"SELECT 1 FROM {relation} GROUP BY currency_pair, {date_col} HAVING count({date_col}) > 1"
    unique_check = (
        f"SELECT '{relation}', '{date_col}', 'unique', count(*) FROM ({duplicates})"
    )
    return "\nUNION ALL ".join([*not_null_checks, unique_check])


QUALITY_REPORT = f"""
WITH staged_rates AS MATERIALIZED ({STAGED_RATES}),
trend_mart AS MATERIALIZED ({TREND_MART}),
volatility_mart AS MATERIALIZED ({VOLATILITY_MART}),
real_rate_mart AS MATERIALIZED ({REAL_RATE_MART})
SELECT 'staged_rates' AS relation, 'currency_pair' AS column_name, 'accepted_values' AS check_name,
       count(DISTINCT currency_pair) AS failures
FROM staged_rates WHERE currency_pair NOT IN {MAJOR_PAIRS}
UNION ALL SELECT 'volatility_mart', 'vol_regime', 'accepted_values', count(DISTINCT vol_regime)
FROM volatility_mart WHERE vol_regime NOT IN ('low', 'moderate', 'high')
UNION ALL {_quality_checks_sql("staged_rates", "rate_date", "currency_pair rate source")}
UNION ALL {_quality_checks_sql("trend_mart", "rate_date", "rate avg_30d ytd_low ytd_high")}
UNION ALL {_quality_checks_sql("volatility_mart", "rate_date", "vol_regime")}
UNION ALL {_quality_checks_sql("real_rate_mart", "month", "nominal_rate")}
"""

RAW_QUALITY_REPORT = f"""
SELECT source, count(*) AS n_rows, count(*) - count(rate) AS null_rates,
       count(*) FILTER (rate <= 0) AS nonpositive_rates,
       count(*) - count(loaded_at) AS null_load_times,
       count(*) FILTER (rate_date > {TODAY}) AS future_dates,
       count(*) FILTER (occurrence = 2) AS repeated_keys,
       count(DISTINCT currency_pair) FILTER (currency_pair NOT SIMILAR TO '[A-Z]{{3}}/PHP')
           AS bad_pairs
FROM (SELECT *, row_number() OVER (PARTITION BY source, currency_pair, rate_date) AS occurrence
      FROM fx_daily)
GROUP BY source
"""

SERIES_COVERAGE = f"""
WITH days AS MATERIALIZED (
    SELECT *, count(*) FILTER (NOT is_filled) OVER ({BY_DATE}) AS quote_no FROM ({SERIES})),
longest AS (
    SELECT currency_pair, count(*)::INT AS gap, min(rate_date) AS gap_start
    FROM days WHERE is_filled GROUP BY currency_pair, quote_no
    QUALIFY row_number() OVER (PARTITION BY currency_pair ORDER BY gap DESC, gap_start) = 1)
SELECT totals.*, ({TODAY} - last_date)::INT AS stale_days,
       coalesce(gap, 0) AS longest_gap, gap_start
FROM (SELECT currency_pair, min(rate_date) AS first_date,
             max(rate_date) FILTER (NOT is_filled) AS last_date,
             count(*) FILTER (NOT is_filled) AS n_quotes,
             count(*) FILTER (is_filled) AS missing_days,
             count(*) FILTER (is_filled AND isodow(rate_date) <= 5) AS missing_weekdays
      FROM days GROUP BY currency_pair) totals
LEFT JOIN longest USING (currency_pair)
"""

SUSPECT_QUOTES = f"""
SELECT currency_pair, rate_date, rate, source, middle / 10000 AS median_rate,
       100 * (u - middle) / middle AS deviation_pct
FROM (SELECT *, median(u::DOUBLE) OVER w AS middle, count(*) OVER w AS n FROM ({QUOTES})
      WINDOW w AS ({BY_DATE} ROWS BETWEEN 5 PRECEDING AND 5 FOLLOWING))
WHERE n >= 3 AND 5 * abs(u - middle) > middle
"""

_QUOTES_PER_SOURCE = f"""
SELECT *, {MONTH} AS month, {units("rate")} AS u FROM fx_daily WHERE rate > 0
QUALIFY row_number() OVER (
    PARTITION BY currency_pair, rate_date, source ORDER BY loaded_at DESC NULLS LAST, rate DESC) = 1
"""

SOURCE_DISAGREEMENT = f"""
WITH quotes AS MATERIALIZED ({_QUOTES_PER_SOURCE}),
days AS (
    SELECT currency_pair, month, rate_date, {percent_change("f.u", "m.u")} AS gap
    FROM quotes m JOIN quotes f USING (currency_pair, month, rate_date)
    WHERE m.source = 'bsp_rerb' AND f.source = 'frankfurter')
SELECT currency_pair, month, count(*) AS n_days,
       {divide_to_decimal(f"sum({units('gap')})", "count(*)", 18)} AS mean_gap_pct,
       max(abs(gap)) AS max_gap_pct,
       first(rate_date ORDER BY abs(gap) DESC, rate_date) AS worst_date
FROM days GROUP BY currency_pair, month
"""

MONTHLY_MEAN_RECONCILIATION = f"""
WITH quotes AS MATERIALIZED ({_QUOTES_PER_SOURCE})
SELECT currency_pair, month, rate AS published_rate, coalesce(n, 0) AS n_days,
       {divide_to_decimal("total", "n")} AS daily_mean, {percent_change("u * n", "total")} AS gap_pct
FROM (FROM quotes WHERE source = 'bsp_table12' AND rate_date = month)
FULL JOIN (SELECT currency_pair, month, sum(u) AS total, count(*) AS n
           FROM quotes WHERE source = 'bsp_rerb' GROUP BY ALL) USING (currency_pair, month)
"""

CROSS_RATE_RECONCILIATION = f"""
SELECT c.rate_date, base_currency, php_rate, rate AS series_rate,
       if(php_rate > 0, {percent_change(units("php_rate"), "u")}, NULL) AS gap_pct,
       CASE WHEN rate IS NULL THEN 'no_series' WHEN rate = php_rate THEN 'equal'
            WHEN p = {units("php_rate")} THEN 'stale' ELSE 'differs' END AS status
FROM cross_rates c
LEFT JOIN ({SERIES}) s ON s.rate_date = c.rate_date AND currency_pair = base_currency || '/PHP'
"""

REVISION_HISTORY = """
WITH loads AS (
    FROM fx_daily WHERE rate > 0 AND loaded_at IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY currency_pair, rate_date, loaded_at ORDER BY rate DESC, source DESC) = 1),
marked AS (
    SELECT *, rate IS DISTINCT FROM lag(rate) OVER w AS starts FROM loads
    WINDOW w AS (PARTITION BY currency_pair, rate_date ORDER BY loaded_at)),
numbered AS (
    SELECT *, (sum(starts::INT) OVER w)::INT AS version_no FROM marked
    WINDOW w AS (PARTITION BY currency_pair, rate_date ORDER BY loaded_at))
SELECT currency_pair, rate_date, version_no, rate, arg_min(source, loaded_at) AS source,
       min(loaded_at) AS valid_from,
       lead(min(loaded_at)) OVER (PARTITION BY currency_pair, rate_date ORDER BY version_no)
           AS valid_to,
       count(*) AS n_loads
FROM numbered GROUP BY currency_pair, rate_date, version_no, rate
"""

MONTH_END_RESTATEMENTS = f"""
WITH closes AS (
    SELECT s.currency_pair, s.rate_date AS month_end, s.rate AS final_rate, s.u,
           max({{'day': f.rate_date, 'loaded': f.loaded_at, 'rate': f.rate}}) AS known
    FROM (FROM ({SERIES}) WHERE rate_date = last_day(rate_date)) s
    LEFT JOIN (FROM fx_daily WHERE rate > 0) f
      ON f.currency_pair = s.currency_pair AND f.rate_date <= s.rate_date
     AND epoch_us(f.loaded_at) < epoch_us((s.rate_date + 1)::TIMESTAMP)
    GROUP BY ALL)
SELECT currency_pair, month_end, final_rate, known.day AS known_date, known.rate AS known_rate,
       {percent_change("u", units("known.rate"))} AS restated_pct
FROM closes
"""

LOAD_DELAYS = f"""
SELECT source, {MONTH} AS month, count(*) AS n_quotes, count(*) FILTER (delay = 0) AS n_on_time,
       avg(delay) AS mean_delay_days, max(delay)::INT AS max_delay_days
FROM (SELECT source, rate_date,
             greatest(make_timestamp(epoch_us(min(loaded_at)))::DATE - rate_date, 0) AS delay
      FROM fx_daily WHERE rate > 0 AND loaded_at IS NOT NULL
      GROUP BY source, currency_pair, rate_date)
GROUP BY ALL
"""
