"""SQL window specifications shared across operators. Identical specifications reuse one sort."""

FRAME_TO_CURRENT_ROW = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
FRAME_TO_PREVIOUS_ROW = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"

# Partitioned by currency pair and ordered by date, for lag/lead, ranking and running totals.
PAIR_DATE_WINDOW = "(PARTITION BY currency_pair ORDER BY rate_date)"
CUMULATIVE_WINDOW = (
    f"(PARTITION BY currency_pair ORDER BY rate_date {FRAME_TO_CURRENT_ROW})"
)
PRECEDING_WINDOW = (
    f"(PARTITION BY currency_pair ORDER BY rate_date {FRAME_TO_PREVIOUS_ROW})"
)

# Partitioned by currency pair and ``year``.
FULL_YEAR_WINDOW = "(PARTITION BY currency_pair, year)"
YEAR_ORDERED_WINDOW = "(PARTITION BY currency_pair, year ORDER BY rate_date)"
YTD_WINDOW = (
    f"(PARTITION BY currency_pair, year ORDER BY rate_date {FRAME_TO_CURRENT_ROW})"
)
