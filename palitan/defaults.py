"""Business constants, mostly used as keyword argument defaults."""

# Values of the ``source`` column.
DAILY_PAGE_SOURCE = "bsp_rerb"
MONTHLY_PAGE_SOURCE = "bsp_table12"
CROSS_PAGE_SOURCE = "bsp_table13"
FALLBACK_SOURCE = "frankfurter"
CPI_SOURCE = "psa_openstat"
FORWARD_FILL_SOURCE = "forward_fill"

# The quote currency for all rates, and the currencies tracked on the cross-rate board.
HOME_CURRENCY = "PHP"
CROSS_CURRENCIES = ("EUR", "JPY", "GBP", "SGD", "AUD", "HKD", "CAD", "CNY")
USD_PAIR = f"USD/{HOME_CURRENCY}"
MAJOR_PAIRS = (USD_PAIR, *(f"{code}/{HOME_CURRENCY}" for code in CROSS_CURRENCIES))

# Daily percent change that triggers an alert.
ALERT_THRESHOLD_PCT = 1.5

# Earliest year to read from the monthly history pages.
FIRST_HISTORY_YEAR = 2017

# Standard deviations, in pesos, above which volatility is classified as moderate and high.
REGIME_THRESHOLDS = (0.9, 1.5)
REGIMES = ("low", "moderate", "high")
TRADING_DAYS_PER_YEAR = 252

# Rows per pair in the exported report.
REPORT_DAYS = 365
REPORT_MONTHS = 60

# First year shown on the trend chart.
FIRST_CHART_YEAR = 2020
