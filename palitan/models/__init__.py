"""Statistical models of exchange rates.

Models with sufficient statistics are fitted by aggregation, and models across all pairs by MLlib.
Models that process a pair's history sequentially run as NumPy functions grouped by pair. By then
a pair has at most one row per day or month, so group size is bounded by the date range.
"""
