"""Streaming aggregation of signed contracts into monthly bookings."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from palitan.operators.valuation import RateHistory, aggregate_monthly_bookings
from palitan.sources.tables import BOOKINGS
from palitan.sources.warehouse import Warehouse
from palitan.streaming.runner import start


def stream_bookings(
    contracts: DataFrame,
    warehouse: Warehouse,
    history: RateHistory,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain booked totals per currency pair and signing month as contracts arrive.

    Running totals are held in Spark's aggregation state, one row per pair and month. Each
    micro-batch upserts the totals it changed, so a retried batch rewrites the same rows.
    """
    totals = aggregate_monthly_bookings(contracts, history)
    return start(
        totals, warehouse, "bookings", partial(warehouse.merge, BOOKINGS), every
    )
