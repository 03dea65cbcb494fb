"""Streaming jobs that keep the raw tables, alerts and metric cards up to date."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from palitan.defaults import ALERT_THRESHOLD_PCT
from palitan.functions.dates import date_sql
from palitan.jobs.ingest import ingest
from palitan.jobs.load import RATE_FEED, Feed, LoadReport, load_records
from palitan.operators.alerts import build_alert_history
from palitan.operators.merge import null_safe_filter_join, get_latest_per_key
from palitan.operators.series import filter_valid_loads
from palitan.operators.trend import get_latest_trend, get_lookback_start
from palitan.runtime import cached_batch, run_concurrently
from palitan.sources.tables import ALERTS, CARD_QUOTES, CARDS, RATES
from palitan.sources.warehouse import SMALL_BATCH_ROWS, Extent, Warehouse
from palitan.streaming.runner import start


def stream_ingest(
    documents: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Ingest a document stream. A run's documents must arrive together; runs may be out of order."""

    def process_batch(batch_df: DataFrame) -> None:
        ingest(batch_df, warehouse, unless_older=True)

    return start(documents, warehouse, "ingest", process_batch, every)


def stream_alerts(
    documents: DataFrame,
    warehouse: Warehouse,
    threshold_pct: float = ALERT_THRESHOLD_PCT,
    every: str | None = None,
) -> StreamingQuery:
    """Ingest rates as documents arrive and recompute alerts for each affected day and the next."""

    def process_batch(batch_df: DataFrame) -> None:
        report = ingest(batch_df, warehouse, targets=[RATES], unless_older=True)
        if report.n_submitted:
            _recompute_alerts(warehouse, report, threshold_pct)

    return start(documents, warehouse, "alerts", process_batch, every)


def stream_load(
    records: DataFrame,
    warehouse: Warehouse,
    feed: Feed = RATE_FEED,
    every: str | None = None,
) -> StreamingQuery:
    """Validate and upsert records as they arrive, quarantining invalid ones."""

    def process_batch(batch_df: DataFrame) -> None:
        load_records(feed, batch_df, warehouse, unless_older=True)

    return start(records, warehouse, feed.records.name, process_batch, every)


def stream_corrected_rates(
    documents: DataFrame,
    records: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
) -> StreamingQuery:
    """Ingest a document stream together with a stream of rate correction records.

    For each key, the most recently loaded document or record takes precedence, with ties going to
    the record. Both feeds run in one query, so the table has a single writer. Their merges are
    order-independent, so records are loaded while the documents are still being read.
    """
    combined_df = documents.selectExpr("struct(*) AS document").unionByName(
        records.selectExpr("struct(*) AS record"), allowMissingColumns=True
    )

    def process_batch(batch_df: DataFrame) -> None:
        documents_df, records_df = (
            batch_df.filter(f"{c} IS NOT NULL").select(f"{c}.*")
            for c in batch_df.columns
        )
        run_concurrently(
            warehouse.spark,
            lambda: ingest(documents_df, warehouse, unless_older=True),
            lambda: load_records(RATE_FEED, records_df, warehouse, unless_older=True),
        )

    return start(combined_df, warehouse, "corrected_rates", process_batch, every)


def stream_cards(
    loads: DataFrame, warehouse: Warehouse, as_of: date, every: str | None = None
) -> StreamingQuery:
    """Update each currency pair's metric cards for ``as_of`` as loads arrive.

    A revision may invalidate a yearly low, so the cards are recomputed from stored quotes. Only
    quotes that can affect a card are retained: older history is compacted to one row per pair. When
    the job is restarted with a later ``as_of``, its next batch advances all cards to that date and
    compacts the expired days. Other batches rewrite only the buckets containing their pairs.
    """
    order_cols = ("rate_date", "loaded_at", "rate")
    slot_expr = f"greatest(rate_date, {date_sql(get_lookback_start(as_of))}) AS slot"

    def compact_quotes(quotes_df: DataFrame) -> DataFrame:
        slotted_df = quotes_df.selectExpr(slot_expr, "currency_pair", *order_cols)
        return get_latest_per_key(slotted_df, CARD_QUOTES.key, order_cols)

    def process_batch(batch_df: DataFrame) -> None:
        warehouse.recover(CARD_QUOTES)
        stale_cards_df = warehouse.read(CARDS).filter(f"rate_date != {date_sql(as_of)}")
        with cached_batch(compact_quotes(filter_valid_loads(batch_df))) as incoming_df:
            affected_pairs_df = incoming_df.select("currency_pair").union(
                stale_cards_df.select("currency_pair")
            )
            buckets = Extent.of(CARDS, affected_pairs_df).partitions
            quotes_df = compact_quotes(
                warehouse.read(CARD_QUOTES, buckets).unionByName(incoming_df)
            )
            warehouse.replace_partitions(CARD_QUOTES, quotes_df)
        cards_df = get_latest_trend(warehouse.read(CARD_QUOTES, buckets), as_of)
        warehouse.replace_partitions(CARDS, cards_df)

    return start(loads, warehouse, "cards", process_batch, every)


def _recompute_alerts(
    warehouse: Warehouse, report: LoadReport, threshold_pct: float
) -> None:
    """Upsert alerts for the rates written by a load and for the following day's rates."""
    written_df = warehouse.read_written(
        RATES, report.load_id, report.submitted[RATES].partitions
    )
    adjacent_dates_expr = (
        "explode(array(date_sub(rate_date, 1), rate_date, date_add(rate_date, 1)))"
    )
    lookup_keys_df = written_df.selectExpr(
        "currency_pair", f"{adjacent_dates_expr} AS rate_date"
    )
    extent = Extent.of(RATES, lookup_keys_df)
    is_small = extent.n_rows <= SMALL_BATCH_ROWS

    stored_df = warehouse.read_outcomes(RATES, report.load_id, extent.partitions)
    rates_df = null_safe_filter_join(
        stored_df, lookup_keys_df, RATES.key, "left_semi", is_small
    )
    two_day_window = "(PARTITION BY currency_pair ORDER BY rate_date RANGE BETWEEN 1 PRECEDING AND CURRENT ROW)"
    flagged_df = rates_df.selectExpr(
        "*", f"bool_or(outcome != 'kept') OVER {two_day_window} AS is_due"
    )
    alerts_df = build_alert_history(flagged_df, threshold_pct, keep=["is_due"]).filter(
        "is_due"
    )
    with cached_batch(alerts_df) as cached_alerts_df:
        warehouse.upsert(ALERTS, cached_alerts_df, (), report.load_id)
