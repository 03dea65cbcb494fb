"""Plans for reading and parsing landed documents."""

from pyspark.sql import DataFrame, SparkSession

from palitan.operators import extract, fetches
from palitan.plans.common import read_corrupted_documents, read_landed_documents
from palitan.runtime import checkpoint, create_scratch_dir
from palitan.sources import landing

_DOCUMENT_COLUMNS = ("doc_id", "run_id", "fetched_at")
_QUOTE_COLUMNS = ("rate_date", "symbol AS currency_pair", "rate", "source")


def scan_landing_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents to text files, read them back and list each with its checksum."""
    landing_dir = create_scratch_dir(spark, "landing")
    landing.write_bundles(read_landed_documents(spark, data_dir), landing_dir)
    return fetches.build_document_inventory(landing.read_bundles(spark, landing_dir))


def html_table_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the table rows of every HTML page as arrays of cell text."""
    return extract.extract_table_rows(read_landed_documents(spark, data_dir))


def extract_daily_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each daily page's quote from the first valid row after the header."""
    return _extract_valid_records(spark, data_dir, extract.DAILY_PAGE).selectExpr(
        *_DOCUMENT_COLUMNS, "row_pos", *_QUOTE_COLUMNS
    )


def extract_monthly_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the year-by-month tables of history pages into rates dated the first of the month."""
    return _extract_valid_records(spark, data_dir, extract.MONTHLY_PAGE).selectExpr(
        *_DOCUMENT_COLUMNS, "row_pos", *_QUOTE_COLUMNS
    )


def extract_cross_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract rates for the tracked currencies from each cross-rate page, dated by fetch date."""
    return _extract_valid_records(spark, data_dir, extract.CROSS_PAGE).selectExpr(
        *_DOCUMENT_COLUMNS,
        "row_pos",
        "rate_date",
        "symbol AS base_currency",
        "rate AS php_rate",
        "source"
    )


def extract_latest_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the quote from each of the fallback source's latest-rate JSON payloads."""
    return _extract_valid_records(spark, data_dir, extract.LATEST_PAYLOAD).selectExpr(
        *_DOCUMENT_COLUMNS, *_QUOTE_COLUMNS
    )


def extract_history_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each history JSON payload into one rate per date."""
    return _extract_valid_records(spark, data_dir, extract.HISTORY_PAYLOAD).selectExpr(
        *_DOCUMENT_COLUMNS, *_QUOTE_COLUMNS
    )


def source_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the quote for each run and pair, preferring the daily page to the fallback source."""
    quotes = checkpoint(
        _extract_valid_records(
            spark, data_dir, extract.DAILY_PAGE, extract.LATEST_PAYLOAD
        )
    )
    return extract.submitted_records(quotes).selectExpr(
        *_DOCUMENT_COLUMNS, *_QUOTE_COLUMNS
    )


def ingest_run_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each run's fetched documents, failed fetches and records submitted per step."""
    return extract.summarize_runs(read_landed_documents(spark, data_dir))


def rejected_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every document, cell or entry that failed rate extraction, with the reason."""
    records = extract.extract_records(
        read_landed_documents(spark, data_dir), extract.ALL_KINDS
    )
    return extract.rejected_records(records).selectExpr(
        *_DOCUMENT_COLUMNS,
        "kind",
        "row_pos",
        "cell_pos",
        "label",
        "cell",
        "reject_reason"
    )


def damage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count recovered and rejected records in corrupted documents, by kind and rejection reason."""
    return extract.count_outcomes_by_kind(read_corrupted_documents(spark, data_dir))


def _extract_valid_records(
    spark: SparkSession, data_dir: str, *kinds: str
) -> DataFrame:
    return extract.valid_records(
        extract.extract_records(read_landed_documents(spark, data_dir), kinds)
    )
