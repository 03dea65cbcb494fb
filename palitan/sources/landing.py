"""Landing zone I/O for the raw pages and payloads that fetchers write for ingestion."""

from pyspark.sql import DataFrame, SparkSession

from palitan.runtime import repartition_if_needed
from palitan.sources.inputs import DOCUMENTS

_RESPONSE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary,"
    " run_id bigint, kind string, currency_pair string"
)


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read documents from Parquet, repartitioning if there are too few splits.

    Documents compress well, so even a single split is expensive to parse.
    """
    return repartition_if_needed(DOCUMENTS.read_path(spark, path))


def write_bundles(documents: DataFrame, folder: str) -> None:
    """Append documents to ``folder`` as JSON Lines, many per file to avoid small files."""
    ts_format = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
    documents.write.mode("append").option("timeZone", "UTC").json(
        folder, timestampFormat=ts_format
    )


def read_bundles(spark: SparkSession, folder: str) -> DataFrame:
    """Read documents from JSON Lines files. A record without a body is a failed fetch."""
    # By default, the reader rejects strings longer than 20 million characters.
    reader = spark.read.schema(DOCUMENTS.schema).option("maxStringLen", 2**31 - 1)
    return reader.json(folder, mode="FAILFAST")


def read_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Read documents from a directory with one UTF-8 file per response.

    The layout is ``run_id=7/kind=daily_html/currency_pair=USD%2FPHP/<doc_id>.html``, with
    ``currency_pair=none`` for cross-rate pages. A file's modification time is its fetch time,
    and the suffix ``.failed`` marks a failed fetch.
    """
    files = spark.read.format("binaryFile").schema(_RESPONSE_SCHEMA).load(folder)
    return files.selectExpr(
        "CAST(substring_index(_metadata.file_name, '.', 1) AS BIGINT) AS doc_id",
        "run_id",
        "kind",
        "nullif(currency_pair, 'none') AS currency_pair",
        "modificationTime AS fetched_at",
        "IF(endswith(path, '.failed'), NULL, make_valid_utf8(CAST(content AS STRING))) AS body",
    )
