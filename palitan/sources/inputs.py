"""Input table definitions. Inputs are always read with the explicit schemas declared here."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


@dataclass(frozen=True)
class InputTable:
    """An external Parquet table that the jobs read.

    For tables with costly per-row processing, ``rows_per_file`` limits the size of replayed files
    so that Spark can distribute them evenly across cores. Zero means no limit.
    """

    name: str
    schema: str
    rows_per_file: int = 0

    def path(self, data_dir: str) -> str:
        """Return this table's path under ``data_dir``."""
        return f"{data_dir}/{self.name}.parquet"

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read this table from ``data_dir``."""
        return self.read_path(spark, self.path(data_dir))

    def read_path(self, spark: SparkSession, path: str) -> DataFrame:
        """Read a Parquet file or directory with this table's schema."""
        return spark.read.schema(self.schema).parquet(path)

    def require_columns(self, spark: SparkSession, path: str) -> None:
        """Raise if the files lack a declared column, which would otherwise be read as all null."""
        actual_cols = spark.read.parquet(path).columns
        missing = [
            name
            for name in StructType.fromDDL(self.schema).names
            if name not in actual_cols
        ]
        if missing:
            raise ValueError(
                f"{path} does not hold {self.name}: it lacks {', '.join(missing)}"
            )

    def read_stream(self, spark: SparkSession, inbox: str) -> DataFrame:
        """Stream Parquet files from ``inbox`` and its subdirectories with this table's schema.

        Each micro-batch reads all new files, so a directory moved in is processed in one batch.
        """
        reader = spark.readStream.schema(self.schema).option(
            "recursiveFileLookup", "true"
        )
        return reader.parquet(inbox)


RATE_LOADS = InputTable(
    "fx_daily",
    "rate_date date, currency_pair string, rate decimal(12,4), source string, loaded_at timestamp",
)
CROSS_RATES = InputTable(
    "cross_rates",
    "rate_date date, base_currency string, php_rate decimal(12,4), source string,"
    " loaded_at timestamp",
)
HOME_CPI = InputTable(
    "cpi_monthly",
    "period_date date, cpi_index decimal(10,4), inflation_pct decimal(8,4), source string,"
    " loaded_at timestamp",
)
FOREIGN_CPI = InputTable(
    "foreign_cpi",
    "base_currency string, period_date date, cpi_index decimal(10,4)",
)
DOCUMENTS = InputTable(
    "landed_docs",
    "doc_id bigint, run_id bigint, kind string, currency_pair string, fetched_at timestamp,"
    " body string",
    rows_per_file=10_000,
)
DAMAGED_DOCUMENTS = InputTable("damaged_docs", DOCUMENTS.schema)
RATE_RECORDS = InputTable(
    "rate_records",
    "record_id bigint, rate_date date, currency_pair string, rate double, source string,"
    " received_at timestamp",
)
CROSS_RECORDS = InputTable(
    "cross_records",
    "record_id bigint, rate_date date, base_currency string, php_rate double, source string,"
    " received_at timestamp",
)
CPI_RECORDS = InputTable(
    "cpi_records",
    "record_id bigint, period_date date, cpi_index double, inflation_pct double, source string,"
    " received_at timestamp",
)
CONTRACTS = InputTable(
    "export_contracts",
    "contract_id bigint, exporter_id bigint, currency_pair string, amount decimal(18,2),"
    " cost_php decimal(18,2), signed_date date, due_date date",
)
ALERT_RULES = InputTable(
    "alert_rules",
    "rule_id bigint, exporter_id bigint, currency_pair string, threshold_pct double,"
    " active_from date",
)
