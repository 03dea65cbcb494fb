"""Export the four report datasets."""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date, timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, expr, lit

from palitan.defaults import REPORT_DAYS
from palitan.operators import reports
from palitan.operators.monthly import deflated_months
from palitan.operators.series import by_pair, forward_fill_daily, get_quotes_as_of
from palitan.operators.trend import get_lookback_start, trend_mart
from palitan.operators.volatility import volatility_mart
from palitan.runtime import cached, run_concurrently
from palitan.sources.tables import (
    CROSS_RATES,
    MARTS,
    REAL_RATE_MART,
    TREND_MART,
    VOLATILITY_MART,
)
from palitan.sources.warehouse import Warehouse

# Read and write options that give a lossless round trip in each format.
FORMATS = {
    "parquet": {},
    "csv": {
        "header": "true",
        "escape": '"',
        "multiLine": "true",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "nullValue": "#N/A",
    },
}


@dataclass(frozen=True)
class Dataset:
    """A report dataset and the columns summarized in its manifest entries."""

    name: str
    schema: str
    symbol: str
    day: str
    rate: str
    measure: str = "NULL"


MONTHLY_SUMMARY = Dataset(
    "monthly_summary",
    "currency_pair string, month date, avg_rate decimal(12,4), min_rate decimal(12,4),"
    " max_rate decimal(12,4), avg_volatility double",
    symbol="currency_pair",
    day="month",
    rate="avg_rate",
    measure="avg_volatility",
)
RECENT_DAILY_RATES = Dataset(
    "recent_daily_rates",
    "currency_pair string, rate_date date, rate decimal(12,4), avg_7d decimal(12,4),"
    " avg_30d decimal(12,4), ytd_low decimal(12,4), ytd_high decimal(12,4),"
    " daily_change_pct decimal(18,4), change_30d_pct decimal(18,4)",
    symbol="currency_pair",
    day="rate_date",
    rate="rate",
    measure="avg_30d",
)
RECENT_REAL_RATES = Dataset(
    "recent_real_rates",
    "currency_pair string, month date, nominal_rate decimal(12,4), real_rate decimal(18,4),"
    " inflation_gap decimal(18,4), inflation_pct decimal(8,4)",
    symbol="currency_pair",
    day="month",
    rate="nominal_rate",
    measure="real_rate",
)
LATEST_CROSS_RATES = Dataset(
    "latest_cross_rates",
    "base_currency string, php_rate decimal(12,4), rate_date date",
    symbol="base_currency",
    day="rate_date",
    rate="php_rate",
)
DATASETS = (MONTHLY_SUMMARY, RECENT_DAILY_RATES, RECENT_REAL_RATES, LATEST_CROSS_RATES)


def export_report(
    rate_loads: DataFrame,
    cpi: DataFrame,
    cross_rates: DataFrame,
    out_dir: str,
    as_of: date,
    file_format: str = "parquet",
) -> None:
    """Build the datasets from raw tables and write them as :func:`export_from_marts` does."""
    with cached(get_quotes_as_of(rate_loads, as_of)) as quotes:
        series = forward_fill_daily(quotes, as_of)
        recent_series = forward_fill_daily(
            quotes, as_of, get_lookback_start(as_of - timedelta(days=REPORT_DAYS))
        )
        marts = (
            trend_mart(recent_series),
            volatility_mart(series),
            deflated_months(series, cpi),
        )
        _write_datasets(*marts, cross_rates, out_dir, file_format)


def export_from_marts(
    warehouse: Warehouse, out_dir: str, file_format: str = "parquet"
) -> None:
    """Write each dataset, sorted for display, to its own directory, overwriting any prior export.

    The datasets are built from the stored marts, so they reflect the last refresh and validation.
    """
    warehouse.require_whole(*MARTS, CROSS_RATES)
    _write_datasets(
        warehouse.read(TREND_MART),
        by_pair(warehouse.read(VOLATILITY_MART)),
        warehouse.read_with_origin(REAL_RATE_MART),
        warehouse.read_newest(CROSS_RATES),
        out_dir,
        file_format,
    )


def read_dataset(
    spark: SparkSession, out_dir: str, dataset: Dataset, file_format: str = "parquet"
) -> DataFrame:
    """Read an exported dataset using its declared schema."""
    path = f"{out_dir}/{dataset.name}"
    return spark.read.load(
        path, file_format, dataset.schema, **_get_format_options(file_format)
    )


def build_manifest(
    spark: SparkSession, out_dir: str, file_format: str = "parquet"
) -> DataFrame:
    """Compute row counts, date ranges and sums of the exported files, per dataset and symbol."""
    entries = (
        read_dataset(spark, out_dir, dataset, file_format)
        .groupBy(
            lit(dataset.name).alias("dataset"), col(dataset.symbol).alias("symbol")
        )
        .agg(
            expr("count(*) AS n_rows"),
            expr(f"min({dataset.day}) AS first_date"),
            expr(f"max({dataset.day}) AS last_date"),
            expr(f"CAST(sum({dataset.rate}) AS DECIMAL(38, 4)) AS rate_sum"),
            expr(f"round(double(sum({dataset.measure})), 6) AS measure_sum"),
        )
        for dataset in DATASETS
    )
    return reduce(DataFrame.unionByName, entries)


def _write_datasets(
    trend: DataFrame,
    volatility: DataFrame,
    monthly_rates: DataFrame,
    cross_rates: DataFrame,
    out_dir: str,
    file_format: str,
) -> None:
    """Write the four datasets concurrently.

    ``volatility`` must already be partitioned by currency pair. The other marts are partitioned
    that way when they are ranked.
    """
    options = _get_format_options(file_format)

    def write(dataset: Dataset, df: DataFrame) -> None:
        df.write.save(
            f"{out_dir}/{dataset.name}", file_format, mode="overwrite", **options
        )

    summary = reports.monthly_summary(volatility)
    daily_rates = reports.recent_daily_rates(trend)
    real_rates = reports.recent_real_rates(monthly_rates)
    sorted_dfs = {
        MONTHLY_SUMMARY: summary.sortWithinPartitions("currency_pair", "month"),
        RECENT_DAILY_RATES: daily_rates.sortWithinPartitions(
            "currency_pair", desc("rate_date")
        ),
        RECENT_REAL_RATES: real_rates.sortWithinPartitions(
            "currency_pair", desc("month")
        ),
        LATEST_CROSS_RATES: reports.latest_cross_rates(cross_rates).orderBy(
            "base_currency"
        ),
    }
    run_concurrently(
        trend.sparkSession, *(partial(write, *entry) for entry in sorted_dfs.items())
    )


def _get_format_options(file_format: str) -> Mapping[str, str]:
    if file_format not in FORMATS:
        raise ValueError(
            f"unknown format {file_format!r}; choose from {', '.join(FORMATS)}"
        )
    return FORMATS[file_format]
