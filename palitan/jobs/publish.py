"""Reporting job: load pending records, refresh the marts, run quality checks and export."""

import logging
from collections import Counter
from collections.abc import Mapping, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import coalesce, col, when

from palitan.defaults import MAJOR_PAIRS
from palitan.jobs import export
from palitan.jobs.load import Feed, load_records
from palitan.jobs.refresh import refresh_from_warehouse
from palitan.operators.quality import build_quality_checks, quality_report
from palitan.operators.series import staged_rates
from palitan.runtime import run_concurrently
from palitan.sources.tables import (
    MARTS,
    RATES,
    RAW_TABLES,
    REAL_RATE_MART,
    TREND_MART,
    VOLATILITY_MART,
)
from palitan.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Upstream marts whose failed checks count toward each dataset.
_MARTS_BY_DATASET = {
    export.MONTHLY_SUMMARY: (TREND_MART, VOLATILITY_MART),
    export.RECENT_DAILY_RATES: (TREND_MART,),
    export.RECENT_REAL_RATES: (REAL_RATE_MART,),
    export.LATEST_CROSS_RATES: (),
}


def run_quality_checks(
    warehouse: Warehouse, as_of: date, pairs: Sequence[str] = MAJOR_PAIRS
) -> list[Row]:
    """Run data quality checks on the staged rates and marts, returning one row per check."""
    warehouse.require_whole(*MARTS)
    staged = staged_rates(warehouse.read(RATES), as_of)
    relations = {
        "staged_rates": staged,
        **{mart.name: warehouse.read(mart) for mart in MARTS},
    }
    return quality_report(relations, build_quality_checks(pairs)).collect()


def load_and_publish(
    records: Mapping[Feed, DataFrame],
    warehouse: Warehouse,
    out_dir: str,
    as_of: date,
    file_format: str = "parquet",
) -> DataFrame:
    """Run the reporting job and return the export manifest with ``failed_checks`` per dataset.

    Every check result is logged. Failed checks do not block the export; consumers of the manifest
    decide how to handle them.
    """
    spark = warehouse.spark
    warehouse.create(*RAW_TABLES)
    run_concurrently(
        spark, *(partial(load_records, *batch, warehouse) for batch in records.items())
    )
    refresh_from_warehouse(warehouse, as_of)

    checks = run_quality_checks(warehouse, as_of)
    for check in checks:
        log.log(
            logging.WARNING if check.failures else logging.INFO, "%s.%s %s: %d", *check
        )
    export.export_from_marts(warehouse, out_dir, file_format)

    failed_counts = Counter(check.relation for check in checks if check.failures)
    count_exprs = (
        when(
            col("dataset") == dataset.name,
            sum(failed_counts[mart.name] for mart in marts),
        )
        for dataset, marts in _MARTS_BY_DATASET.items()
    )
    manifest = export.build_manifest(spark, out_dir, file_format)
    return manifest.withColumn("failed_checks", coalesce(*count_exprs).cast("bigint"))
