"""Build a Spark session tuned for the jobs. Results never depend on these settings."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Static settings, which must be set before the session starts.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column takes longer than planning the query.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A job generates a few hundred classes, which each micro-batch would otherwise recompile.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

# Defaults, applied unless already set by the cluster or the caller.
DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Rates compress well, so even a small shuffle partition justifies its own task.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Tables have too few partitions to justify a distributed file listing job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "128",
    # Fit 100 years of daily rates for one currency pair in the in-memory window buffer.
    "spark.sql.windowExec.buffer.in.memory.threshold": "40000",
}


def build_session(
    app_name: str = "palitan", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create the Spark session, applying any additional ``settings``."""
    conf = {**STARTUP_SETTINGS, **(settings or {})}
    spark = SparkSession.builder.appName(app_name).config(map=conf).getOrCreate()
    for setting, value in DEFAULT_SETTINGS.items():
        if spark.conf.get(setting, None) is None:
            spark.conf.set(setting, value)
    return spark
