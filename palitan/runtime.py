"""Scratch directory, checkpointing and concurrency helpers that tolerate executor loss."""

import atexit
import shutil
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from palitan.sources.folders import StorageFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SHUFFLE_SETTING = "spark.sql.shuffle.partitions"

# A cached DataFrame uses the session settings in effect when persist() was called.
_BATCH_CACHE_SETTINGS = {
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}
_SETTINGS_LOCK = threading.Lock()

T = TypeVar("T")


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors for checkpoints and scratch tables.

    Configure it with ``spark.checkpoint.dir``. Only a local session may leave it unset.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if shared_dir is None:
        if not _is_local(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="palitan-")
        atexit.register(shutil.rmtree, shared_dir, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def create_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Create a subdirectory of the shared directory that is deleted on application exit."""
    path = f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"
    StorageFolder(spark, path).create_temporary()
    return path


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory and return the checkpointed DataFrame."""
    get_shared_dir(rows.sparkSession)
    # Fresh attribute IDs avoid ambiguous columns when the result is joined back to its inputs.
    return rows.toDF(*rows.columns).checkpoint()


def checkpoint_to_parquet(rows: DataFrame) -> DataFrame:
    """Truncate lineage like :func:`checkpoint`, but via Parquet, for iterative algorithms.

    A checkpoint inherits its plan's size estimate. Each join multiplies the estimates, so after a
    few iterations they reach millions of digits and stall the planner. A Parquet scan uses the
    actual file size instead.
    """
    spark = rows.sparkSession
    path = f"{create_scratch_dir(spark, 'pass')}/rows"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` within the context, keeping lineage so lost partitions can be recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def cached_batch(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache shuffle output within the context, coalescing partitions to suit its size.

    Compression is disabled because a batch is read only a few times before it is unpersisted.
    """
    spark = rows.sparkSession
    with _override_settings(spark, _BATCH_CACHE_SETTINGS):
        batch = rows.coalesce(get_parallelism(spark)).persist()
    try:
        yield batch
    finally:
        batch.unpersist()


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent actions concurrently, wait for all, then raise the first failure, if any."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def get_parallelism(spark: SparkSession) -> int:
    """Return the default parallelism or, on a cluster, the shuffle partition count if larger."""
    sc = spark.sparkContext
    if _is_local(spark):
        return sc.defaultParallelism
    return max(sc.defaultParallelism, int(spark.conf.get(SHUFFLE_SETTING)))


def repartition_if_needed(df: DataFrame, *key_cols: str) -> DataFrame:
    """Repartition ``df`` across all cores if it has too few partitions for costly per-row work.

    Uses round-robin partitioning, or hash partitioning on the unique key ``key_cols``. A DataFrame
    with enough partitions is returned unchanged, so only small tables are shuffled.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(n_cores, *key_cols)
        if 2 * df.rdd.getNumPartitions() <= n_cores
        else df
    )


@contextmanager
def _override_settings(
    spark: SparkSession, values: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override settings, holding a lock so no thread restores another's values."""
    with _SETTINGS_LOCK:
        original_values = {name: spark.conf.get(name) for name in values}
        try:
            for name, value in values.items():
                spark.conf.set(name, value)
            yield
        finally:
            for name, value in original_values.items():
                spark.conf.set(name, value)


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"
