"""Helpers to start streaming queries against a warehouse and replay stored tables through them."""

import itertools
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from palitan.runtime import SHUFFLE_SETTING, create_scratch_dir, get_parallelism
from palitan.sources.folders import StorageFolder
from palitan.sources.inputs import InputTable
from palitan.sources.warehouse import Warehouse


def start(
    stream_df: DataFrame,
    warehouse: Warehouse,
    checkpoint_name: str,
    process_batch: Callable[[DataFrame], object],
    every: str | None = None,
) -> StreamingQuery:
    """Start a micro-batch query, resuming from the warehouse checkpoint ``checkpoint_name``.

    If ``every`` is a trigger interval such as ``"1 minute"``, the query runs until stopped.
    Otherwise it processes the available data and terminates.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(lambda batch_df, _: process_batch(batch_df))
        .option("checkpointLocation", f"{warehouse.root}/_streams/{checkpoint_name}")
        .trigger(**trigger)
    )
    # Cap the shuffle partitions: a query's state partition count is fixed when it first starts,
    # and every partition is committed in every batch, even if empty.
    spark = stream_df.sparkSession
    original_partitions = spark.conf.get(SHUFFLE_SETTING)
    spark.conf.set(
        SHUFFLE_SETTING, min(int(original_partitions), get_parallelism(spark))
    )
    try:
        return writer.start()
    finally:
        spark.conf.set(SHUFFLE_SETTING, original_partitions)


class ReplaySource:
    """A streaming file source that replays stored rows of ``source`` through a scratch directory."""

    def __init__(self, spark: SparkSession, source: InputTable) -> None:
        self._spark = spark
        self._folder = create_scratch_dir(spark, "replay")
        self._numbers = itertools.count()
        self._rows_per_file = source.rows_per_file
        StorageFolder(spark, f"{self._folder}/inbox").create()
        self.stream = source.read_stream(spark, f"{self._folder}/inbox")

    def deliveries(
        self, df: DataFrame, partition_key: str, n_batches: int
    ) -> Iterator[None]:
        """Publish one batch of ``df`` to the stream per iteration, ignoring chronological order.

        Rows are hash-partitioned, so those with the same ``partition_key`` value share a batch.
        """
        staging_dir = f"{self._folder}/waiting-{next(self._numbers)}"
        batched_df = df.selectExpr(
            "*", f"pmod(xxhash64({partition_key}), {n_batches}) AS delivery"
        )
        writer = batched_df.write.option("maxRecordsPerFile", self._rows_per_file)
        writer.partitionBy("delivery").parquet(staging_dir)
        for batch_dir in StorageFolder(self._spark, staging_dir).find("delivery=*"):
            StorageFolder(self._spark, batch_dir).move_to(
                f"{self._folder}/inbox/{next(self._numbers)}"
            )
            yield


def replay(
    df: DataFrame,
    source: InputTable,
    partition_key: str,
    start_job: Callable[[DataFrame], StreamingQuery],
    n_batches: int = 3,
) -> None:
    """Backfill a streaming job's tables by replaying ``df``, the stored rows of ``source``.

    The job runs once per batch from :meth:`ReplaySource.deliveries`, resuming from its checkpoint.
    """
    replay_source = ReplaySource(df.sparkSession, source)
    for _ in replay_source.deliveries(df, partition_key, n_batches):
        start_job(replay_source.stream).awaitTermination()
