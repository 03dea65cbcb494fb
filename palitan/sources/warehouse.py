"""Keyed tables stored as partitioned Parquet directories.

Writes use Spark's dynamic partition overwrite: a job's files are staged and replace the old ones
only after all its tasks succeed. A table can therefore be rewritten from its own rows, partitions
lost with an executor are recomputed from intact files, and a failed job leaves the table
unchanged. If the application is killed mid-commit, readers load the remaining partitions from the
staging directory, and the next writer completes the commit. Each table supports one writer at a
time; concurrent merges into a table through the same :class:`Warehouse` are serialized by a lock.
"""

import re
import secrets
import threading
from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager
from datetime import date
from posixpath import basename, dirname
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when
from pyspark.sql.types import StructType

from palitan.functions.dates import date_sql
from palitan.operators.merge import null_safe_filter_join, get_latest_per_key, upsert
from palitan.runtime import create_scratch_dir
from palitan.sources.folders import StorageFolder
from palitan.sources.tables import APPENDED_TABLES, SINGLE_PARTITION, Table

PARTITION = "part"

# Maximum batch size, in rows, for broadcasting the batch's keys.
SMALL_BATCH_ROWS = 20_000

# IDs of the loads that inserted and last updated each row.
_AUDIT_COLUMNS = ("created_by string", "updated_by string")


class IncompleteWriteError(OSError):
    """Raised when a write to a table is in progress or was interrupted."""


class Extent(NamedTuple):
    """Batch statistics for pruning: row count, partitions and range of the first key column.

    For append-only tables keyed by date, ``days`` also lists the distinct dates.
    """

    n_rows: int
    partitions: list[int]
    low: date | int | str | None
    high: date | int | str | None
    days: list[date] | None = None

    @classmethod
    def of(cls, table: Table, rows: DataFrame) -> "Extent":
        """Compute the extent of ``rows``.

        The collected partitions and dates are bounded by the date range, not the row count.
        """
        key_col = table.key[0]
        aggs = [
            "count(*)",
            f"collect_set({table.partition})",
            f"min({key_col})",
            f"max({key_col})",
        ]
        if table in APPENDED_TABLES and (key_col, "date") in rows.dtypes:
            aggs.append(f"collect_set({key_col})")
        return cls(*rows.selectExpr(*aggs).first())


class Warehouse:
    """Reads and writes the tables under a root directory."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        if set(root) & set("*?[]{}\\"):
            raise ValueError(f"Spark would read the path {root} as a pattern")
        self.spark = spark
        self.root = root.rstrip("/")
        self._merge_locks: dict[str, threading.Lock] = {}

    @classmethod
    def existing(cls, spark: SparkSession, root: str) -> "Warehouse":
        """Open a warehouse, raising if it is missing so a mistyped path is not read as empty."""
        if not StorageFolder(spark, root).exists():
            raise FileNotFoundError(f"there is no warehouse at {root}")
        return cls(spark, root)

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in the shared directory, deleted on application exit."""
        return cls(spark, create_scratch_dir(spark, "warehouse"))

    def path(self, table: Table) -> str:
        """Return the table's directory path."""
        return f"{self.root}/{table.name}"

    def create(self, *tables: Table) -> None:
        """Create an empty table for each of ``tables`` that does not exist."""
        for table in tables:
            self._folder(table).create()

    def require_whole(self, *tables: Table) -> None:
        """Raise if any of the tables is missing or has an incomplete write."""
        for table in tables:
            if not self._folder(table).exists():
                raise FileNotFoundError(f"there is no {table.name} in {self.root}")
            if (
                self._unfinished_commits(table)
                or self._folder(table, "_changing").exists()
            ):
                raise IncompleteWriteError(
                    f"{table.name} is half-written; let its job run to the end"
                )

    @contextmanager
    def changing(self, *tables: Table) -> Iterator[None]:
        """Mark tables that must be mutually consistent as incomplete until the block succeeds."""
        for table in tables:
            if (commit_marker := self._folder(table, "_settled")).exists():
                commit_marker.move_to(f"{self.path(table)}/_changing")
            self._folder(table, "_changing").create()
        yield
        for table in tables:
            self._folder(table, "_changing").move_to(f"{self.path(table)}/_settled")

    def read(
        self, table: Table, partitions: Collection[int] | None = None
    ) -> DataFrame:
        """Read the table, or only ``partitions``, with its declared schema.

        Returns an empty DataFrame if the table does not exist.
        """
        paths = self._partition_paths(table, partitions)
        if not paths:
            return self._no_rows(table)
        return self.spark.read.schema(table.schema).parquet(*paths)

    def read_newest(self, table: Table) -> DataFrame:
        """Read the latest non-empty partition of a time-partitioned table."""
        for path in reversed(self._partition_paths(table)):
            if not (
                rows := self.spark.read.schema(table.schema).parquet(path)
            ).isEmpty():
                return rows
        return self._no_rows(table)

    def read_with_origin(self, table: Table) -> DataFrame:
        """Read the table including its lineage columns."""
        return self.read(table.with_columns(*table.origin))

    def read_within(self, table: Table, extent: Extent) -> DataFrame:
        """Read the rows within ``extent``, pruning other partitions and row groups."""
        rows = self.read(table, extent.partitions)
        key_col = table.key[0]
        if extent.days:
            return rows.filter(
                f"{key_col} IN ({', '.join(map(date_sql, extent.days))})"
            )
        return rows.filter(col(key_col).between(extent.low, extent.high))

    def read_written(
        self, table: Table, load_id: str, partitions: Collection[int] | None = None
    ) -> DataFrame:
        """Read the rows last written by ``load_id``."""
        audit_df = self.read(_with_history_columns(table), partitions)
        return audit_df.filter(col("updated_by") == load_id).to(_parse_schema(table))

    def read_outcomes(
        self, table: Table, load_id: str, partitions: Collection[int] | None = None
    ) -> DataFrame:
        """Read each row with its ``outcome`` in the latest load: inserted, replaced or kept."""
        outcome = (
            when(col("created_by") == load_id, "inserted")
            .when(col("updated_by") == load_id, "replaced")
            .otherwise("kept")
        )
        audit_df = self.read(_with_history_columns(table), partitions)
        return audit_df.select(*_parse_schema(table).names, outcome.alias("outcome"))

    def recover(self, table: Table) -> None:
        """Complete any interrupted commits. Writers call this before reading the table.

        Nothing is deleted: replaced partitions are moved to the hidden staging directory.
        """
        for staging_dir in self._unfinished_commits(table):
            for staged in StorageFolder(self.spark, staging_dir).find(f"{PARTITION}=*"):
                if (old_partition := self._folder(table, basename(staged))).exists():
                    old_partition.move_to(f"{staging_dir}/replaced-{basename(staged)}")
                StorageFolder(self.spark, staged).move_to(
                    f"{self.path(table)}/{basename(staged)}"
                )
            StorageFolder(self.spark, f"{staging_dir}/_SUCCESS").move_to(
                f"{staging_dir}/_RECOVERED"
            )

    def replace(self, table: Table, rows: DataFrame) -> None:
        """Overwrite the entire table with ``rows``."""
        self.recover(table)
        # A partition whose marker survives the write was not overwritten, so it is truncated.
        for partition in self._partition_paths(table):
            StorageFolder(self.spark, f"{partition}/_outdated").create()
        self.replace_partitions(table, rows)
        for marker in self._folder(table).find(f"{PARTITION}=*/_outdated"):
            self._no_rows(table).write.parquet(dirname(marker), mode="overwrite")

    def replace_partitions(self, table: Table, rows: DataFrame) -> None:
        """Overwrite only the partitions present in ``rows``."""
        self._write(table, rows, "overwrite")

    def upsert(
        self,
        table: Table,
        rows: DataFrame,
        order: Sequence[str],
        load_id: str,
        unless_older: bool = False,
    ) -> Extent:
        """Upsert a batch into the affected partitions. An empty batch writes nothing.

        ``rows`` is read more than once, so it should be cached.
        """
        extent = Extent.of(table, rows)
        if extent.n_rows:
            options = {
                "unless_older": unless_older,
                "is_small": extent.n_rows <= SMALL_BATCH_ROWS,
            }
            self.merge(table, rows, extent.partitions, order, load_id, **options)
        return extent

    def merge(
        self,
        table: Table,
        rows: DataFrame,
        partitions: Collection[int] | None = None,
        order: Sequence[str] = (),
        load_id: str | None = None,
        *,
        unless_older: bool = False,
        unless_equal: bool = False,
        is_small: bool = False,
    ) -> None:
        """Merge ``rows`` into the table, or only into ``partitions``, which must cover all rows.

        The latest row per key by ``order`` replaces the existing one and is tagged with
        ``load_id``. ``unless_older`` and ``unless_equal`` skip rows that are older than or equal
        to the existing row, respectively. Without ``order``, ``rows`` must have unique keys.
        """
        full_table = _with_history_columns(table)
        audit_cols = dict.fromkeys(
            ["created_by", "updated_by"], lit(load_id).cast("string")
        )
        latest = (
            get_latest_per_key(rows, table.key, order, table.keep_first)
            if order
            else rows
        )
        merged = latest.withColumns(audit_cols).to(_parse_schema(full_table))
        with self._merge_locks.setdefault(table.name, threading.Lock()):
            self.recover(table)
            if self._partition_paths(table, partitions):
                value_cols = [
                    name for name in _parse_schema(table).names if name not in table.key
                ]
                merged = upsert(
                    self.read(full_table, partitions),
                    merged,
                    table.key,
                    order,
                    keep_first=[*table.keep_first, "created_by"],
                    unless_older=unless_older,
                    unless_equal=value_cols if unless_equal else (),
                    is_small=is_small,
                )
            self.replace_partitions(full_table, merged)

    def insert_new(self, table: Table, rows: DataFrame) -> Extent:
        """Append the rows whose key is not already in the table.

        ``rows`` must have unique keys. It is read twice, so it should be cached.
        """
        extent = Extent.of(table, rows)
        if extent.n_rows:
            self.recover(table)
            new_rows = null_safe_filter_join(
                rows, self.read_within(table, extent), table.key, "left_anti"
            )
            self._write(table, new_rows, "append")
        return extent

    def compact(self, table: Table) -> None:
        """Compact the small files left by repeated appends into fewer, larger files."""
        self.recover(table)
        if self._folder(table).exists():
            self.replace_partitions(table, self.read(table))

    def has_load(self, table: Table, load_id: str) -> bool:
        """Return whether the load is marked as complete for this table."""
        return self._load_note(table, load_id).exists()

    def note_load(self, table: Table, load_id: str) -> None:
        """Mark the load as complete for this table."""
        self._load_note(table, load_id).create()

    def _write(self, table: Table, rows: DataFrame, mode: str) -> None:
        self.recover(table)
        typed = rows.to(_parse_schema(table))
        # Rebalancing splits large partitions and merges small ones to produce well-sized files.
        rebalanced = typed.selectExpr("*", f"{table.partition} AS {PARTITION}").hint(
            "rebalance", *([] if table.partition == SINGLE_PARTITION else [PARTITION])
        )
        if table.file_order:
            rebalanced = rebalanced.sortWithinPartitions(PARTITION, *table.file_order)
        options = {
            "partitionOverwriteMode": "dynamic",
            # With the default attempt ID, an append would also commit files left by a killed one.
            "mapreduce.job.application.attempt.id": secrets.randbelow(2**31),
            "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
        }
        # Measure columns have high cardinality, so dictionary encoding would only add overhead.
        for name, dtype in typed.dtypes:
            if dtype.startswith(("decimal", "double")):
                options[f"parquet.enable.dictionary#{name}"] = "false"
        rebalanced.write.options(**options).parquet(
            self.path(table), mode, partitionBy=PARTITION
        )

    def _no_rows(self, table: Table) -> DataFrame:
        typed_null = f"CAST(NULL AS array<struct<{table.schema}>>)"
        return self.spark.range(1).selectExpr(f"inline({typed_null})").limit(0)

    def _folder(self, table: Table, *path_parts: str) -> StorageFolder:
        return StorageFolder(self.spark, "/".join([self.path(table), *path_parts]))

    def _unfinished_commits(self, table: Table) -> list[str]:
        """Return staging directories whose tasks all succeeded but whose commit did not finish."""
        return [
            dirname(marker)
            for marker in self._folder(table).find(".spark-staging-*/_SUCCESS")
        ]

    def _partition_paths(
        self, table: Table, partitions: Collection[int] | None = None
    ) -> list[str]:
        """Return the current path of each partition, sorted by partition value."""
        paths = {
            int(path.rpartition("=")[2]): path
            for folder in (self.path(table), *self._unfinished_commits(table))
            for path in StorageFolder(self.spark, folder).find(f"{PARTITION}=*")
        }
        return [
            paths[part]
            for part in sorted(paths)
            if partitions is None or part in partitions
        ]

    def _load_note(self, table: Table, load_id: str) -> StorageFolder:
        if not re.fullmatch(r"\w[\w.-]*", load_id):
            raise ValueError(
                f"a load id has only letters, digits and '._-', unlike {load_id!r}"
            )
        return StorageFolder(self.spark, f"{self.root}/_loads/{load_id}/{table.name}")


def _parse_schema(table: Table) -> StructType:
    return StructType.fromDDL(table.schema)


def _with_history_columns(table: Table) -> Table:
    """Add the lineage and audit columns used by merges. They are null in files that lack them."""
    return table.with_columns(*table.origin, *_AUDIT_COLUMNS)
