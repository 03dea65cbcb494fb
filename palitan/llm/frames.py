"""DataFrame helpers shared by several operators. None of them needs a Python worker."""

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    create_map,
    explode,
    expr,
    lit,
    pmod,
    spark_partition_id,
    transform,
    xxhash64,
)

from palitan.runtime import checkpoint_to_parquet

# A hash table of this many IDs takes about 50 MB.
MAX_BROADCAST_IDS = 1_000_000


def temp_column_name() -> str:
    """Return a temporary column name that will not collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def with_fields(rows: DataFrame, struct: Column, names: Sequence[str]) -> DataFrame:
    """Add fields of ``struct`` as columns, replacing any columns of the same names.

    The struct goes through ``explode`` so that filter pushdown cannot make Spark evaluate it twice.
    """
    struct_col = temp_column_name()
    with_struct = rows.withColumn(struct_col, explode(array(struct)))
    return with_struct.withColumns(
        {name: col(struct_col)[name] for name in names}
    ).drop(struct_col)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it in a lambda."""
    return transform(array(value), lambda bound: body(bound))[0]


def ensure_parallelism(df: DataFrame, key: str) -> DataFrame:
    """Repartition by ``key`` if the input files have too few splits to keep the cores busy."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    if 2 * len(df.inputFiles()) > n_cores:
        return df
    n_splits = df.select(spark_partition_id()).distinct().count()
    return df if 2 * n_splits > n_cores else df.repartition(n_cores, key)


def sample_per_class(
    rows: DataFrame,
    label: str,
    key: Sequence[str],
    max_per_class: int,
    max_classes: int,
) -> DataFrame:
    """Deterministically sample at most ``max_per_class`` rows for each non-null ``label`` value.

    Rows are first downsampled by a hash of ``key``, so a large class is never shuffled or sorted
    in full.
    """
    labelled = rows.filter(col(label).isNotNull())
    class_sizes = labelled.groupBy(label).count().take(max_classes + 1)
    if len(class_sizes) > max_classes:
        raise ValueError(f"{label} has more than {max_classes} different values")
    if all(size <= max_per_class for _, size in class_sizes):
        return labelled
    size_by_class = create_map(*(lit(value) for pair in class_sizes for value in pair))
    sampled = labelled.filter(
        pmod(xxhash64(*key), size_by_class[col(label)]) < max_per_class
    )
    rank_col = temp_column_name()
    rank_expr = (
        f"row_number() OVER (PARTITION BY {label} ORDER BY xxhash64({', '.join(key)}))"
    )
    return (
        sampled.withColumn(rank_col, expr(rank_expr))
        .filter(col(rank_col) <= max_per_class)
        .drop(rank_col)
    )


def write_ids(rows: DataFrame) -> DataFrame:
    """Checkpoint a narrow ID table to shared storage, coalesced to at most two files per core.

    Shuffle partitions are sized for text data, so one file per partition would produce tiny files.
    """
    return checkpoint_to_parquet(
        rows.coalesce(2 * rows.sparkSession.sparkContext.defaultParallelism)
    )


def join_ids(rows: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    """Semi- or anti-join wide ``rows`` to one ID column, broadcast if small to avoid a shuffle."""
    can_broadcast = ids.count() <= MAX_BROADCAST_IDS
    joined = rows.join(broadcast(ids) if can_broadcast else ids, ids.columns, how)
    return joined.select(*(f"`{name.replace('`', '``')}`" for name in rows.columns))
