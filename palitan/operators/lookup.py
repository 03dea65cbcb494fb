"""Joins between a large, skewed fact table and a lookup table with few rows per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, lit, pmod, xxhash64
from pyspark.sql.types import ArrayType, StringType

from palitan.runtime import cached, checkpoint, get_parallelism

BROADCAST_LIMIT_BYTES = 128 * 2**20

# A stream's skew cannot be measured up front, so every key gets this many salt buckets.
STREAM_SPLITS = 16


class Lookup:
    """A lookup table with few rows per ``key``, checkpointed and sized to choose a join strategy.

    If it fits within ``BROADCAST_LIMIT_BYTES``, it is broadcast and the fact table is not shuffled.
    Otherwise, both sides are shuffled and each hot key is salted in proportion to its row count.
    Columns may be scalars or numeric arrays.
    """

    def __init__(self, rows: DataFrame, key: Sequence[str]) -> None:
        self._rows = checkpoint(rows)
        self._key = list(key)
        n_bytes = self._rows.selectExpr(
            f"coalesce(sum({_max_row_bytes_sql(rows)}), 0)"
        ).first()[0]
        self.is_small = n_bytes <= BROADCAST_LIMIT_BYTES

    def join(self, facts: DataFrame, how: str = "left") -> DataFrame:
        """Join ``facts`` to the lookup: ``inner``, ``left``, ``left_semi`` or ``left_anti``."""
        if self.is_small:
            return facts.join(broadcast(self._rows), self._key, how)

        hot_keys = None if facts.isStreaming else self._hot_keys(facts)
        salted_facts = self._with_splits(facts, hot_keys).withColumn(
            "salt", pmod(xxhash64(*facts.columns), col("splits"))
        )
        replicated_lookup = self._with_splits(self._rows, hot_keys).selectExpr(
            "*", "explode(sequence(0L, splits - 1)) AS salt"
        )
        joined = salted_facts.join(
            replicated_lookup.drop("splits").hint("merge"), [*self._key, "salt"], how
        )
        return joined.drop("salt", "splits")

    def _hot_keys(self, facts: DataFrame) -> DataFrame:
        """Find keys exceeding the average rows per task. There are fewer such keys than tasks."""
        with cached(
            facts.groupBy(self._key_hash().alias("key_hash")).count()
        ) as counts:
            n_facts = counts.selectExpr("coalesce(sum(count), 0)").first()[0]
            rows_per_task = n_facts // get_parallelism(facts.sparkSession) + 1
            hot_keys = counts.filter(f"count > {rows_per_task}")
            return checkpoint(
                hot_keys.selectExpr(
                    "key_hash", f"ceil(count / {rows_per_task}) AS splits"
                )
            )

    def _with_splits(self, rows: DataFrame, hot_keys: DataFrame | None) -> DataFrame:
        if hot_keys is None:
            return rows.withColumn("splits", lit(STREAM_SPLITS))
        hashed = rows.withColumn("key_hash", self._key_hash())
        joined = hashed.join(broadcast(hot_keys), "key_hash", "left")
        return joined.drop("key_hash").fillna(1, ["splits"])

    def _key_hash(self) -> Column:
        """Hash the join key so that hot null keys are matched too.

        Keys are cast to the lookup's types so that both sides produce the same hash.
        """
        schema = self._rows.schema
        return xxhash64(
            *(col(name).try_cast(schema[name].dataType) for name in self._key)
        )


def _max_row_bytes_sql(rows: DataFrame) -> str:
    """Build a SQL expression for an upper bound on a row's size in a hash table, in bytes."""
    terms = [str(64 + 16 * len(rows.columns))]
    for field in rows.schema:
        if isinstance(field.dataType, StringType):
            terms.append(f"2L * coalesce(octet_length({field.name}), 0)")
        elif isinstance(field.dataType, ArrayType):
            terms.append(f"9L * coalesce(array_size({field.name}), 0)")
    return " + ".join(terms)
