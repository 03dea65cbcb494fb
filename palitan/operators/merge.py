"""Keyed deduplication and upserts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast

# In tables fed by both records and documents, this column holds the superseded kind's latest row.
RUNNER_UP = "runner_up"


def get_latest_per_key(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    keep_first: Sequence[str] = (),
) -> DataFrame:
    """Return the latest row per ``key`` according to ``order_by``, with nulls sorting first.

    Columns in ``keep_first`` come from the earliest row instead. Ties on ``order_by`` are broken
    by the remaining columns, so the result is deterministic regardless of partitioning.

    Uses an aggregation instead of a window so that partial aggregation shuffles each key once
    per task, even if it has millions of duplicates.
    """
    value_columns = [
        column for column in df.columns if column not in {*key, *order_by, *keep_first}
    ]
    aggregated = df.groupBy(*key).agg(
        F.expr(f"max(struct({', '.join([*order_by, *value_columns])})) AS last_row"),
        F.expr(f"min(struct({', '.join([*order_by, *keep_first])})) AS first_row"),
    )
    prefixes = {**dict.fromkeys(key, ""), **dict.fromkeys(keep_first, "first_row.")}
    return aggregated.selectExpr(
        *(prefixes.get(name, "last_row.") + name for name in df.columns)
    )


def upsert(
    target: DataFrame,
    updates: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str] = (),
    keep_first: Sequence[str] = (),
    unless_older: bool = False,
    unless_equal: Sequence[str] = (),
    is_small: bool = False,
) -> DataFrame:
    """Merge ``updates``, which must be unique on ``key``, into ``target`` and return the result.

    Both must have the same columns. An update replaces the matching target row, except when
    ``unless_older`` is set and it is older by ``order_by``, or when all ``unless_equal`` columns
    are unchanged. Columns in ``keep_first`` retain their original values. If ``is_small`` is set,
    the update keys are broadcast, and unmatched target rows skip the full join and its shuffle.
    """
    if is_small:
        matched = null_safe_filter_join(target, updates, key, "left_semi", is_small)
        merged = upsert(
            matched, updates, key, order_by, keep_first, unless_older, unless_equal
        )
        return null_safe_filter_join(
            target, updates, key, "left_anti", is_small
        ).unionByName(merged)

    old, new = (
        df.selectExpr(
            f"true AS has_{side}", *(f"{c} AS {side}_{c}" for c in target.columns)
        )
        for side, df in (("old", target), ("new", updates))
    )
    joined = old.join(
        new, F.expr(" AND ".join(f"old_{c} <=> new_{c}" for c in key)), "full"
    )
    is_older = f"{_struct_sql('old', order_by)} > {_struct_sql('new', order_by)}"
    if RUNNER_UP in target.columns:
        joined = _resolve_conflicts(
            joined, target.schema[RUNNER_UP].dataType.names, order_by, unless_older
        )
        is_older = "is_older"

    keep_old_conditions = ["has_new IS NULL"]
    if unless_older:
        keep_old_conditions.append(is_older)
    if unless_equal:
        keep_old_conditions.append(
            f"{_struct_sql('old', unless_equal)} = {_struct_sql('new', unless_equal)}"
        )
    flagged = joined.selectExpr(
        "*", f"has_old AND ({' OR '.join(keep_old_conditions)}) AS old_stays"
    )

    def merge_column_sql(name: str) -> str:
        keep_old = "has_old" if name in keep_first else "old_stays"
        return f"IF({keep_old}, old_{name}, new_{name}) AS {name}"

    return flagged.selectExpr(*map(merge_column_sql, target.columns))


def null_safe_filter_join(
    left: DataFrame,
    right: DataFrame,
    key: Sequence[str],
    how: str,
    is_small: bool = False,
) -> DataFrame:
    """Apply a null-safe semi or anti join, broadcasting the keys of ``right`` if ``is_small``."""
    right_keys = right.selectExpr(*(f"{name} AS other_{name}" for name in key))
    join_condition = F.expr(" AND ".join(f"{name} <=> other_{name}" for name in key))
    return left.join(
        broadcast(right_keys) if is_small else right_keys, join_condition, how
    )


def _resolve_conflicts(
    joined: DataFrame,
    columns: Sequence[str],
    order_by: Sequence[str],
    unless_older: bool,
) -> DataFrame:
    """Resolve each update against the stored row of the other kind (document or record).

    ``order_by`` ranks rows within a kind. Between the latest rows of each kind, the later
    ``loaded_at`` wins, with ties going to the record. A later run may have an earlier fetch time,
    which can reinstate a superseded record, so the superseded row is retained. Replaying a row is
    idempotent.
    """
    old_struct, new_struct = (_struct_sql(side, columns) for side in ("old", "new"))
    candidates = joined.selectExpr(
        "*", "has_old AND (old_run_id IS NULL) != (new_run_id IS NULL) AS other_leads"
    ).selectExpr(
        "*",
        f"IF(other_leads, old_{RUNNER_UP}, {old_struct}) AS own",
        f"IF(other_leads, {old_struct}, old_{RUNNER_UP}) AS other",
    )
    own_sort_key = f"struct({', '.join(f'own.{name} AS {name}' for name in order_by)})"
    other_is_later = """IF(new_run_id IS NULL, other.loaded_at > new_loaded_at,
                           other.loaded_at >= new_loaded_at)"""
    other_wins = f"IF({own_sort_key} = {_struct_sql('new', order_by)}, other_leads, {other_is_later})"
    flagged = candidates.selectExpr(
        "*",
        f"{own_sort_key} > {_struct_sql('new', order_by)} AS is_older",
        f"{unless_older} AND {other_wins} AS other_wins",
    )
    resolved_exprs = {
        name: f"IF(other_wins, other.{name}, new_{name})" for name in columns
    }
    resolved_exprs[RUNNER_UP] = f"IF(other_wins, {new_struct}, other)"
    return flagged.withColumns(
        {f"new_{name}": F.expr(expr) for name, expr in resolved_exprs.items()}
    )


def _struct_sql(side: str, columns: Sequence[str]) -> str:
    """Build a SQL struct of one side's columns for null-safe, nulls-first comparison."""
    return f"struct({', '.join(f'{side}_{name} AS {name}' for name in columns)})"
