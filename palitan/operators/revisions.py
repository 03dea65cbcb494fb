"""Quote revision history (SCD Type 2), built from the load log."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, percentile_approx

from palitan.functions.arrays import search_sorted_right
from palitan.functions.windows import FRAME_TO_PREVIOUS_ROW
from palitan.operators.lookup import Lookup
from palitan.operators.merge import get_latest_per_key
from palitan.operators.series import filter_valid_loads
from palitan.runtime import checkpoint, get_parallelism

_QUOTE_KEY = ["rate_date", "currency_pair"]
_PARTITION_BY_QUOTE = "PARTITION BY rate_date, currency_pair"


def build_revision_history(
    loads: DataFrame, max_loads_per_task: int = 500_000
) -> DataFrame:
    """Return every version of each quote with its validity interval.

    A quote's loads are normally sorted in one task. Skewed keys with more than
    ``max_loads_per_task`` loads are split into time slices, whose results are then combined.
    """
    valid_loads = filter_valid_loads(loads).filter("loaded_at IS NOT NULL")
    skewed_keys = checkpoint(
        valid_loads.groupBy(*_QUOTE_KEY).count().filter(f"count > {max_loads_per_task}")
    )
    if not skewed_keys.count():
        return _build_versions(valid_loads)
    lookup = Lookup(skewed_keys, _QUOTE_KEY)
    skewed_versions = _build_versions_by_slice(
        _with_time_slice(lookup.join(valid_loads, "left_semi"))
    )
    return _build_versions(lookup.join(valid_loads, "left_anti")).unionByName(
        skewed_versions
    )


def _deduplicate_loads(loads: DataFrame) -> DataFrame:
    """Keep one row per quote and load time, breaking ties by highest rate, then source."""
    return get_latest_per_key(loads, [*_QUOTE_KEY, "loaded_at"], ["rate", "source"])


def _build_versions(loads: DataFrame) -> DataFrame:
    """Build one version for each load that changes the rate, valid until the next change."""
    window = f"({_PARTITION_BY_QUOTE} ORDER BY loaded_at)"
    numbered = _deduplicate_loads(loads.repartition(*_QUOTE_KEY)).selectExpr(
        "*",
        f"row_number() OVER {window} AS position",
        f"NOT (rate <=> lag(rate) OVER {window}) AS is_start",
        f"count(*) OVER ({_PARTITION_BY_QUOTE}) AS all_loads",
    )
    return _select_version_columns(
        numbered.filter("is_start"),
        version_no=f"row_number() OVER {window}",
        valid_to=f"lead(loaded_at) OVER {window}",
        end_position=f"coalesce(lead(position) OVER {window}, all_loads + 1)",
    )


def _with_time_slice(loads: DataFrame) -> DataFrame:
    """Deduplicate loads and add ``slice``, bucketing each quote about evenly by load time."""
    deduplicated = checkpoint(_deduplicate_loads(loads))
    n_slices = max(get_parallelism(loads.sparkSession), 2)
    quantiles = [i / n_slices for i in range(1, n_slices)]
    bounds = deduplicated.groupBy(*_QUOTE_KEY).agg(
        percentile_approx("loaded_at", quantiles).alias("cuts")
    )
    with_bounds = Lookup(bounds, _QUOTE_KEY).join(deduplicated, "inner")
    return with_bounds.withColumn(
        "slice", search_sorted_right("cuts", "loaded_at", n_slices)
    ).drop("cuts")


def _build_versions_by_slice(loads: DataFrame) -> DataFrame:
    """Build the same result as :func:`_build_versions`, with windows also partitioned by slice.

    The joined slice context supplies the values that depend on other slices: whether the first
    load starts a version, how many versions precede the slice, and where its last version ends.
    """
    window = f"({_PARTITION_BY_QUOTE}, slice ORDER BY loaded_at)"
    numbered = loads.selectExpr(
        "*",
        f"row_number() OVER {window} AS position",
        f"rate != lag(rate) OVER {window} AS is_start",
    )
    with_context = numbered.join(_build_slice_context(numbered), [*_QUOTE_KEY, "slice"])
    return _select_version_columns(
        with_context.filter("coalesce(is_start, opens_version)"),
        version_no=f"versions_before + row_number() OVER {window}",
        valid_to=f"coalesce(lead(loaded_at) OVER {window}, next_start)",
        end_position=f"coalesce(lead(position) OVER {window}, next_position)",
    )


def _build_slice_context(numbered_loads: DataFrame) -> DataFrame:
    """Compute version offsets and boundaries across slices from one summary row per slice."""
    summaries = numbered_loads.groupBy(*_QUOTE_KEY, "slice").agg(
        expr("count(*) AS n_loads"),
        expr("count_if(is_start) AS n_inner_starts"),
        expr("min(struct(position, loaded_at, rate)) AS first_load"),
        expr(
            "min(struct(position, loaded_at, rate)) FILTER (WHERE is_start) AS inner_start"
        ),
        expr("max_by(rate, position) AS last_rate"),
    )
    preceding_window = f"({_PARTITION_BY_QUOTE} ORDER BY slice {FRAME_TO_PREVIOUS_ROW})"
    following_window = (
        f"({_PARTITION_BY_QUOTE} ORDER BY slice DESC {FRAME_TO_PREVIOUS_ROW})"
    )
    is_same_rate = f"first_load.rate <=> lag(last_rate) OVER ({_PARTITION_BY_QUOTE} ORDER BY slice)"
    with_offsets = summaries.selectExpr(
        "*",
        f"NOT ({is_same_rate}) AS opens_version",
        f"IF({is_same_rate}, inner_start, first_load) AS first_start",
        f"coalesce(sum(n_loads) OVER {preceding_window}, 0) AS loads_before",
        f"sum(n_loads) OVER ({_PARTITION_BY_QUOTE}) AS all_loads",
    )
    next_position = f"min(loads_before + first_start.position) OVER {following_window}"
    return with_offsets.selectExpr(
        *_QUOTE_KEY,
        "slice",
        "opens_version",
        f"coalesce(sum(n_inner_starts + int(opens_version)) OVER {preceding_window}, 0) AS versions_before",
        f"min(first_start.loaded_at) OVER {following_window} AS next_start",
        f"coalesce({next_position}, all_loads + 1) - loads_before AS next_position",
    )


def _select_version_columns(
    version_starts: DataFrame, version_no: str, valid_to: str, end_position: str
) -> DataFrame:
    """Project each version's first load to the output schema, using the given SQL expressions."""
    return version_starts.selectExpr(
        "currency_pair",
        "rate_date",
        f"CAST({version_no} AS INT) AS version_no",
        "rate",
        "source",
        "loaded_at AS valid_from",
        f"{valid_to} AS valid_to",
        f"{end_position} - position AS n_loads",
    )
