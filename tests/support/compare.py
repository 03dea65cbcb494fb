"""Helpers for comparing results regardless of row order."""

from collections.abc import Iterable, Sequence

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from palitan.sources import inputs

INPUTS = [
    value for value in vars(inputs).values() if isinstance(value, inputs.InputTable)
]

# A difference of two large doubles is only as precise as its operands, so scale its relative
# tolerance by the source column.
TOLERANCE_REFERENCE_COLUMNS = {"forecast_margin": "forecast_value"}


class DuckDbRunner:
    """Runs DuckDB SQL on a directory of input tables, with optional in-memory overrides."""

    def __init__(self, data_dir: str, **overrides: pa.Table) -> None:
        self._connection = duckdb.connect()
        self._connection.execute("SET TimeZone = 'UTC'")
        for table in INPUTS:
            if table.name in overrides:
                self._connection.register(table.name, overrides[table.name])
            else:
                path = table.path(data_dir)
                self._connection.execute(f"CREATE VIEW {table.name} AS FROM '{path}'")

    def table(self, query: str) -> pa.Table:
        return self._connection.sql(query).to_arrow_table()

    def dicts(self, query: str) -> list[dict]:
        return self.table(query).to_pylist()

    def by_pair(self, query: str, *columns: str) -> dict[str, tuple[list, ...]]:
        """Group by currency pair and collect each column's values into a list ordered by date."""
        agg_exprs = ", ".join(
            f"list({c} ORDER BY rate_date) AS c{i}" for i, c in enumerate(columns)
        )
        rows = self.dicts(
            f"SELECT currency_pair, {agg_exprs} FROM ({query}) GROUP BY currency_pair"
        )
        return {row.pop("currency_pair"): tuple(row.values()) for row in rows}


def dicts(df: DataFrame) -> list[dict]:
    """Collect a DataFrame's rows as dicts, with timestamps in UTC."""
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, nulls first."""
    selected_df = df.select(*columns) if columns else df
    rows = (tuple(row.values()) for row in dicts(selected_df))
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def assert_same_rows(
    result: DataFrame | pa.Table,
    expected: pa.Table | Iterable[Sequence],
    atol: float = 1e-12,
) -> None:
    """Assert that the rows match in any order, allowing rounding error only in double columns."""
    actual = result if isinstance(result, pa.Table) else result.toArrow()
    schema = pa.schema([field.with_nullable(True) for field in actual.schema])
    if isinstance(expected, pa.Table):
        assert _normalize_schema(actual.schema) == _normalize_schema(expected.schema)
    else:
        expected_rows = [dict(zip(schema.names, row, strict=True)) for row in expected]
        expected = pa.Table.from_pylist(expected_rows, schema)
    assert actual.num_rows == expected.num_rows

    sortable_fields = [field for field in schema if not pa.types.is_list(field.type)]
    sort_keys = [
        (f.name, "ascending")
        for f in sorted(sortable_fields, key=lambda f: f.type == pa.float64())
    ]
    actual, expected = (
        table.cast(schema).sort_by(sort_keys) for table in (actual, expected)
    )
    for field in schema:
        actual_col, expected_col = actual[field.name], expected[field.name]
        if field.type == pa.float64():
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"nulls differ in {field.name}"
            scale = expected[TOLERANCE_REFERENCE_COLUMNS.get(field.name, field.name)]
            actual_col, expected_col, scale = (
                c.fill_null(0).to_numpy() for c in (actual_col, expected_col, scale)
            )
            mismatches = np.flatnonzero(
                ~(np.abs(actual_col - expected_col) <= atol + 1e-9 * np.abs(scale))
            )
        else:
            is_equal = actual_col.equals(expected_col)
            mismatches = (
                []
                if is_equal
                else [
                    i
                    for i in range(len(actual_col))
                    if actual_col[i] != expected_col[i]
                ]
            )
        assert not len(mismatches), (
            f"{field.name} differs in {len(mismatches)} rows, first in"
            f" {actual.slice(mismatches[0], 1).to_pylist()} != {expected.slice(mismatches[0], 1).to_pylist()}"
        )


def _normalize_schema(schema: pa.Schema) -> list[tuple[str, str]]:
    return [
        (f.name, "timestamp" if pa.types.is_timestamp(f.type) else str(f.type))
        for f in schema
    ]
