"""Builders for small test tables. Dates, timestamps and decimals may be passed as strings."""

import re
from collections.abc import Iterable, Sequence
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from palitan.sources.inputs import RATE_LOADS, InputTable

# The as-of date for the test tables.
REPORT_DATE = date(2025, 10, 15)

_COLUMN_PATTERN = re.compile(r"(\w+) (\w+)(?:\((\d+),(\d+)\))?")
_ARROW_TYPES = {
    "bigint": pa.int64(),
    "date": pa.date32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def parse_utc_timestamp(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def make_arrow_table(source: InputTable, rows: Iterable[Sequence]) -> pa.Table:
    fields = [
        pa.field(
            name,
            (
                pa.decimal128(int(precision), int(scale))
                if precision
                else _ARROW_TYPES[type_name]
            ),
        )
        for name, type_name, precision, scale in _COLUMN_PATTERN.findall(source.schema)
    ]
    typed_rows = [
        {f.name: _cast_value(v, f.type) for f, v in zip(fields, row, strict=True)}
        for row in rows
    ]
    return pa.Table.from_pylist(typed_rows, pa.schema(fields))


def make_dataframe(
    spark: SparkSession, source: InputTable, rows: Iterable[Sequence]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(source, rows))


def make_daily_loads(
    spark: SparkSession, start_date: date, **rates_by_code: Sequence
) -> DataFrame:
    """Build one rate load per currency per day from ``start_date``. A None rate leaves a gap."""
    rows = [
        (start_date + timedelta(days=offset), f"{code}/PHP", rate, "manual", None)
        for code, rates in rates_by_code.items()
        for offset, rate in enumerate(rates)
    ]
    return make_dataframe(spark, RATE_LOADS, rows)


def make_quote_page(label: object, rate: object) -> str:
    """Build an HTML table with a header and one data row."""
    return f"<table><tr><th>Rates</th></tr><tr><td>{label}</td><td>{rate}</td></tr></table>"


def _cast_value(value: object, data_type: pa.DataType) -> object:
    if value is None:
        return None
    if pa.types.is_decimal(data_type):
        return round(Decimal(str(value)), data_type.scale)
    if isinstance(value, str) and pa.types.is_date(data_type):
        return date.fromisoformat(value)
    if isinstance(value, str) and pa.types.is_timestamp(data_type):
        return parse_utc_timestamp(value)
    return value
