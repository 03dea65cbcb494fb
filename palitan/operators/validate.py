"""Validation and normalisation of incoming records."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, struct, when

from palitan.defaults import CPI_SOURCE, CROSS_PAGE_SOURCE
from palitan.functions.text import clean_code, is_pair

MAX_SOURCE_LENGTH = 50


class Rule(NamedTuple):
    """A column's cleaning expression and the predicate that ``clean.<column>`` must satisfy."""

    column: str
    cleaned: Column
    passes: Column


def check_rates(records: DataFrame) -> DataFrame:
    """Validate rate records. See :func:`check` for the output columns."""
    pair_rule = Rule(
        "currency_pair", clean_code("currency_pair"), is_pair("clean.currency_pair")
    )
    return check(
        records,
        [_required_rule("rate_date"), pair_rule, _positive_rule("rate", 12), _source()],
    )


def check_cross_rates(records: DataFrame) -> DataFrame:
    """Validate cross-rate records. See :func:`check` for the output columns."""
    has_three_characters = expr("length(clean.base_currency) = 3")
    currency_rule = Rule(
        "base_currency", clean_code("base_currency"), has_three_characters
    )
    rules = [
        _required_rule("rate_date"),
        currency_rule,
        _positive_rule("php_rate", 12),
        _source(CROSS_PAGE_SOURCE),
    ]
    return check(records, rules)


def check_cpi(records: DataFrame) -> DataFrame:
    """Validate CPI records. See :func:`check` for the output columns."""
    inflation_rule = Rule(
        "inflation_pct",
        expr("try_cast(inflation_pct AS DECIMAL(8, 4))"),
        expr("inflation_pct IS NULL OR clean.inflation_pct IS NOT NULL"),
    )
    rules = [
        _required_rule("period_date"),
        _positive_rule("cpi_index", 10),
        inflation_rule,
        _source(CPI_SOURCE),
    ]
    return check(records, rules)


def check(records: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Deduplicate records and add a ``clean`` struct of cleaned values and a ``reject_reason``.

    The input columns are unchanged. ``reject_reason`` is the column name of the first failing rule,
    or null for a valid record.
    """
    clean_struct = struct(*(rule.cleaned.alias(rule.column) for rule in rules))
    failures = (when(rule.passes, None).otherwise(rule.column) for rule in rules)
    cleaned = records.distinct().withColumn("clean", clean_struct)
    return cleaned.withColumn("reject_reason", coalesce(*failures))


def accepted(validated: DataFrame) -> DataFrame:
    """Return the valid records with their cleaned values, using ``received_at`` as ``loaded_at``."""
    valid = validated.filter("reject_reason IS NULL")
    return valid.selectExpr("record_id", "clean.*", "received_at AS loaded_at")


def rejected(validated: DataFrame) -> DataFrame:
    """Return the invalid records with their original values and ``reject_reason``."""
    return validated.filter("reject_reason IS NOT NULL").drop("clean")


def get_validation_results(validated: DataFrame) -> DataFrame:
    """Return each record's validation status, with cleaned values if valid and nulls otherwise."""
    results = validated.selectExpr(
        "record_id",
        "reject_reason IS NULL AS is_valid",
        "reject_reason",
        "IF(reject_reason IS NULL, clean, NULL) AS clean",
    )
    return results.select("record_id", "is_valid", "reject_reason", "clean.*")


def _required_rule(column: str) -> Rule:
    return Rule(column, col(column), expr(f"clean.{column} IS NOT NULL"))


def _positive_rule(column: str, precision: int) -> Rule:
    """Build a rule that casts ``column`` to decimal and requires a positive value.

    The cast rounds the double's shortest decimal representation and returns null for NaN, infinity
    and overflow.
    """
    rounded = expr(f"try_cast({column} AS DECIMAL({precision}, 4))")
    return Rule(column, rounded, expr(f"clean.{column} > 0"))


def _source(default: str | None = None) -> Rule:
    has_valid_length = expr(f"length(clean.source) <= {MAX_SOURCE_LENGTH}")
    return Rule("source", coalesce("source", lit(default)), has_valid_length)
