"""Predefined queries and job runs over a directory of input tables.

Each function takes a SparkSession and the directory described in :mod:`palitan.sources.inputs`,
and returns a DataFrame. Plans that run a job use a temporary warehouse and never modify their
input. Where a plan takes ``as_of``, it defaults to today. Each ``*_sql`` module holds the DuckDB
reference queries used to test the corresponding plan module.
"""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

AREAS = (
    "documents",
    "loading",
    "marts",
    "reports",
    "alerts",
    "contracts",
    "audits",
    "markets",
    "modelling",
    "streams",
)


def discover_plans() -> dict[str, Callable[..., DataFrame]]:
    """Return all plans by name: the public functions defined in the ``AREAS`` modules."""
    modules = (importlib.import_module(f"{__name__}.{area}") for area in AREAS)
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }
