"""Fault injection: simulate the warehouse state left by a killed application."""

from pathlib import Path

from palitan.sources.tables import Table
from palitan.sources.warehouse import Warehouse


def simulate_interrupted_commit(warehouse: Warehouse, table: Table) -> Path:
    """Move the table's partitions back to staging, as if a write was killed during its commit."""
    staging_dir = Path(warehouse.path(table), ".spark-staging-killed")
    staging_dir.mkdir()
    (staging_dir / "_SUCCESS").touch()
    for partition in list(staging_dir.parent.glob("part=*")):
        partition.rename(staging_dir / partition.name)
    return staging_dir
