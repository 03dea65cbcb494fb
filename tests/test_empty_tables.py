"""Tests that every plan runs on empty input tables."""

import pyarrow.parquet as pq
import pytest

from palitan import plans
from tests.support.compare import INPUTS
from tests.support.rows import make_arrow_table

FIXED_ROW_COUNTS = {"warehouse_status": 3, "quality_report": 19}


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    input_dir = str(tmp_path_factory.mktemp("empty"))
    for table in INPUTS:
        pq.write_table(make_arrow_table(table, []), table.path(input_dir))
    return input_dir


@pytest.mark.parametrize("plan", plans.discover_plans().values())
def test_plan_on_empty_tables(result_of, empty_dir, plan):
    assert result_of(plan, empty_dir).num_rows == FIXED_ROW_COUNTS.get(plan.__name__, 0)
