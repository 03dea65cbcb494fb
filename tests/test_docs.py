"""Tests that the documentation stays in sync with the code."""

import re
from pathlib import Path

from palitan import plans

ROOT = Path(__file__).resolve().parents[1]


def test_every_plan_is_listed_with_its_description():
    documented_plans = re.findall(
        r"^\| `(\w+)` \| (.*) \|$", (ROOT / "docs/plans.md").read_text(), re.M
    )
    assert dict(documented_plans) == {
        name: plan.__doc__ for name, plan in plans.discover_plans().items()
    }


def test_readme_example_runs(spark, awkward_dir, capsys):
    (example,) = re.findall(
        r"```python\n(.*?)```", (ROOT / "README.md").read_text(), re.S
    )
    exec(example.replace("/data/inputs", awkward_dir), {})
    assert "value_at_ytd_high" in capsys.readouterr().out
