"""Check that the example in the subpackage's README runs against the current code."""

import re
from pathlib import Path

from palitan import llm
from tests.llm.corpus import documents, junk, prose
from tests.support.compare import collect_sorted_tuples


def test_readme_example_runs(spark, tmp_path):
    texts = [prose(1), f"Home | News | Sport\n{prose(1)}", junk(2)]
    documents(spark, texts).write.parquet(
        str(tmp_path / "corpus" / "documents.parquet")
    )
    readme = Path(llm.__file__).with_name("README.md").read_text()
    (example,) = re.findall(r"```python\n(.*?)```", readme, re.S)
    exec(example.replace("/data", str(tmp_path)), {})
    assert collect_sorted_tuples(
        spark.read.parquet(str(tmp_path / "sequences")), "doc_ids"
    ) == [([0],)]
