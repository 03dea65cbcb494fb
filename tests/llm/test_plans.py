"""Tests for physical query plans and the helpers that bound per-task work."""

import re

import pyarrow as pa
import pytest

from palitan.llm import batches, frames
from palitan.llm.forest import RandomForest
from palitan.llm.line_rules import with_rule_verdict
from palitan.llm.secret_scan import SecretModel, redact_secrets
from palitan.llm.tables import DOCUMENTS
from tests.llm import naive
from tests.llm.corpus import EDGE_CASE_TEXTS
from tests.support.compare import collect_sorted_tuples


def test_rules_and_redaction_avoid_python_udfs_and_shuffles(spark, corpus_dir, capsys):
    model = SecretModel(RandomForest([[0]], [[0]], [[0.5, 0.5]]), ["word"])
    filtered_df = with_rule_verdict(DOCUMENTS.read(spark, corpus_dir)).where("kept")
    redact_secrets(filtered_df, model).explain()
    plan = capsys.readouterr().out
    assert not re.search("Python|Pandas|Arrow|Exchange", plan)
    assert plan.count("xxhash64(slice(") == 1


def test_slicing_preserves_all_texts_and_words(monkeypatch):
    monkeypatch.setattr(batches, "SLICE_BYTES", 20)
    slices = list(
        batches.iter_text_slices([pa.array(EDGE_CASE_TEXTS), pa.array([], pa.string())])
    )
    assert len(slices) > 3
    actual = [
        vocabulary.take(indices[start:end]).to_pylist()
        for vocabulary, indices, offsets in map(batches.split_words, slices)
        for start, end in zip(offsets, offsets[1:])
    ]
    assert actual == list(map(naive.words, EDGE_CASE_TEXTS))


def test_stratified_sample_caps_large_classes_and_preserves_small_classes(spark):
    df = spark.range(5_000).selectExpr(
        "id", "IF(id < 7, 'a', IF(id > 9, 'b', NULL)) AS c"
    )
    sample, repartitioned_sample = (
        collect_sorted_tuples(
            frames.sample_per_class(input_df, "c", ["id"], 100, 2), "c", "id"
        )
        for input_df in (df, df.repartition(3))
    )
    assert sample == repartitioned_sample and sample[:7] == [("a", n) for n in range(7)]
    assert 70 < len(sample[7:]) <= 100
    with pytest.raises(ValueError, match="more than 2"):
        frames.sample_per_class(df, "id", ["id"], 100, 2)


@pytest.mark.parametrize(
    ("limit", "join"), [(3, "BroadcastHashJoin"), (2, "SortMergeJoin")]
)
def test_ids_are_broadcast_only_within_limit(
    spark, settings, monkeypatch, capsys, limit, join
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(frames, "MAX_BROADCAST_IDS", limit)
    df = spark.range(5).selectExpr("-id AS value", "id")
    unmatched_df = frames.join_ids(df, spark.range(3), "left_anti")
    unmatched_df.explain()
    assert join in capsys.readouterr().out and collect_sorted_tuples(unmatched_df) == [
        (-4, 4),
        (-3, 3),
    ]
