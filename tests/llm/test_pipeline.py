"""Per-stage and end-to-end tests for the corpus pipeline."""

import numpy as np
import pytest

import corpus_pipeline
from palitan.llm.secret_scan import MASK
from palitan.llm.tables import DOCUMENTS, LABELS
from palitan.runtime import checkpoint_to_parquet
from tests.llm import naive
from tests.llm.corpus import documents, junk, prose, add_conflicting_columns
from tests.support.compare import collect_sorted_tuples

# Fake credential, used only for testing.
TOKEN = "7c1e94b0d25f83a6e0b94d17c3f58a2e6b0d419f"


@pytest.fixture(autouse=True)
def forest_grown_once(monkeypatch, secret_model):
    monkeypatch.setattr(corpus_pipeline, "starter_model", lambda *_: secret_model)


def save_labels(spark, data_dir, quality_labels):
    rows = [(doc_id, quality, 0) for doc_id, quality in enumerate(quality_labels)]
    spark.createDataFrame(rows, LABELS.schema).write.parquet(LABELS.path(data_dir))


def test_each_stage_removes_only_expected_documents(spark, tmp_path):
    edge_cases = {
        100: None,
        101: "",
        102: "12 345 ?!",
        103: "Αυτό είναι ένα κείμενο σε άλλο αλφάβητο",
        104: junk(104),
        105: prose(0),
        106: f"{prose(1)} Lari.",
        107: f'{prose(107, 400)} token = "{TOKEN}"',
        108: prose(108, 30_000),
    }
    texts = (
        dict(enumerate([*map(prose, range(40)), *map(junk, range(40, 60))]))
        | edge_cases
    )
    doc_ids = [*texts, 2]
    docs_df = documents(
        spark,
        [texts[i] for i in doc_ids],
        doc_ids,
        [i < 60 and "south" or None for i in doc_ids],
    )
    save_labels(spark, str(tmp_path), [1] * 40 + [0] * 20)

    removed_ids = []
    for name, stage in corpus_pipeline.PIPELINE_STAGES:
        input_df = add_conflicting_columns(
            docs_df, "lang_score", "quality_score", "kept", "n_secrets", "ids"
        )
        result_df = checkpoint_to_parquet(stage(spark, input_df, str(tmp_path)))
        removed_ids.append(
            {
                i
                for (i,) in set(collect_sorted_tuples(docs_df, "doc_id"))
                - set(collect_sorted_tuples(result_df, "doc_id"))
            }
        )
        if name != "packing":
            assert result_df.dtypes == docs_df.dtypes
            docs_df = result_df
    assert removed_ids == [
        {100, 101, 102, 103},
        {*range(40, 60), 104},
        {105, 106},
        set(),
        set(),
    ]
    expected = [(i, texts[i].replace(TOKEN, MASK)) for i in (*range(40), 107, 108)]
    assert collect_sorted_tuples(docs_df, "doc_id", "text", "n_chars") == [
        (i, t, len(t)) for i, t in expected
    ]


def test_run_deduplicates_and_filters_by_quality(spark, corpus_dir, corpus, texts):
    packed_ids = {
        doc_id
        for (doc_id,) in collect_sorted_tuples(
            corpus_pipeline.run(spark, corpus_dir), "doc_id"
        )
    }
    groups = naive.find_near_duplicate_groups(texts, 5, 0.8)
    assert len({root for doc_id, _, root, _ in groups if doc_id in packed_ids}) == len(
        packed_ids
    )

    quality = dict(corpus.sql("SELECT doc_id, quality FROM labels").fetchall())
    canonical_ids = [doc_id for doc_id, *_, is_canonical in groups if is_canonical]
    good_retained, bad_retained = (
        [i in packed_ids for i in canonical_ids if quality.get(i) == label]
        for label in (1, 0)
    )
    assert np.mean(good_retained) >= 0.98 and np.mean(bad_retained) <= 0.05


@pytest.mark.parametrize(
    "texts", [[], [prose(1), prose(2), None]], ids=["empty", "unlabelled"]
)
def test_packs_all_prose_without_training_labels(spark, tmp_path, texts):
    doc_ids = [None, 1, 2][: len(texts)]
    documents(spark, texts, doc_ids).write.parquet(DOCUMENTS.path(str(tmp_path)))
    save_labels(spark, str(tmp_path), [])
    corpus_pipeline.main([str(tmp_path), str(tmp_path / "sequences")])
    packed_ids_df = spark.read.parquet(str(tmp_path / "sequences")).selectExpr(
        "explode(doc_ids)"
    )
    assert collect_sorted_tuples(packed_ids_df) == [(i,) for i in doc_ids[:2]]
