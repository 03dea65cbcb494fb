"""Tests for the compression-based quality classifier and its calibration."""

import numpy as np
import pytest

from palitan.llm import queries
from palitan.llm.calibration import fit_sigmoid
from palitan.llm.quality_classifier import fit_quality, with_quality
from tests.llm import naive
from tests.llm.corpus import (
    LONG_TEXTS,
    EDGE_CASE_TEXTS,
    documents,
    junk,
    prose,
    are_conflicting_columns_unchanged,
    add_conflicting_columns,
)
from tests.support.compare import collect_sorted_tuples


def labels(spark, values):
    return spark.createDataFrame(list(enumerate(values)), "doc_id long, quality int")


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        *map(prose, range(60)),
        *map(junk, range(60, 90)),
        None,
        "",
        prose(0),
        prose(1),
    ]
    labels_df = labels(spark, [1] * 60 + [0] * 30 + [1, 0, None, 7])
    return fit_quality(
        add_conflicting_columns(documents(spark, texts), "label"),
        labels_df,
        docs_per_class=40,
    )


def test_held_out_labels_are_predicted_with_calibrated_scores(
    spark, corpus_dir, corpus
):
    true_labels = dict(corpus.sql("SELECT doc_id, quality FROM labels").fetchall())
    rows = collect_sorted_tuples(queries.quality_scores(spark, corpus_dir))
    for doc_id, held_out, score, predicted in rows:
        assert (held_out, predicted) == (naive.fold(doc_id, 4) == 2, score >= 0.7)
    held_out_rows = [
        (true_labels[i], score)
        for i, held_out, score, _ in rows
        if held_out and i in true_labels
    ]
    label, score = np.transpose(held_out_rows)
    assert np.mean(label == (score >= 0.7)) >= 0.95
    assert np.mean(score[label == 0] < 0.7) >= 0.8
    assert score.mean() == pytest.approx(label.mean(), abs=0.05)


def test_score_uses_full_text(spark, model):
    texts = [
        prose(100),
        prose(101, 30_000),
        junk(102),
        f"{prose(103, 2_000)} {junk(104, 30_000)}",
    ]
    scores = collect_sorted_tuples(
        with_quality(documents(spark, texts), model), "doc_id", "quality_score"
    )
    assert [round(score) for _, score in scores] == [1, 1, 0, 0]


def test_scores_edge_case_and_duplicate_rows(spark, model):
    texts = (EDGE_CASE_TEXTS + LONG_TEXTS) * 2
    docs_df = add_conflicting_columns(
        documents(spark, texts, [None] * len(texts)), "quality_score", "size"
    )
    scored_df = with_quality(docs_df, model)
    rows = collect_sorted_tuples(scored_df, "text", "quality_score")
    assert len(rows) == len(texts) and rows[::2] == rows[1::2]
    assert all(0 < score < 1 if text else score == 0 for text, score in rows)
    assert are_conflicting_columns_unchanged(scored_df, "size")


@pytest.mark.parametrize(("marks", "expected"), [([], 1 / 2), ([1], 2 / 3)])
def test_falls_back_to_smoothed_prior_with_too_few_examples(spark, marks, expected):
    docs_df = documents(spark, ["one", "two"][: len(marks)])
    model = fit_quality(docs_df, labels(spark, marks))
    assert not model.has_seen_both
    assert with_quality(docs_df, model).count() == len(marks)
    assert with_quality(documents(spark, ["x"]), model).first()[-1] == pytest.approx(
        expected
    )


def test_scores_reflect_class_prior_before_sampling(spark):
    docs_df = documents(spark, [prose(seed, 30) for seed in range(1_000)])
    arbitrary_labels_df = labels(
        spark, [int(doc_id % 10 > 0) for doc_id in range(1_000)]
    )
    scored_df = with_quality(
        docs_df, fit_quality(docs_df, arbitrary_labels_df, docs_per_class=100)
    )
    assert np.median(
        collect_sorted_tuples(scored_df, "quality_score")
    ) == pytest.approx(0.9, abs=0.04)


def test_fit_sigmoid_recovers_known_parameters(spark):
    margins_df = spark.range(50_000).selectExpr("randn(1) AS margin")
    sigmoid = fit_sigmoid(
        margins_df.selectExpr("*", "rand(2) < 1 / (1 + exp(1 - 3 * margin)) AS label")
    )
    assert (sigmoid.slope, sigmoid.intercept) == pytest.approx((3, -1), abs=0.1)
