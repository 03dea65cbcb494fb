"""Test language model scoring: token counts, probability normalization and use of context."""

import math
import random

import numpy as np
import pytest

from palitan.llm import queries
from palitan.llm.lm_scoring import fit_corpus_model, score_texts
from palitan.llm.maxent import MaxEnt
from tests.llm import naive
from tests.llm.corpus import (
    LONG_TEXTS,
    EDGE_CASE_TEXTS,
    documents,
    prose,
    add_conflicting_columns,
)
from tests.support.compare import collect_sorted_tuples

SMALL_MAXENT = MaxEnt(width=8, hash_bits=12)
BASE_SCORE_COLUMNS = ("n_tokens", "n_known", "base_score")


def test_query_matches_reference_counts_and_beats_unigram_baseline_on_held_out_texts(
    spark, corpus_dir, texts
):
    training_texts = [
        text for doc_id, text in texts.items() if naive.fold(doc_id, 7) != 2
    ]
    n_training_tokens = sum(len(naive.words(text)) + 1 for text in training_texts)
    result_df = queries.text_probabilities(spark, corpus_dir)
    rows = collect_sorted_tuples(
        result_df, "doc_id", "held_out", "train_tokens", *BASE_SCORE_COLUMNS, "score"
    )
    assert [row[:3] for row in rows] == [
        (i, naive.fold(i, 7) == 2, n_training_tokens) for i in texts
    ]
    expected = list(naive.compute_unigram_scores(training_texts, texts.values()))
    np.testing.assert_allclose([row[3:6] for row in rows], expected, rtol=1e-11)
    assert (
        np.mean(
            [
                base_score < score < 0
                for _, held_out, *_, base_score, score in rows
                if held_out
            ]
        )
        > 0.95
    )


@pytest.mark.parametrize("gap", ["", "filler "], ids=["bigram", "skip"])
def test_model_learns_word_order(spark, gap):
    rng = random.Random(0)

    def make_text(shift):
        word_ids = rng.choices(range(10), k=50)
        return " ".join(f"a{n} {gap}b{(n + shift) % 10}" for n in word_ids)

    model = fit_corpus_model(
        documents(spark, [make_text(0) for _ in range(400)]), SMALL_MAXENT
    )
    scored_df = score_texts(documents(spark, [make_text(0), make_text(1)]), model)
    (_, base_score, seen_score), (_, _, unseen_score) = collect_sorted_tuples(
        scored_df, "doc_id", "base_score", "score"
    )
    assert seen_score > base_score + 25 and seen_score > unseen_score + 25


def test_edge_case_scores_match_for_joined_and_broadcast_counts(spark):
    training_texts = [
        *EDGE_CASE_TEXTS[::2],
        LONG_TEXTS[1],
        *map(prose, range(9)),
        prose(0),
    ]
    texts = [*EDGE_CASE_TEXTS, *LONG_TEXTS, prose(0), prose(20)]
    model = fit_corpus_model(
        add_conflicting_columns(documents(spark, training_texts), "word", "n"),
        SMALL_MAXENT,
    )
    assert (
        model.symbol_mass.sum()
        == model.n_tokens + model.n_types + SMALL_MAXENT.n_symbols // 4
    )

    ids = [None, *range(1, len(texts))]
    docs_df = add_conflicting_columns(
        documents(spark, texts * 2, ids * 2), "row", "score"
    )
    expected = np.repeat(
        list(naive.compute_unigram_scores(training_texts, texts)), 2, axis=0
    )
    results = [
        np.array(
            [
                row[1:]
                for row in collect_sorted_tuples(
                    scored_df, "doc_id", *BASE_SCORE_COLUMNS, "score"
                )
            ]
        )
        for scored_df in (
            score_texts(docs_df, model, n_common) for n_common in (0, 50, 10**6)
        )
    ]
    for actual in results:
        np.testing.assert_allclose(actual[:, :3], expected, rtol=1e-11)
        np.testing.assert_allclose(actual[:, 3], results[0][:, 3], rtol=1e-11)
        assert (actual[:, 3] < 0).all()


def test_empty_training_set_gives_uniform_distribution(spark):
    empty_df = documents(spark, [])
    model = fit_corpus_model(empty_df, SMALL_MAXENT)
    assert not collect_sorted_tuples(score_texts(empty_df, model))
    (row,) = collect_sorted_tuples(
        score_texts(documents(spark, ["a b"]), model), *BASE_SCORE_COLUMNS, "score"
    )
    assert row == (3, 0, 0, pytest.approx(-3 * math.log10(SMALL_MAXENT.n_symbols)))


def test_probabilities_sum_to_one_and_context_does_not_leak_across_texts():
    symbols = np.random.default_rng(0).integers(8, size=5_000) ** 2
    weights = SMALL_MAXENT.initial_weights(
        np.bincount(symbols, minlength=SMALL_MAXENT.n_symbols) + 1
    )
    SMALL_MAXENT.train(
        weights, np.zeros(len(weights), np.int64), symbols, np.array([0, len(symbols)])
    )

    texts = np.array(
        [[4, 9, last_symbol] for last_symbol in range(SMALL_MAXENT.n_symbols)]
    )
    log_probs = SMALL_MAXENT.log_probs(
        weights, texts.ravel(), np.arange(0, texts.size + 1, 3)
    ).reshape(-1, 3)
    assert np.exp(log_probs[:, 2]).sum() == pytest.approx(1, rel=1e-5)
    np.testing.assert_allclose(
        log_probs[:, :2], log_probs[[0] * len(log_probs), :2], rtol=1e-5
    )
