"""Test line and document filters, and check text counts against a reference implementation."""

import random

import numpy as np

from palitan.llm import queries
from palitan.llm.line_rules import with_cleaned_text, with_rule_verdict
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

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Synthetic web page lines mapped to the rule each one fails, or None if it passes.
EXPECTED_RULE_BY_LINE = {
    "Home | News | Sport | Contact us.": "navigation",
    "Start > Shop > Shoes": "navigation",
    "  Sign in »": "navigation",
    "This site uses COOKIES to work.": "boilerplate",
    "BUY!! NOW!! CHEAP!! TODAY.": "boilerplate",
    "Chapter three": "punctuation",
    "version 1.5 of the tool": "punctuation",
    'She said: "We are done."\r': None,
    "It rained. Call 555-0100": None,
    "これは文です。": None,
    " \t": None,
    f"{prose(1, 60)} The privacy policy was discussed.": None,
}


def test_query_matches_reference_counts_and_quality_labels(
    spark, corpus_dir, corpus, texts
):
    result_df = queries.rule_verdicts(spark, corpus_dir)
    rows = collect_sorted_tuples(
        result_df, "doc_id", *COUNT_COLUMNS, "base_failed", "kept"
    )
    assert [row[:6] for row in rows] == [
        (i, *naive.compute_text_counts(t)) for i, t in texts.items()
    ]
    for _, n_words, *_, n_repeat_words, base_failed, is_kept in rows:
        assert base_failed == (n_words < 20 or 100 * n_repeat_words > 30 * n_words)
        assert not (base_failed and is_kept)
    labels = dict(corpus.sql("SELECT doc_id, quality FROM labels").fetchall())
    label_matches = [
        row[-1] == labels[row[0]] for row in rows if row[0] in labels and not row[-2]
    ]
    assert np.mean(label_matches) >= 0.99


def test_removes_lines_by_expected_rule_and_preserves_order(spark):
    cleaned_df = with_cleaned_text(
        documents(spark, [*EXPECTED_RULE_BY_LINE, "\n".join(EXPECTED_RULE_BY_LINE)])
    )
    rules = ("navigation", "boilerplate", "punctuation")
    *single_line_rows, multiline_row = collect_sorted_tuples(
        cleaned_df, "doc_id", "clean_text", *(f"n_{rule}" for rule in rules)
    )
    for (_, _, *counts), failed_rule in zip(
        single_line_rows, EXPECTED_RULE_BY_LINE.values()
    ):
        assert counts == [failed_rule == rule for rule in rules]
    assert multiline_row[1] == "\n".join(
        line for line, failed_rule in EXPECTED_RULE_BY_LINE.items() if not failed_rule
    )


def test_rejects_documents_only_beyond_thresholds(spark):
    words = [f"w{n}." for n in range(85)]
    line = " ".join(words).rjust(600, "x")
    cases = {
        f"{line}\n{'y' * 400}": True,
        f"{line}\n{'y' * 401}": False,
        " ".join(words[:19]): False,
        " ".join(words[:20]): True,
        " ".join(words + words[:15]): True,
        " ".join(words[:84] + words[:16]): False,
        junk(1): False,
    }
    actual = collect_sorted_tuples(
        with_rule_verdict(documents(spark, list(cases))), "doc_id", "kept"
    )
    assert [is_kept for _, is_kept in actual] == list(cases.values())


def test_handles_edge_case_long_and_repetitive_texts(spark):
    rng = random.Random(0)
    fragments = ("a ", "a ", "a ", "A ", "b\n", "\n", "#<> ", "😀\t", " \r\n")
    texts = ["".join(rng.choices(fragments, k=rng.randrange(90))) for _ in range(300)]
    texts += EDGE_CASE_TEXTS * 2 + LONG_TEXTS
    docs_df = documents(spark, texts, [None] * len(texts))
    result_df = with_rule_verdict(
        add_conflicting_columns(docs_df, "kept", "n_words", "line", "x")
    )
    rows = collect_sorted_tuples(result_df, "text", "kept", *COUNT_COLUMNS)
    assert len(rows) == len(texts) and are_conflicting_columns_unchanged(
        result_df, "line", "x"
    )
    for text, is_kept, *counts in rows:
        assert tuple(counts) == naive.compute_text_counts(text)
        assert is_kept is False or counts[0] >= 20


def test_empty_input_returns_no_rows(spark):
    assert not collect_sorted_tuples(with_rule_verdict(documents(spark, [])))
