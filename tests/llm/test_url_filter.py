"""Tests for URL rules and the fallback character n-gram models. All URLs are synthetic."""

import re

import pytest

from palitan.llm import queries
from palitan.llm.settings import URL_RULES
from palitan.llm.url_filter import (
    Rule,
    fit_url_model,
    classify_urls,
    with_matching_rule,
)
from tests.llm.corpus import (
    prose,
    are_conflicting_columns_unchanged,
    add_conflicting_columns,
)
from tests.support.compare import collect_sorted_tuples

EDGE_CASE_URLS = [
    *(None, "", "example.org/en/", "://", "http://ORG", "http://org/", "http://xorg/"),
    *(
        "HTTP://WWW.Example.ORG/es/x",
        "http://example.org/ES/",
        "http://example.org/en/10?q=/es/",
    ),
    *(
        "http://example.org:80/es/",
        "http://É.com/de/#a?b",
        "http://a.com?x=/fr/",
        "x://a\n.org/\n",
    ),
    *("a://b://org/", "http://long.net/" + "é/" * 30_000),
]


def pages(spark, urls):
    return spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")


def apply_reference_url_rules(url):
    host, path = re.match("([^/?#]*)([^?#]*)", (url or "").partition("://")[2]).groups()
    host = host.encode().lower().decode()
    matching_rules = [
        (rule.host + rule.path, rule.verdict)
        for rule in URL_RULES
        if (host == rule.host or host.endswith(f".{rule.host}"))
        and path.startswith(rule.path)
    ]
    return (
        host,
        path,
        *max(matching_rules, key=lambda rule: len(rule[0]), default=(None, None)),
    )


def assert_url_verdicts(result_df, urls):
    rows = collect_sorted_tuples(
        result_df, "page_id", "host", "path", "rule", "verdict", "block_score"
    )
    for url, (_, *actual, score) in zip(urls, rows, strict=True):
        *expected_fields, verdict = apply_reference_url_rules(url)
        assert actual == [
            *expected_fields,
            verdict or ("block" if score > 0.5 else "allow"),
        ]


def test_query_matches_reference_rules(spark, corpus_dir, corpus):
    urls = [
        url
        for (url,) in corpus.sql("SELECT url FROM pages ORDER BY page_id").fetchall()
    ]
    assert_url_verdicts(queries.url_verdicts(spark, corpus_dir), urls)


def test_classifies_edge_case_and_duplicate_urls(spark):
    pages_df = add_conflicting_columns(
        pages(spark, EDGE_CASE_URLS * 2), "host", "verdict", "address", "margin"
    )
    classified_df = classify_urls(pages_df, URL_RULES)
    assert_url_verdicts(classified_df, EDGE_CASE_URLS * 2)
    assert are_conflicting_columns_unchanged(classified_df, "address", "margin")


def test_unmatched_urls_are_classified_by_ngram_model(spark):
    def make_url(n, domain):
        subdomain = prose(n, 1).strip(".")
        return (
            f"http://{subdomain}.{domain}/"
            + (f"win-cash-{n}", f"library/article/{n}")[n % 2]
        )

    matched_urls = [make_url(n, ("bad.test", "good.test")[n % 2]) for n in range(200)]
    unmatched_urls = [make_url(n, "other.test") for n in range(200, 240)]
    rules = [Rule("block", "bad.test"), Rule("allow", "good.test")]
    classified_df = classify_urls(
        pages(spark, matched_urls + unmatched_urls), rules
    ).filter("rule IS NULL")
    assert [
        v for _, v in collect_sorted_tuples(classified_df, "page_id", "verdict")
    ] == ["block", "allow"] * 20


def test_pruned_model_is_bounded_and_probabilities_sum_to_one(spark):
    examples_df = pages(spark, [prose(n, 3) for n in range(100)]).selectExpr(
        "url", "IF(page_id % 2 = 0, 'allow', 'block') AS verdict"
    )
    model = fit_url_model(examples_df, order=3, max_grams=300)
    ngram_probs, backoff_weights = (
        {key: weight for key, weight, _ in collect_sorted_tuples(df)}
        for df in (model.grams, model.contexts)
    )
    assert 20 < len(ngram_probs) <= 300

    def compute_probability(ngram):
        lower_order_prob = (
            compute_probability(ngram[1:])
            if len(ngram) > 1
            else 1 / model.alphabet_size
        )
        return (
            ngram_probs.get(ngram, 0)
            + backoff_weights.get(ngram[:-1], 1) * lower_order_prob
        )

    unigrams = [ngram for ngram in ngram_probs if len(ngram) == 1]
    for context in ("ci", "qu", "zz"):
        oov_mass = (model.alphabet_size - len(unigrams)) * compute_probability(
            f"{context}~"
        )
        assert sum(
            compute_probability(context + character) for character in unigrams
        ) + oov_mass == pytest.approx(1)


def test_rule_length_ties_prefer_longer_host_then_block(spark):
    rules = [
        Rule("block", "c", "/xy"),
        Rule("allow", "b.c", "/"),
        Rule("allow", "c", "/xy"),
    ]
    matched_df = with_matching_rule(pages(spark, ["x://b.c/xy", "x://c/xy"]), rules)
    assert collect_sorted_tuples(matched_df, "rule", "verdict") == [
        ("b.c/", "allow"),
        ("c/xy", "block"),
    ]


@pytest.mark.parametrize("urls", [[], ["http://a.net/", None]])
def test_allows_all_urls_without_training_examples(spark, urls):
    classified_df = classify_urls(pages(spark, urls), URL_RULES)
    assert collect_sorted_tuples(classified_df, "verdict", "block_score") == [
        ("allow", 0.5)
    ] * len(urls)
