"""URL filtering with explicit rules, falling back to character language models if none matches.

Two Markov models are trained on the URLs that the rules allow and block. Training and scoring use
only built-in expressions, aggregations and joins to broadcast tables of bounded size.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    col,
    concat,
    count_if,
    explode,
    expr,
    lit,
    log,
    lower,
    md5,
    pmod,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    struct,
    substring,
    translate,
    unhex,
    when,
    xxhash64,
)

from palitan.llm.calibration import Sigmoid, fit_sigmoid
from palitan.llm.frames import temp_column_name, with_fields
from palitan.runtime import checkpoint_to_parquet

ALLOW, BLOCK = VERDICTS = ("allow", "block")

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
# Control characters mark the start and the end of a URL.
_START, _END = "\x02", "\x03"
_CALIBRATION_MODULUS = 4


@dataclass(frozen=True)
class Rule:
    """Assigns ``verdict`` to URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in VERDICTS:
            raise ValueError(f"a verdict is {ALLOW} or {BLOCK}, not {self.verdict}")


@dataclass(frozen=True)
class UrlModel:
    """The allow and block Markov models, stored as tables with one column per verdict.

    A character's probability is the discounted probability of its ``gram`` in ``grams``, plus its
    context's backoff weight in ``contexts`` times its probability at the next lower order.
    """

    order: int
    alphabet_size: int
    grams: DataFrame
    contexts: DataFrame
    sigmoid: Sigmoid = Sigmoid()


def classify_urls(
    pages: DataFrame, rules: Sequence[Rule], threshold: float = 0.5
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``block_score`` and a ``verdict`` for every ``url``.

    A URL that matches no rule is blocked if its score exceeds ``threshold``. A null URL is scored
    as an empty string. If no URL matches a rule, every score is 0.5. Identical URLs get identical
    verdicts. Existing columns with these five names are replaced; all others are preserved.
    """
    labelled = with_matching_rule(pages, rules)
    scored = with_block_score(labelled, fit_url_model(labelled))
    prediction = when(col("block_score") > threshold, BLOCK).otherwise(ALLOW)
    return scored.withColumn("verdict", coalesce("verdict", prediction))


def with_matching_rule(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add the ``host`` and ``path`` of ``url``, and the longest matching ``rule`` and its verdict.

    Host and path are empty for a null URL or one without ``://``; ``rule`` and ``verdict`` are null
    if no rule matches. Ties are broken by preferring the longer host, then the blocking rule.
    """
    host, path = (
        regexp_extract(_url_or_empty(), _HOST_AND_PATH, group) for group in (1, 2)
    )
    host = translate(host, string.ascii_uppercase, string.ascii_lowercase)
    parsed = pages.withColumns({"host": host, "path": path})

    best_match = lit(None).cast("struct<rule: string, verdict: string>")
    for rule in sorted(
        rules, key=lambda r: (len(r.host + r.path), len(r.host), r.verdict)
    ):
        host_matches = concat(lit("."), "host").endswith(f".{rule.host}")
        rule_struct = struct(
            lit(rule.host + rule.path).alias("rule"), lit(rule.verdict).alias("verdict")
        )
        best_match = when(
            host_matches & col("path").startswith(rule.path), rule_struct
        ).otherwise(best_match)
    return with_fields(parsed, best_match, ["rule", "verdict"])


def fit_url_model(
    examples: DataFrame, order: int = 6, max_grams: int = 200_000
) -> UrlModel:
    """Fit a model on all distinct pairs of ``url`` and non-null ``verdict``.

    Three quarters are used for training, with Witten-Bell smoothing, and the rest for calibration.
    N-grams with a count below 2 or a relative frequency below ``1 / max_grams`` are pruned, which
    bounds the model size and lets the context length adapt to the available data.
    """
    labelled = examples.filter(col("verdict").isin(*VERDICTS))
    labelled = checkpoint_to_parquet(
        labelled.select(_normalized_url().alias("address"), "verdict").distinct()
    )
    is_held_out = pmod(xxhash64("address"), lit(_CALIBRATION_MODULUS)) == 0
    model = _fit_markov_models(labelled.filter(~is_held_out), order, max_grams)
    held_out = labelled.filter(is_held_out).select(
        "address", md5("address").alias("key"), (col("verdict") == BLOCK).alias("label")
    )
    return replace(
        model, sigmoid=fit_sigmoid(_compute_margins(held_out, model, "key", "label"))
    )


def with_block_score(pages: DataFrame, model: UrlModel) -> DataFrame:
    """Add ``block_score``, the calibrated probability that the full ``url`` should be blocked."""
    key_col = temp_column_name()
    margin_col = temp_column_name()
    urls = pages.select(_normalized_url().alias("address")).distinct()
    margins = _compute_margins(
        urls.withColumn(key_col, unhex(md5("address"))), model, key_col
    )
    # Spark can split a skewed join on a hot URL only if the other side is a plain table scan.
    scores = checkpoint_to_parquet(margins.toDF(key_col, margin_col))
    joined = pages.join(scores, unhex(md5(_normalized_url())) == col(key_col))
    return joined.withColumn("block_score", model.sigmoid(col(margin_col))).drop(
        key_col, margin_col
    )


def _url_or_empty() -> Column:
    return coalesce("url", lit(""))


def _normalized_url() -> Column:
    """Lowercase the URL and strip its scheme to produce the model input."""
    return regexp_replace(lower(_url_or_empty()), "^[a-z][a-z0-9+.-]*://", "")


def _explode_char_ngrams(order: int) -> Column:
    """Explode ``address`` into the n-grams ending at each character and at the end marker."""
    padded = concat(lit(_START * (order - 1)), "address", lit(_END))
    return explode(regexp_extract_all(padded, lit(f"(?s)(?=(.{{{order}}}))"))).alias(
        "window"
    )


def _fit_markov_models(labelled: DataFrame, order: int, max_grams: int) -> UrlModel:
    suffixes = array(
        *(substring("window", -size, size) for size in range(1, order + 1))
    )
    counts = checkpoint_to_parquet(
        labelled.select("verdict", _explode_char_ngrams(order))
        .groupBy("window")
        .agg(
            *(
                count_if(col("verdict") == verdict).alias(verdict)
                for verdict in VERDICTS
            )
        )
        .withColumn("gram", explode(suffixes))
        .groupBy("gram")
        .agg(*(F.sum(verdict).alias(verdict) for verdict in VERDICTS))
        .withColumn("context", expr("left(gram, length(gram) - 1)"))
    )
    gram_count = col(ALLOW) + col(BLOCK)
    n_grams, n_characters = counts.agg(
        F.sum(gram_count), count_if(col("context") == "")
    ).first()

    # Witten-Bell: each context reserves one count per distinct character that follows it.
    totals = counts.groupBy("context").agg(
        *(
            expr(f"sum({verdict} + sign({verdict})) AS all_{verdict}")
            for verdict in VERDICTS
        )
    )
    gram_probs = checkpoint_to_parquet(
        counts.filter(gram_count >= max(2, (n_grams or 0) / max_grams))
        .join(totals, "context")
        .selectExpr(
            "gram", "context", *(f"{v} / greatest(all_{v}, 1) AS {v}" for v in VERDICTS)
        )
    )
    backoff_weights = gram_probs.groupBy("context").agg(
        *((1 - F.sum(v)).alias(v) for v in VERDICTS)
    )
    return UrlModel(
        order,
        n_characters + 1,
        gram_probs.drop("context"),
        checkpoint_to_parquet(backoff_weights),
    )


def _compute_margins(urls: DataFrame, model: UrlModel, *key_cols: str) -> DataFrame:
    """Compute ``margin`` per key: the mean per-character log-likelihood ratio of block to allow."""
    df = urls.select(*key_cols, _explode_char_ngrams(model.order))
    probs = dict.fromkeys(VERDICTS, lit(1 / model.alphabet_size))
    for size in range(1, model.order + 1):
        df = _look_up(df, model.grams, substring("window", -size, size), f"own{size}")
        df = _look_up(
            df, model.contexts, substring("window", -size, size - 1), f"rest{size}"
        )
        for verdict in VERDICTS:
            gram_prob = coalesce(f"own{size}_{verdict}", lit(0.0))
            backoff_weight = coalesce(f"rest{size}_{verdict}", lit(1.0))
            probs[verdict] = gram_prob + backoff_weight * probs[verdict]
    return df.groupBy(*key_cols).agg(
        avg(log(probs[BLOCK] / probs[ALLOW])).alias("margin")
    )


def _look_up(
    df: DataFrame, lookup_table: DataFrame, join_key: Column, prefix: str
) -> DataFrame:
    renamed = lookup_table.toDF(
        prefix, *(f"{prefix}_{verdict}" for verdict in VERDICTS)
    )
    return df.join(broadcast(renamed), join_key == col(prefix), "left")
