"""Credential detection and redaction.

A high-recall regex extracts candidates, and a random forest trained on labelled findings removes
the false positives. Training and scanning use only built-in expressions and aggregations.
"""

import json
import zlib
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_join,
    ceil,
    coalesce,
    col,
    concat_ws,
    count,
    crc32,
    explode,
    floor,
    from_json,
    greatest,
    left,
    lit,
    log2,
    lower,
    posexplode,
    regexp_count,
    regexp_extract_all,
    right,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from palitan.llm.forest import RandomForest, fit_forest
from palitan.llm.frames import let, sample_per_class, with_fields
from palitan.runtime import checkpoint_to_parquet

MASK = "[SECRET]"
CONTEXT_CHARS = 48

# Publicly documented prefixes of vendor API keys.
KEY_PREFIXES = (
    "AIza",
    "AKIA",
    "ghp_",
    "glpat-",
    "hf_",
    "npm_",
    "sk-",
    "sk_live_",
    "xoxb-",
)

_PRIVATE_KEY = r"(?<=PRIVATE KEY-----\s)[A-Za-z0-9+/=\s]{40,}(?=\s-----END)"
_NON_WORD_LOOKAHEAD = r"(?=[\w+/.-]*?(?:\d|[a-z][A-Z]|[A-Z]{20}))"
_LONG_TOKEN = (
    rf"(?<![\w+/.-])(?=[\w+/.-]{{16}}){_NON_WORD_LOOKAHEAD}[\w+/.-]*[\w+/-]={{0,2}}"
)
_ASSIGNED_VALUE = r"""(?<=[=:] ?["']?)(?!//)[^\s"'`<>()\[\]{},;=@]{8,}+={0,2}"""
# The lookbehind quickly skips positions inside words, where no candidate can start.
CANDIDATE = rf"(?<!\w)(?:{_PRIVATE_KEY}|{_ASSIGNED_VALUE}|{_LONG_TOKEN})"

# Context keywords that indicate a credential or a benign machine-generated string.
_SECRET_KEYWORD = (
    r"(?:secret|token|passw(?:or)?d|pwd|passphrase|key|credentials?|auth|bearer)"
)
_BENIGN_KEYWORD = r"(?<![a-z])(?:commit|sha\d*|md5|hash|checksum|digest|etag|u?u?id|version|order|example)"
# Path patterns for sample code and for production configuration.
_SAMPLE_PATH = r"test|example|sample|fixture|mock|docs?/|readme|\.lock"
_SETTINGS_PATH = r"\.env|config|settings|secret|credential|deploy|\.pem"


@dataclass(frozen=True)
class SecretModel:
    """A random forest and the word dictionary used to compute its features."""

    forest: RandomForest
    dictionary: Sequence[str]

    def score(self, finding: Column, path: Column) -> Column:
        """Return the probability that a ``(before, value, after)`` struct is a credential."""
        return self.forest.probability(
            array(*_extract_features(finding, path, self.dictionary))
        )


def read_dictionary(tokenizer_path: str, n_words: int = 10_000) -> list[str]:
    """Read the most common whole words of 4+ letters from a BPE vocab with end-of-word markers."""
    with open(tokenizer_path, encoding="utf-8") as file:
        model = json.load(file)["model"]
    suffix = model["end_of_word_suffix"]
    tokens = sorted(model["vocab"], key=model["vocab"].get)
    words = (token.removesuffix(suffix) for token in tokens if token.endswith(suffix))
    return [
        word for word in words if len(word) > 3 and word.isascii() and word.isalpha()
    ][:n_words]


def fit_secret_model(
    findings: DataFrame, dictionary: Sequence[str], findings_per_class: int = 50_000
) -> SecretModel:
    """Train on labelled findings: ``path``, ``before``, ``value``, ``after`` and ``is_secret``.

    At most ``findings_per_class`` rows are sampled per class. Rows with a null label are ignored,
    and other nulls are treated as empty strings.
    """
    input_cols = ["path", "before", "value", "after"]
    filled = findings.select("is_secret", *input_cols).fillna("")
    sample = sample_per_class(filled, "is_secret", input_cols, findings_per_class, 2)
    features = _extract_features(struct(*input_cols), col("path"), dictionary)
    examples = sample.select(
        xxhash64(*input_cols).alias("key"),
        col("is_secret").alias("label"),
        array(*features).alias("features"),
    )
    # Checkpoint to keep the dictionary literal out of the query plan for each tree level.
    return SecretModel(
        fit_forest(checkpoint_to_parquet(examples), len(features)), dictionary
    )


def find_secrets(
    docs: DataFrame,
    model: SecretModel,
    path_col: str = "source",
    threshold: float = 0.5,
) -> DataFrame:
    """Return one row per candidate in the full ``text``, in a schema usable for training.

    Each row has ``doc_id``, the value and its context, the value's zero-based ``start`` and its
    ``length`` in characters, its ``score``, and ``is_secret`` (score above ``threshold``). Null and
    empty texts produce no rows, and nulls in ``path_col`` are treated as empty. Duplicate rows
    produce duplicate findings, a null ``doc_id`` is passed through, and extra columns are ignored.
    """
    candidates = docs.select(
        "doc_id",
        coalesce(path_col, lit("")).alias("path"),
        xxhash64("text").alias("text_hash"),
        posexplode(_extract_candidates(col("text"))).alias("place", "finding"),
    )
    # Collapse duplicates into counts first, so each window partition covers a single text.
    deduplicated = candidates.groupBy(*candidates.columns).agg(
        count("*").alias("n_copies")
    )
    text_window = Window.partitionBy("doc_id", "path", "text_hash").orderBy("place")
    length = F.length("finding.value")
    scored = deduplicated.select(
        "doc_id",
        (F.sum(col("finding.gap") + length).over(text_window) - length).alias("start"),
        length.cast("bigint").alias("length"),
        "path",
        "finding.before",
        "finding.value",
        "finding.after",
        model.score(col("finding"), col("path")).alias("score"),
        "n_copies",
    )
    exploded = scored.withColumn("n_copies", explode(sequence(lit(1), "n_copies")))
    return exploded.drop("n_copies").withColumn("is_secret", col("score") > threshold)


def redact_secrets(
    docs: DataFrame,
    model: SecretModel,
    path_col: str = "source",
    threshold: float = 0.5,
) -> DataFrame:
    """Replace each secret in ``text`` with ``MASK`` and add ``n_secrets``, without a shuffle.

    All other characters are unchanged, and a null text stays null with zero secrets. Rows are
    processed independently. An existing ``n_secrets`` column is replaced; all others are preserved.
    """
    text = col("text")
    path = coalesce(path_col, lit(""))

    def classify(finding: Column) -> Column:
        is_secret = model.score(finding, path) > threshold
        return struct(finding.value.alias("value"), is_secret.alias("is_secret"))

    def redact(findings: Column) -> Column:
        masked = transform(
            findings, lambda f: when(f.is_secret, MASK).otherwise(f.value)
        )
        parts = zip_with(
            split(text, CANDIDATE), masked, lambda a, b: concat_ws("", a, b)
        )
        n_secrets = size(F.filter(findings, lambda finding: finding.is_secret))
        redacted_text = when(n_secrets > 0, array_join(parts, "")).otherwise(text)
        return struct(redacted_text.alias("text"), n_secrets.alias("n_secrets"))

    result = let(transform(_extract_candidates(text), classify), redact)
    return with_fields(docs, result, ["text", "n_secrets"])


def _extract_candidates(text: Column) -> Column:
    """Extract each ``value`` with its ``before``/``after`` context and preceding ``gap`` length."""

    def build_candidates(values: Column, gaps: Column) -> Column:
        return transform(
            values,
            lambda value, i: struct(
                right(gaps[i], lit(CONTEXT_CHARS)).alias("before"),
                value.alias("value"),
                left(gaps[i + 1], lit(CONTEXT_CHARS)).alias("after"),
                F.length(gaps[i]).alias("gap"),
            ),
        )

    def with_context(values: Column) -> Column:
        gaps_expr = when(size(values) > 0, split(text, CANDIDATE))
        return let(gaps_expr, lambda gaps: build_candidates(values, gaps))

    return let(
        regexp_extract_all(coalesce(text, lit("")), lit(CANDIDATE), 0), with_context
    )


def _extract_features(
    finding: Column, path: Column, dictionary: Sequence[str]
) -> list[Column]:
    """Build small integer features, binning fractions of the value's length in steps of 1/20."""
    value = finding.value
    before = lower(finding.before)
    after = lower(finding.after)
    length = greatest(F.length(value), lit(1))

    def transition_rate(pattern: str) -> Column:
        return ceil(20 * regexp_count(value, lit(pattern)).cast("bigint") / length)

    features = [
        floor(4 * log2(length)),
        transition_rate(r"[A-Za-z](?=\d)|\d(?=[A-Za-z])"),
        transition_rate(r"[a-z](?=[A-Z])"),
        transition_rate(r"\d(?=\d)"),
        transition_rate(r"[A-Za-z0-9](?=[-_./:])"),
        transition_rate(r"(.)(?=\1)"),
        value.rlike(f"^(?:{'|'.join(KEY_PREFIXES)})"),
        floor(20 * _count_dictionary_chars(value, dictionary) / length),
        lower(path).rlike(_SAMPLE_PATH),
        lower(path).rlike(_SETTINGS_PATH),
        before.rlike(rf"{_SECRET_KEYWORD}(?: is)?\W*$")
        | before.endswith(":") & after.startswith("@"),
        before.rlike(rf"{_BENIGN_KEYWORD}\W*$"),
        before.rlike(r"""[=:] ?["']?$"""),
        after.rlike(rf"^\W*{_BENIGN_KEYWORD}\b"),
    ]
    return [feature.cast("int") for feature in features]


def _count_dictionary_chars(value: Column, dictionary: Sequence[str]) -> Column:
    """Count the characters that belong to dictionary words, using a literal hash table."""
    buckets = [[] for _ in range(len(dictionary) // 8 + 1)]
    for word in dictionary:
        buckets[zlib.crc32(word.encode()) % len(buckets)].append(word)
    hash_table = from_json(lit(json.dumps(buckets)), "array<array<string>>")

    def add_match_length(acc: Column, token: Column) -> Column:
        bucket = hash_table[(crc32(lower(token)) % len(buckets)).cast("int")]
        return acc + when(
            array_contains(bucket, lower(token)), F.length(token)
        ).otherwise(0)

    tokens = regexp_extract_all(value, lit("[A-Z]?[a-z]+|[A-Z]+(?![a-z])"), 0)
    return aggregate(tokens, lit(0).cast("bigint"), add_match_length)
