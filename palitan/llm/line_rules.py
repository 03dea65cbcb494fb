"""Line-level cleaning: remove non-prose lines, then flag documents by how much text was removed.

All logic uses built-in row-level expressions, so it needs no shuffle or Python worker.
Words are delimited by ASCII whitespace.
"""

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat_ws,
    get,
    greatest,
    least,
    length,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    right,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from palitan.llm.frames import let, with_fields

# Lowercase phrases found in consent banners, footers and other page boilerplate.
BOILERPLATE_PHRASES = (
    "accept cookies",
    "all rights reserved",
    "click here",
    "cookie policy",
    "enable javascript",
    "follow us on",
    "lorem ipsum",
    "privacy policy",
    "share this",
    "skip to content",
    "subscribe to our",
    "terms of service",
    "terms of use",
    "use cookies",
    "uses cookies",
)

_SYMBOL = "[#*$%&|<>]"
# Latin, Arabic and Devanagari sentence terminators must be followed by whitespace or the end of
# the line; Chinese and Japanese terminators need not be.
_SENTENCE_END = r"[.!?…؟।][\p{Pe}\p{Pf}\p{Pi}\"']*+(?!\S)|[。！？]"
_MENU_SEPARATOR = r"\s[|>·»›•](?!\S)"
_MENU_LABEL = r"(?i)^\W*+(home|menu|log ?in|sign (in|up)|next|previous|read more|back to top)\W*+$"
_DECORATIVE_PUNCTUATION = r"[#*$%&~=_]{3,}+|[!?]{2,}+"


@dataclass(frozen=True)
class LineRules:
    """Thresholds for line-level and document-level filtering.

    A line fails ``navigation`` if it is a menu label, or has two or more separators and at least
    one per ``words_per_mark`` words. It fails ``boilerplate`` if decorative punctuation such as
    ``***`` or ``!!`` meets the same thresholds, or if it contains one of the ``phrases`` and is no
    longer than ``notice_chars``. It fails ``punctuation`` if its last ``loose_chars`` characters
    contain no sentence terminator.
    """

    words_per_mark: int = 4
    phrases: tuple[str, ...] = BOILERPLATE_PHRASES
    notice_chars: int = 300
    loose_chars: int = 400
    max_lost_share: float = 0.4
    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30


def with_cleaned_text(docs: DataFrame, rules: LineRules = LineRules()) -> DataFrame:
    """Add ``clean_text`` (``text`` with failing lines removed) and removal statistics.

    ``n_navigation``, ``n_boilerplate`` and ``n_punctuation`` count lines by the first rule they
    fail. ``lost_share`` is the fraction of characters removed, excluding newlines. Blank lines are
    kept, and null text is treated as empty, with nothing removed. Existing columns are preserved
    unless they share a name with an output column.
    """
    reasons = ("navigation", "boilerplate", "punctuation")

    def classify_line(line: Column) -> Column:
        return struct(
            line.alias("line"), _first_failed_rule(line, rules).alias("failed")
        )

    def build_result(lines: Column) -> Column:
        def count_failures(reason: str) -> Column:
            return size(F.filter(lines, lambda x: x.failed == reason)).alias(
                f"n_{reason}"
            )

        def count_chars(entries: Column) -> Column:
            return aggregate(entries, lit(0), lambda acc, x: acc + length(x.line))

        passed = F.filter(lines, lambda x: x.failed.isNull())
        failed = F.filter(lines, lambda x: x.failed.isNotNull())
        return struct(
            array_join(passed.line, "\n").alias("clean_text"),
            (count_chars(failed) / greatest(count_chars(lines), lit(1))).alias(
                "lost_share"
            ),
            *map(count_failures, reasons),
        )

    cleaned = let(transform(split(_text_or_empty(), "\n"), classify_line), build_result)
    return with_fields(
        docs, cleaned, ["clean_text", "lost_share", *(f"n_{r}" for r in reasons)]
    )


def with_text_counts(docs: DataFrame, repeat_window: int = 8) -> DataFrame:
    """Add five counts computed over the full ``text``, all 0 if it is null or empty.

    The counts are ``n_words``, ``word_chars`` (code points in words), ``n_symbols`` (any of
    ``#*$%&|<>``), ``n_dup_lines`` (non-blank lines that duplicate an earlier line) and
    ``n_repeat_words`` (words covered by any repeated n-gram of ``repeat_window`` words).
    Existing columns are preserved unless they share a name with an output column.
    """
    lines = F.filter(split(_text_or_empty(), "\n"), lambda line: line.rlike(r"\S"))
    metrics = {
        "n_words": size,
        "word_chars": lambda words: length(concat_ws("", words)),
        "n_symbols": lambda _: length(_text_or_empty())
        - length(regexp_replace(_text_or_empty(), _SYMBOL, "")),
        "n_dup_lines": lambda _: let(lines, _count_duplicates),
        "n_repeat_words": lambda words: _count_repeated_words(words, repeat_window),
    }
    counts = let(
        regexp_extract_all(_text_or_empty(), lit(r"\S+"), 0),
        lambda words: struct(
            *(fn(words).cast("bigint").alias(name) for name, fn in metrics.items())
        ),
    )
    return with_fields(docs, counts, list(metrics))


def with_rule_verdict(docs: DataFrame, rules: LineRules = LineRules()) -> DataFrame:
    """Add the cleaned text, the text counts and the document filter flags.

    ``base_failed`` is true if the original text has too few words or too many repeated words, so
    null and empty texts fail. ``kept`` is false if ``base_failed`` is true or more than
    ``max_lost_share`` of the text was removed. Values exactly at a threshold pass. Rows are
    evaluated independently. Existing columns are preserved unless they share a name with an output
    column.
    """
    metrics_df = with_text_counts(with_cleaned_text(docs, rules), rules.repeat_window)
    n_words = col("n_words")
    is_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
    base_failed = (n_words < rules.min_words) | is_repetitive
    passes_filters = ~base_failed & (col("lost_share") <= rules.max_lost_share)
    return metrics_df.withColumns({"base_failed": base_failed, "kept": passes_filters})


def _text_or_empty() -> Column:
    return coalesce("text", lit(""))


def _first_failed_rule(line: Column, rules: LineRules) -> Column:
    """Return the name of the first rule the line fails, or null if it passes."""

    def has_high_density(pattern: str) -> Column:
        n_words = regexp_count(line, lit(r"\S+"))
        n_matches = regexp_count(line, lit(pattern))
        return let(
            n_matches, lambda n: (n >= 2) & (n * rules.words_per_mark >= n_words)
        )

    def has_phrase(lowercased: Column) -> Column:
        return reduce(or_, map(lowercased.contains, rules.phrases), lit(False))

    is_notice = (length(line) <= rules.notice_chars) & let(lower(line), has_phrase)
    return (
        when(~line.rlike(r"\S"), None)
        .when(line.rlike(_MENU_LABEL) | has_high_density(_MENU_SEPARATOR), "navigation")
        .when(is_notice | has_high_density(_DECORATIVE_PUNCTUATION), "boilerplate")
        .when(~right(line, lit(rules.loose_chars)).rlike(_SENTENCE_END), "punctuation")
    )


def _count_duplicates(values: Column) -> Column:
    return size(values) - size(array_distinct(values))


def _count_repeated_words(words: Column, ngram_size: int) -> Column:
    """Count the words covered by repeated n-grams.

    N-grams are compared by 64-bit hash and are sorted only if the text contains a duplicate.
    """
    starts = sequence(lit(1), size(words) - ngram_size + 1)
    hashes = transform(
        starts, lambda start: xxhash64(F.slice(words, start, ngram_size))
    )

    def count_from_hashes(ngram_hashes: Column) -> Column:
        indexed = transform(
            ngram_hashes, lambda h, i: struct(h.alias("hash"), i.alias("start"))
        )
        repeat_starts = let(sort_array(indexed), _find_repeat_starts)
        return when(
            _count_duplicates(ngram_hashes) > 0,
            _count_covered_words(repeat_starts, ngram_size),
        ).otherwise(0)

    return when(size(words) > ngram_size, let(hashes, count_from_hashes)).otherwise(0)


def _find_repeat_starts(by_hash: Column) -> Column:
    def has_duplicate(ngram: Column, i: Column) -> Column:
        return ngram.hash.isin(get(by_hash, i - 1).hash, get(by_hash, i + 1).hash)

    return sort_array(F.filter(by_hash, has_duplicate).start)


def _count_covered_words(starts: Column, ngram_size: int) -> Column:
    """Count the words in the union of the n-grams at the sorted ``starts`` positions.

    Each n-gram contributes its distance from the previous start, capped at ``ngram_size``.
    """

    def compute_increments(positions: Column) -> Column:
        return transform(
            positions, lambda s, i: least(s - get(positions, i - 1), lit(ngram_size))
        )

    return aggregate(let(starts, compute_increments), lit(0), lambda acc, x: acc + x)
