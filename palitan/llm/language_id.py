"""Language identification using unigram models that marginalise over all segmentations of a text.

Each language has its own distribution over a fixed, shared vocabulary of subword pieces. Pieces
never cross word boundaries, so a text's likelihood is the product of its word likelihoods, and the
forward algorithm runs once per distinct word in a batch.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, when

from palitan.llm import batches
from palitan.llm.frames import sample_per_class, with_fields
from palitan.llm.segmentations import Lattice, PieceTrie
from palitan.runtime import cached

UNDETERMINED = "und"
MAX_LANGUAGES = 256

# Weight of the uniform distribution mixed into every model. Additive smoothing would instead give
# unseen pieces the highest probability in the language with the least training text.
_SMOOTHING_WEIGHT = 1e-3
_PARTS_PER_LATTICE = 16_384
# Longer words are scored in full, in chunks of this many bytes. Pieces cannot span chunks.
_PART_BYTES = 96
# Digits and punctuation carry no language signal, so non-letter ASCII bytes map to spaces.
_LETTER_BYTE_MAP = np.array(
    [byte if byte > 127 or chr(byte).isalpha() else 32 for byte in range(256)], np.uint8
)


@dataclass(frozen=True)
class LanguageModels:
    """Unigram models: ``log_probs`` has a row per language and a column per piece in ``trie``."""

    trie: PieceTrie
    languages: list[str]
    log_probs: np.ndarray


def read_pieces(model_file: str) -> PieceTrie:
    """Load a SentencePiece model's alphabetic pieces, lowercased, with a space as word prefix."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    pieces = (model.id_to_piece(i).replace("▁", " ").lower() for i in range(len(model)))
    return PieceTrie(
        piece.encode() for piece in pieces if piece.removeprefix(" ").isalpha()
    )


def fit_languages(
    docs: DataFrame, trie: PieceTrie, docs_per_language: int = 2000, passes: int = 3
) -> LanguageModels:
    """Fit piece probabilities from ``text`` and ``lang`` using expectation-maximisation (EM).

    Uses at most ``docs_per_language`` whole documents per language, sampled by a hash of
    ``doc_id`` and ``text``. Rows with a null ``lang`` or no words contribute nothing, and rows are
    not deduplicated. If no rows are usable, the result has no languages.
    """
    labelled = docs.select("doc_id", "lang", "text")
    key = ["doc_id", "text"]
    sample = sample_per_class(labelled, "lang", key, docs_per_language, MAX_LANGUAGES)
    n_cores = docs.sparkSession.sparkContext.defaultParallelism
    word_counts = (
        sample.mapInArrow(_count_words, "lang string, word string, n bigint")
        .groupBy("lang", "word")
        .agg(F.sum("n").alias("n"))
        .coalesce(n_cores)
    )
    with cached(word_counts):
        languages = sorted(
            row.lang for row in word_counts.select("lang").distinct().collect()
        )
        models = LanguageModels(
            trie, languages, _uniform_log_probs(trie, len(languages))
        )
        for _ in range(passes if languages else 0):
            models = _run_em_step(models, word_counts)
    return models


def with_language(docs: DataFrame, models: LanguageModels) -> DataFrame:
    """Add ``lang_pred``, the most likely language of the full ``text``, and its ``lang_score``.

    The score is the posterior probability over the trained languages plus a uniform background
    model, so text in an unknown script scores near 0. Ties go to the first language. The result is
    ``und`` with score 0 if the text is null or has no letters, or if ``models`` has no languages.
    Rows are scored independently. Existing columns are preserved unless they have either name.
    """

    @arrow_udf("lang_pred string, lang_score double")
    def identify_language(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (
            _predict_languages(chunk, models)
            for chunk in batches.iter_text_slices(texts)
        )

    scorable_text = when(has_letter("text"), col("text"))
    return with_fields(
        docs, identify_language(scorable_text), ["lang_pred", "lang_score"]
    )


def has_letter(text_col: str) -> Column:
    """Return whether the text contains a letter in any script."""
    return col(text_col).rlike(r"\p{L}")


def _uniform_log_probs(trie: PieceTrie, n_models: int) -> np.ndarray:
    return np.full((n_models, len(trie.pieces)), -np.log(len(trie.pieces)))


def _extract_alpha_words(texts: pa.Array) -> batches.Words:
    data, offsets = batches.byte_view(pc.utf8_lower(texts))
    return batches.split_words(
        batches.from_bytes(_LETTER_BYTE_MAP[data], offsets).view(pa.string())
    )


def _iter_lattices(
    words: pa.Array, trie: PieceTrie
) -> Iterator[tuple[Lattice, np.ndarray]]:
    """Yield bounded-size lattices covering ``words``, along with the word index of each entry."""
    data, offsets = batches.byte_view(pc.binary_replace_slice(words, 0, 0, " "))
    offsets, word_idx = batches.split_segments(offsets, _PART_BYTES)
    for start in range(0, len(word_idx), _PARTS_PER_LATTICE):
        end = start + _PARTS_PER_LATTICE
        yield Lattice(trie, data, offsets[start : end + 1]), word_idx[start:end]


def _split_by_language(
    rows: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, pa.RecordBatch]]:
    for batch in rows:
        for language in batch["lang"].unique():
            yield language.as_py(), batch.filter(pc.equal(batch["lang"], language))


def _count_words(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for language, batch in _split_by_language(rows):
        for words in map(
            _extract_alpha_words, batches.iter_text_slices([batch["text"]])
        ):
            labels = pa.repeat(language, len(words.distinct))
            counts = np.bincount(words.index)
            yield pa.record_batch({"lang": labels, "word": words.distinct, "n": counts})


def _run_em_step(models: LanguageModels, word_counts: DataFrame) -> LanguageModels:
    """Run one EM iteration: aggregate expected piece counts, then normalise and smooth them."""

    def compute_expected_counts(
        rows: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        piece_counts = np.zeros(models.log_probs.shape)
        for language, batch in _split_by_language(rows):
            lang_idx = models.languages.index(language)
            counts = batch["n"].to_numpy()
            for lattice, word_idx in _iter_lattices(batch["word"], models.trie):
                piece_counts[lang_idx] += lattice.expected_counts(
                    models.log_probs[lang_idx], counts[word_idx]
                )
        nonzero_idx = np.flatnonzero(piece_counts)
        yield pa.record_batch(
            {"cell": nonzero_idx, "uses": piece_counts.flat[nonzero_idx]}
        )

    partial_counts = word_counts.mapInArrow(
        compute_expected_counts, "cell bigint, uses double"
    )
    totals = partial_counts.groupBy("cell").agg(F.sum("uses").alias("uses")).toArrow()
    counts = np.zeros(models.log_probs.shape)
    counts.flat[totals["cell"].to_numpy()] = totals["uses"].to_numpy()
    weighted_probs = (
        (1 - _SMOOTHING_WEIGHT) * counts / counts.sum(axis=1, keepdims=True)
    )
    return replace(
        models,
        log_probs=np.log(weighted_probs + _SMOOTHING_WEIGHT / len(models.trie.pieces)),
    )


def _predict_languages(texts: pa.Array, models: LanguageModels) -> pa.StructArray:
    labels = np.full(len(texts), UNDETERMINED, object)
    scores = np.zeros(len(texts))
    if models.languages:
        log_probs = np.vstack([models.log_probs, _uniform_log_probs(models.trie, 1)])
        log_liks = _log_likelihoods(texts, models.trie, log_probs)
        is_valid = texts.is_valid().to_numpy(zero_copy_only=False)
        labels[is_valid] = np.array(models.languages, object)[
            log_liks[:-1].argmax(axis=0)
        ][is_valid]
        scores[is_valid] = np.exp(
            log_liks[:-1].max(axis=0) - np.logaddexp.reduce(log_liks)
        )[is_valid]
    fields = [pa.array(labels, pa.string()), pa.array(scores)]
    return pa.StructArray.from_arrays(fields, ["lang_pred", "lang_score"])


def _log_likelihoods(
    texts: pa.Array, trie: PieceTrie, log_probs: np.ndarray
) -> np.ndarray:
    """Return log-likelihoods with shape ``(n_models, n_texts)``."""
    words = _extract_alpha_words(texts)
    word_log_liks = np.zeros((len(log_probs), len(words.distinct)))
    for lattice, word_idx in _iter_lattices(words.distinct, trie):
        for totals, model_log_probs in zip(word_log_liks, log_probs):
            np.add.at(totals, word_idx, lattice.log_likelihoods(model_log_probs))
    return np.array(
        [batches.segment_sums(row[words.index], words.offsets) for row in word_log_liks]
    )
