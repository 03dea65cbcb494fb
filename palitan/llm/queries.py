"""Queries that run each operator on a full corpus table with its production settings.

Queries that train a model hold out a fixed fold of the documents for evaluation. Large outputs are
reduced to digests; call the operators directly to get the texts and token ids.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, lit, sha2

from palitan.llm import language_id, lm_scoring, quality_classifier, secret_scan
from palitan.llm.bpe import ByteBpe
from palitan.llm.frames import ensure_parallelism
from palitan.llm.line_rules import with_rule_verdict
from palitan.llm.minhash import MinHash
from palitan.llm.near_duplicates import near_duplicate_groups
from palitan.llm.neighbours import nearest_neighbours
from palitan.llm.packing import pack_documents
from palitan.llm.settings import (
    BYTE_TOKENIZER,
    EOS_TOKEN_ID,
    MIN_QUALITY_SCORE,
    PIECE_TOKENIZER,
    URL_RULES,
    WORD_TOKENIZER,
    get_tokenizer_path,
    limit_arrow_batch_size,
)
from palitan.llm.starter_findings import starter_model
from palitan.llm.tables import DOCUMENTS, EMBEDDINGS, LABELS, PAGES
from palitan.llm.url_filter import classify_urls


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on three quarters of the documents."""
    docs = _read_documents(spark, data_dir)
    pieces = language_id.read_pieces(get_tokenizer_path(PIECE_TOKENIZER))
    models = language_id.fit_languages(docs.filter(~_is_held_out(4)), pieces)
    return language_id.with_language(docs, models).select(
        "doc_id", _is_held_out(4), "lang_pred", col("lang_score").alias("score")
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at 0.85 Jaccard similarity over three-word shingles."""
    minhash = MinHash(shingle_words=3, threshold=0.85)
    return near_duplicate_groups(_read_documents(spark, data_dir), minhash)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is good, training on 75% of the labels."""
    docs = _read_documents(spark, data_dir)
    model = quality_classifier.fit_quality(
        docs, LABELS.read(spark, data_dir).filter(~_is_held_out(4))
    )
    score = col("quality_score")
    predicted = (score >= MIN_QUALITY_SCORE).cast("int")
    return quality_classifier.with_quality(docs, model).select(
        "doc_id", _is_held_out(4), score.alias("score"), predicted.alias("predicted")
    )


def token_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    tokenizer = ByteBpe(get_tokenizer_path(BYTE_TOKENIZER))
    return tokenizer.with_round_trip(_read_documents(spark, data_dir)).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(array_join(CAST(ids AS array<string>), ','), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked, using the model when no rule matches."""
    classified = classify_urls(PAGES.read(spark, data_dir), URL_RULES)
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "block_score"
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word, repetition and failed-line counts, and whether it is kept."""
    return with_rule_verdict(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "n_navigation",
        "n_boilerplate",
        "n_punctuation",
        "lost_share",
        sha2("clean_text", 256).alias("clean_sha256"),
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the span, digest and random forest prediction for each candidate credential."""
    model = starter_model(spark, get_tokenizer_path(WORD_TOKENIZER))
    return secret_scan.find_secrets(_read_documents(spark, data_dir), model).selectExpr(
        "doc_id",
        "start",
        "length",
        "sha2(value, 256) AS value_sha256",
        "score",
        "is_secret",
    )


def text_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log probability, training on six sevenths of the documents."""
    docs = _read_documents(spark, data_dir)
    model = lm_scoring.fit_corpus_model(docs.filter(~_is_held_out(7)))
    train_tokens = lit(model.n_tokens).cast("bigint").alias("train_tokens")
    return lm_scoring.score_texts(docs, model).select(
        "doc_id",
        _is_held_out(7),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "perplexity",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 4,096-token sequences and return the position of each chunk."""
    chunks = pack_documents(
        _read_documents(spark, data_dir),
        get_tokenizer_path(WORD_TOKENIZER),
        EOS_TOKEN_ID,
    )
    checksum = crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of each embedding whose id is divisible by 100."""
    # Use the file's own schema to preserve the stored precision of the vectors.
    vectors = spark.read.parquet(EMBEDDINGS.path(data_dir))
    neighbours = nearest_neighbours(vectors, vectors.filter("vec_id % 100 = 0"))
    return neighbours.withColumnRenamed("distance", "score")


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    limit_arrow_batch_size(spark)
    return ensure_parallelism(DOCUMENTS.read(spark, data_dir), "doc_id")


def _is_held_out(n_folds: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % n_folds == 2).alias("held_out")
