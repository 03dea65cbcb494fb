"""Pipeline that turns a directory of raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output and the corpus directory. Every stage
except the last returns only the columns of the documents table. All stages accept an empty
DataFrame.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from palitan.llm import language_id, quality_classifier, settings
from palitan.llm.frames import ensure_parallelism
from palitan.llm.near_duplicates import drop_near_duplicates
from palitan.llm.packing import pack_documents, sequences
from palitan.llm.secret_scan import redact_secrets
from palitan.llm.settings import get_tokenizer_path, limit_arrow_batch_size
from palitan.llm.starter_findings import starter_model
from palitan.llm.tables import DOCUMENTS, LABELS
from palitan.runtime import checkpoint_to_parquet
from palitan.session import build_session

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that are not confidently identified as a language labeled in ``lang``.

    Texts that are null, empty or contain no letters are dropped. A null ``lang`` does not exclude
    a document. If ``lang`` is null in every row, all texts containing a letter are kept.
    """
    limit_arrow_batch_size(spark)
    pieces = language_id.read_pieces(get_tokenizer_path(settings.PIECE_TOKENIZER))
    models = language_id.fit_languages(docs, pieces)
    if not models.languages:
        return docs.filter(language_id.has_letter("text")).select(COLUMNS)
    scored = language_id.with_language(ensure_parallelism(docs, "doc_id"), models)
    return scored.filter(col("lang_score") >= settings.MIN_LANGUAGE_SCORE).select(
        COLUMNS
    )


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop empty and low-quality documents, using a classifier trained on the corpus labels.

    If the labels lack either positive or negative examples, only null and empty texts are dropped.
    """
    limit_arrow_batch_size(spark)
    model = quality_classifier.fit_quality(docs, LABELS.read(spark, sf_dir))
    if not model.has_seen_both:
        return docs.filter("text != ''").select(COLUMNS)
    scored = quality_classifier.with_quality(docs, model)
    return scored.filter(col("quality_score") >= settings.MIN_QUALITY_SCORE).select(
        COLUMNS
    )


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates (80% five-word shingle similarity), keeping each cluster's lowest ID.

    Identical rows are deduplicated. Documents with no words or no ID are not clustered.
    """
    limit_arrow_batch_size(spark)
    return drop_near_duplicates(docs.select(COLUMNS))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and recompute ``n_chars`` for the changed texts. No rows are dropped."""
    masked = redact_secrets(
        docs, starter_model(spark, get_tokenizer_path(settings.WORD_TOKENIZER))
    )
    n_chars = when(col("n_secrets") > 0, length("text")).otherwise(col("n_chars"))
    return masked.withColumn("n_chars", n_chars).select(COLUMNS)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack every row's token IDs into 4,096-token sequences. Null text yields only an EOS token."""
    limit_arrow_batch_size(spark)
    return pack_documents(
        docs, get_tokenizer_path(settings.WORD_TOKENIZER), settings.EOS_TOKEN_ID
    )


PIPELINE_STAGES = [
    ("language_id", keep_known_languages),
    ("quality_classifier", keep_good_quality),
    ("near_dedup", keep_one_copy),
    ("secret_scan", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus, checkpointing each result to the shared directory."""
    docs = DOCUMENTS.read(spark, sf_dir)
    for _, stage in PIPELINE_STAGES:
        docs = checkpoint_to_parquet(stage(spark, docs, sf_dir))
    return docs


def main(argv: list[str] | None = None) -> None:
    """Write the packed sequences of a corpus folder."""
    parser = ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "corpus_dir", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("out_dir", help="a new folder for the sequences")
    parser.add_argument(
        "--pad-id", type=int, default=0, help="the id that fills up a sequence"
    )
    args = parser.parse_args(argv)
    packed = run(build_session("corpus-pipeline"), args.corpus_dir)
    sequences(packed, args.pad_id).write.parquet(args.out_dir)


if __name__ == "__main__":
    main()
