"""Production settings for the predefined queries and the corpus pipeline."""

import os

from pyspark.sql import SparkSession

from palitan.llm.url_filter import ALLOW, BLOCK, Rule

BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"

EOS_TOKEN_ID = 2
MIN_LANGUAGE_SCORE = 0.5
MIN_QUALITY_SCORE = 0.7

URL_RULES = (
    Rule(ALLOW, "org", "/"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(BLOCK, "example.org", "/en/1"),
    Rule(ALLOW, "com", "/fr/"),
    Rule(BLOCK, "com", "/de/"),
)

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to 4 MB, unless the session already sets a limit.

    Several copies of each batch are held off-heap on the executor. Results are unaffected.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, "4m")


def get_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``.

    Tokenizer files are read on the driver, so executors do not need them.
    """
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)
