import os

import duckdb
import pytest

from palitan.llm import tables
from palitan.llm.settings import WORD_TOKENIZER, get_tokenizer_path
from palitan.llm.starter_findings import starter_model


@pytest.fixture(scope="session")
def corpus_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def corpus(corpus_dir):
    """Return a DuckDB connection with the corpus tables registered as views."""
    connection = duckdb.connect()
    for table in (tables.DOCUMENTS, tables.LABELS, tables.PAGES, tables.EMBEDDINGS):
        connection.execute(
            f"CREATE VIEW {table.name} AS FROM '{table.path(corpus_dir)}'"
        )
    return connection


@pytest.fixture(scope="session")
def texts(corpus):
    return dict(
        corpus.sql("SELECT doc_id, text FROM documents ORDER BY doc_id").fetchall()
    )


@pytest.fixture(scope="session")
def secret_model(spark):
    return starter_model(spark, get_tokenizer_path(WORD_TOKENIZER))
