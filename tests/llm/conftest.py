import os

import pytest

from jobsift.session import expose_package

DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


@pytest.fixture(scope="session")
def corpus_spark(spark):
    expose_package(spark)
    return spark


@pytest.fixture(scope="session")
def tokenizers_dir():
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def odd_documents(corpus_spark):
    """Made-up documents: null, empty, blank and long texts, a repeated row, a null id, and columns with names that jobs use."""
    rows = [(1, "One line here.\nAnd a second line.\nThen a third one."), (2, None), (3, ""), (4, " \n\t "), (5, "word " * 30_000),
            (6, "Some words"), (6, "Some words"), (None, "A text without an id"), (8, "!!! 123 🙂"), (9, "x" * 70_000), (2**53 + 1, "An id that no floating point number can hold")]
    docs = corpus_spark.createDataFrame([(i, t, "en", "s", 0) for i, t in rows], DOCUMENTS)
    return docs.selectExpr("*", "'kept' AS score", "1 AS fp", "2 AS covered", "3 AS shard", "'x' AS ids", "0 AS place")
