import os

import pytest
from pyspark.sql import types as T


@pytest.fixture(scope="session")
def vocabularies():
    return os.environ["TOKENIZER_DIR"]


DOCUMENTS = T.StructType(
    [
        T.StructField("doc_id", T.LongType()),
        T.StructField("text", T.StringType()),
        T.StructField("lang", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("n_chars", T.LongType()),
    ]
)


@pytest.fixture(scope="session")
def documents(spark):
    """Makes a documents table from (doc_id, text, lang, source) rows."""

    def make(rows):
        return spark.createDataFrame([(*r, len(r[1]) if r[1] else None) for r in rows], DOCUMENTS)

    return make


@pytest.fixture(scope="session")
def odd_documents(documents):
    """Rows made up for the tests: nulls, empty and very long texts, repeats and ties."""
    long_text = "a long walk by the river and over the hill " * 6_000
    return documents(
        [
            (1, None, None, None),
            (2, "", "en", "a"),
            (3, " \n\t ", "en", "a"),
            (4, "one", "en", "b"),
            (5, "One, two; three four five six seven.", "en", "b"),
            (6, "one two three four five six seven", None, None),
            (7, "one two three four five six seven", "en", "b"),
            (7, "one two three four five six seven", "en", "b"),
            (8, long_text, "en", "c"),
            (9, "١٢٣ 😀 �\u0000 é é <|endoftext|>", "fr", "c"),
            (None, "a row without an id", "en", "a"),
        ]
    )
