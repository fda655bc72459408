import os

import pytest


@pytest.fixture(scope="session")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture
def documents(spark):
    """Builds a documents table from texts; other columns clash with names the operators use."""

    def build(texts, sources=None, langs=None, first=0):
        rows = [(first + i, t, (langs or {}).get(i), (sources or {}).get(i), "x", 0) for i, t in enumerate(texts)]
        return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, start string, body int")

    return build
