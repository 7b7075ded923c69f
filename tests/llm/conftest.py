import os

import pytest

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture
def documents(spark):
    """A documents table from texts, numbered from 0."""
    def make(texts, first=0, lang="en", source="web"):
        return spark.createDataFrame([(first + i, t, lang, source, len(t) if t is not None else None) for i, t in enumerate(texts)], DOCS)
    return make


@pytest.fixture(scope="session")
def tokenizer_dir():
    return os.environ["TOKENIZER_DIR"]
