"""The local session of the library's tests, for the corpus operations."""

from __future__ import annotations

import pytest

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, size string, rank int, spans string"


@pytest.fixture(scope="session")
def corpus(spark):
    """Builds documents from texts; three further columns carry names that operations use themselves."""

    def build(texts, ids=None):
        ids = ids if ids is not None else range(len(texts))
        rows = [(i, t, "en" if i else None, "a" if (i or 0) % 3 else None, 1, "x", 2, "y") for i, t in zip(ids, texts)]
        return spark.createDataFrame(rows, SCHEMA)

    return build
