"""Helpers for small document tables."""

from __future__ import annotations

import pytest


@pytest.fixture
def documents(spark):
    """A function that makes a documents table from texts, or from (doc_id, text) pairs."""
    def make(rows):
        rows = [r if isinstance(r, tuple) else (i, r) for i, r in enumerate(rows)]
        return spark.createDataFrame([(i, t, "en", "web", 0) for i, t in rows],
                                     "doc_id long, text string, lang string, source string, n_chars long")
    return make
