"""Helpers for the corpus tests; the Spark session comes from the parent folder."""

from __future__ import annotations

import pytest


@pytest.fixture()
def documents(spark):
    """Make a documents table from texts (ids from 0) or (id, text) pairs."""

    def make(texts, extra=""):
        rows = [x if isinstance(x, tuple) else (k, x) for k, x in enumerate(texts)]
        df = spark.createDataFrame(rows, "doc_id long, text string")
        return df.selectExpr("*", "'en' AS lang", "'s' AS source", "length(text) AS n_chars", *filter(None, [extra]))

    return make
