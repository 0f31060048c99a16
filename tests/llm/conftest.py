"""Helpers for the tests of the text operators."""

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def make_docs(spark):
    """Build a documents table from (doc_id, text[, lang, source]) tuples made up for a test."""

    def build(rows):
        full = [
            (r[0], r[1], *(r[2:4] if len(r) > 2 else ("en", "web")), len(r[1]) if r[1] is not None else None)
            for r in rows
        ]
        return spark.createDataFrame(full, SCHEMA)

    return build
