"""Shares the session of the other tests and small documents made up here."""

from __future__ import annotations

import pytest

from tests.conftest import spark

__all__ = ["spark", "docs"]

#: Columns whose names the operators also use for their own.
CLASHING = "doc_id long, text string, lang string, source string, row long, id long, size long, parts string, label string"


@pytest.fixture
def docs(spark):
    """Build documents from ``(doc_id, text, lang, source)`` with more columns
    whose names clash."""
    def build(rows):
        return spark.createDataFrame([(*r, *(None,) * (4 - len(r)), 7, 7, 7, "x", None) for r in rows], CLASHING)
    return build
