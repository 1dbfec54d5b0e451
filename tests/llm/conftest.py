"""Small document tables for the text operators."""

from __future__ import annotations

import pytest
from made_up_texts import prose

#: Extra columns whose names the operators also use inside.
CLASHING = "body string, doc string, bits long, place int, bucket long, line string, gone array<int>, trusted boolean"


@pytest.fixture(scope="session")
def make_docs(spark):
    """Build documents from (doc_id, text) pairs, with extra columns in the way."""

    def make(rows):
        return spark.createDataFrame(
            [(i, text, "en", "s", None, "x", "y", 1, 2, 3, "z", [0], True) for i, text in rows],
            f"doc_id long, text string, lang string, source string, n_chars long, {CLASHING}")

    return make


@pytest.fixture(scope="session")
def odd_rows():
    """Null, empty, blank, repeated, non-Latin and very long texts."""
    long = prose(1, 40_000)
    return [(1, None), (2, ""), (3, " \n\t"), (4, prose(2, 80)), (5, prose(2, 80)), (6, "déjà vu 日本語 🙂\n\nb  c"),
            (7, long), (8, long + " end"), (9, "one"), (10, "a a a a a a a a"), (11, "x" * 5000)]
