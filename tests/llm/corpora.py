"""Small corpora with odd rows; all texts are made up for the tests."""

import pytest

WORDS = [f"w{k}" for k in range(400)]


def prose(start: int, n: int = 120) -> str:
    """A text of ``n`` words that shares no run of words with one of another start."""
    return " ".join(WORDS[(start + k * (start % 7 + 1) + k * k) % len(WORDS)] for k in range(n))


@pytest.fixture(scope="session")
def make_docs(spark):
    schema = "doc_id bigint, text string, lang string, source string, size string, shard string, centre string"

    def make(rows):
        """Rows (doc_id, text, lang, source); the further columns clash with names used inside."""
        return spark.createDataFrame([(*r, "own", "own", "own") for r in rows], schema)

    return make


@pytest.fixture(scope="session")
def odd_docs(make_docs):
    rows = [(k, prose(k), "en", f"s{k % 3}") for k in range(20)]
    rows += [(20, None, "en", "s0"), (21, "", None, "s1"), (22, " \n\t", "fr", None), (None, prose(3), "en", None)]
    rows += [(23, "one", "en", "s0"), (24, "one two three", "en", "s0"), (25, prose(50, 60_000), "en", "s2")]
    rows += [(5, prose(5), "en", "s2")] * 2 + [(30 + k, prose(1), "en", "s1") for k in range(12)]
    return make_docs(rows)
