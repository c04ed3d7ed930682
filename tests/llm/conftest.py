import pytest

DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


@pytest.fixture(scope="session")
def documents(spark):
    """Builds a documents table from texts, or (doc_id, text) pairs."""

    def build(*texts, lang="en"):
        rows = [t if isinstance(t, tuple) else (i, t) for i, t in enumerate(texts)]
        return spark.createDataFrame([(i, t, lang, "s", len(t or "")) for i, t in rows], DOCUMENTS)

    return build


@pytest.fixture(scope="session")
def odd_texts():
    """Made-up texts at the edges of what the operators accept."""
    return [None, "", " \n\t\n", "a", "a", "!!!", "word " * 30_000, "\x00\x1c\x85", "日本語 テキスト é é", "x\n" * 500]
