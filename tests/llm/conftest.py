import pytest


@pytest.fixture(scope="session")
def documents(spark):
    """Makes a documents table with columns that clash with operators' own."""

    def make(rows):
        full = [(i, text, lang, source, len(text or ""), "x", -1) for i, text, lang, source in rows]
        return spark.createDataFrame(
            full, "doc_id long, text string, lang string, source string, n_chars long, component string, n_words int"
        )

    return make
