import pytest

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Documents made up for the tests: nulls in every column, empty and very long texts, repeated rows and ids."""
    prose = " ".join(f"word{k % 97} and{k % 13}" for k in range(300))
    rows = [(1, prose, "en", "a", 1), (2, prose + " more", "en", "a", 1), (3, prose, "de", None, 1), (3, prose, "de", None, 1),
            (4, None, "en", "b", None), (5, "", None, "b", 0), (6, " \n\t ", "en", "b", 3), (7, "one two", "fr", "c", 7),
            (7, "one two three", "fr", "c", 13), (None, prose, "en", "a", 1), (8, "x" * 200_000, "en", "c", 200_000),
            (9, "Ünï \U0001f600 a@b.co \x01mark\x02 1.2.3.4", "en", "a", 30)]
    return spark.createDataFrame(rows, DOCS)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], DOCS)
