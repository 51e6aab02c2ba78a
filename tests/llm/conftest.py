import pytest

SCHEMA = "text string, doc_id long, line string, source string, pieces string"


@pytest.fixture(scope="session")
def odd(spark):
    """Rows made up for the tests: nulls, empty, repeated and long texts, and columns whose names operators use inside."""
    long = " ".join(f"word{k % 997}x{k}" for k in range(30_000))
    rows = [
        (None, 1), ("", 2), (" \n\t", 3), ("one", 4), ("one", 5), ("one", 5), (long, 6), (long + " end", 7),
        ("café ▁ naïve 🙂 \n\n  two  spaces", 8), ("row without an id", None),
    ]
    return spark.createDataFrame([(text, i, "clash", "site", "clash") for text, i in rows], SCHEMA)


@pytest.fixture(scope="session")
def none(odd):
    return odd.where("false")
