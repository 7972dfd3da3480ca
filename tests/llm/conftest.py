import pytest

# Made-up rows that every operator has to bear: nulls, repeated rows, ties, and columns whose names
# the operators use themselves.
ODD_TEXTS = [None, "", " \n\t ", "word", "one two three four five six", "one two three four five six", "é" * 50, "x " * 3000]


@pytest.fixture(scope="session")
def odd_documents(spark):
    rows = [(None if i == 3 else i // 2 * 2, t, None if i % 3 == 0 else "s", i, "c") for i, t in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, row long, component string")


@pytest.fixture(scope="session")
def no_documents(odd_documents):
    return odd_documents.limit(0)
