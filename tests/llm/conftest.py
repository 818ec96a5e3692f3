import pytest

COLUMNS = "doc_id long, text string, source string, shard string, slot int, size int, measures string, found int"


@pytest.fixture()
def odd_documents(spark):
    """Made-up documents with nulls, blanks, repeats, a long text, and columns named like the operators' own."""
    prose = " ".join(f"word{i}" for i in range(40))
    rows = [
        (1, prose, "a"), (1, prose, "a"), (2, prose, "b"), (3, None, "b"), (4, "", None), (5, " \n\t ", "a"),
        (None, prose + " more", "a"), (6, "one", None), (7, " ".join(f"long{i}" for i in range(60_000)), "c"),
        (8, "é " * 30, "c"), (9, prose.replace("word2 ", "other "), "a"),
    ]
    return spark.createDataFrame([(*r, "kept", 7, 8, "kept", 9) for r in rows], COLUMNS)


@pytest.fixture()
def no_documents(spark):
    return spark.createDataFrame([], COLUMNS)
