import pytest


@pytest.fixture(scope="session")
def table(spark):
    """Makes a document table of (id, text) rows, with further columns whose names operators use themselves."""
    def make(rows):
        return spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id bigint, text string, size string, component int")
    return make


@pytest.fixture(scope="session")
def large_ids(table):
    """A document with an id that floating-point numbers can't hold, beside one without an id."""
    return table([((1 << 60) + 1, "Seven plain words that say nothing new."), (None, "Other words.")])
