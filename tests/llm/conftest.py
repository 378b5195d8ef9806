import pytest


@pytest.fixture
def documents(spark):
    """A function that builds a documents table from (doc_id, text, source) rows."""

    def build(rows):
        return spark.createDataFrame(rows, "doc_id long, text string, source string")

    return build
