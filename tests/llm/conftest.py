import os

import pytest


@pytest.fixture(scope="session")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture
def documents(spark):
    """Build a table of documents from (doc_id, text) rows, with a column that operators don't know."""

    def build(rows, source="a"):
        return spark.createDataFrame(
            [(i, t, source, "x") for i, t in rows], "doc_id long, text string, source string, key string"
        ).repartition(3)

    return build
