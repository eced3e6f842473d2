"""Factory fixtures for small test corpora."""

import pytest

from supplylake.frames import create_local_dataframe


@pytest.fixture
def documents(spark):
    """Return a factory for multi-partition (doc_id, text) DataFrames, with optional columns to test name collisions."""

    def build(rows, *conflicting_columns: str):
        df = create_local_dataframe(
            spark, rows, "doc_id BIGINT, text STRING"
        ).repartition(3)
        return df.selectExpr(
            "*", *(f"'mine' AS `{name}`" for name in conflicting_columns)
        )

    return build


@pytest.fixture
def embeddings(spark):
    """Return a factory for (vec_id, embedding, label) DataFrames, with extra columns to test name collisions."""

    def build(rows):
        df = create_local_dataframe(
            spark, rows, "vec_id BIGINT, embedding ARRAY<FLOAT>, label INT"
        ).repartition(3)
        return df.selectExpr(
            "*", "'mine' AS id", "'mine' AS cell", "'mine' AS digest", "'mine' AS score"
        )

    return build
