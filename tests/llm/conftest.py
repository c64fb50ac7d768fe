"""Fixtures for the edge-case, empty and sample inputs that every corpus operator must handle."""

import pytest
from pyspark.sql import DataFrame, SparkSession

from tests.llm.corpus import EDGE_CASE_ROWS, documents, with_conflicting_columns


@pytest.fixture(params=[EDGE_CASE_ROWS, ()], ids=["odd", "empty"])
def odd_rows(request: pytest.FixtureRequest) -> tuple:
    return request.param


@pytest.fixture
def odd_docs(spark: SparkSession, odd_rows: tuple) -> DataFrame:
    return with_conflicting_columns(documents(spark, odd_rows))


@pytest.fixture(scope="session")
def sample_rows(spark: SparkSession, sample_tables: str) -> list[tuple]:
    return (
        spark.read.parquet(f"{sample_tables}/documents.parquet")
        .select("doc_id", "text", "lang", "source")
        .collect()
    )
