"""Shared fixtures for the corpus operator tests."""

import pytest
from pyspark.sql.functions import col, when

from tests.llm.corpus import CONFLICTING_COLUMN_NAMES, EDGE_CASE_ROWS, documents


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Return null, empty, duplicate and very long rows, plus columns with conflicting names."""
    extra_columns = [
        when(col("doc_id") > 2, name).alias(name) for name in CONFLICTING_COLUMN_NAMES
    ]
    return documents(spark, EDGE_CASE_ROWS).select("*", *extra_columns)


@pytest.fixture(scope="session")
def no_docs(spark):
    return documents(spark, [])


@pytest.fixture(scope="session")
def sample_dir(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def sample_texts(spark, sample_dir):
    """Return the sample texts keyed by document ID."""
    docs = spark.read.parquet(f"{sample_dir}/documents.parquet").select(
        "doc_id", "text"
    )
    return {doc_id: text or "" for doc_id, text in docs.collect()}
