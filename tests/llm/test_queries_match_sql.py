"""Test corpus queries against their reference SQL, where available, using DuckDB."""

import duckdb
import pytest

from sproutline.llm import queries, queries_sql
from tests.compare import assert_rows_equal, rows


@pytest.mark.parametrize(
    ("query", "sql", "table"),
    [
        (queries.duplicate_groups, queries_sql.DUPLICATE_GROUPS_SQL, "documents"),
        (queries.archived_pages, queries_sql.ARCHIVED_PAGES_SQL, "pages"),
    ],
    ids=["duplicate_groups", "archived_pages"],
)
def test_query_matches_reference_sql(spark, sample_dir, query, sql, table):
    with duckdb.connect() as connection:
        connection.register(table, queries.table(spark, sample_dir, table).toArrow())
        expected = connection.sql(sql)
        result_df = query(spark, sample_dir)
        assert result_df.columns == expected.columns
        assert_rows_equal(rows(result_df), expected.fetchall())
