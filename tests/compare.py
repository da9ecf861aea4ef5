"""Helpers for comparing Spark results with expected rows and DuckDB query results."""

import math
from datetime import datetime, timezone
from pathlib import Path

import duckdb

from sproutline.sources.dataset import TABLE_SCHEMAS


def rows(df, *columns):
    """Collect a DataFrame as sorted tuples, converting timestamps to naive UTC datetimes."""
    table = (df.select(*columns) if columns else df).toArrow()
    return sort_rows(
        zip(*(map(_normalize_value, column.to_pylist()) for column in table.columns))
    )


def sort_rows(records):
    """Sort rows with nulls first, rounding float keys to tolerate floating-point error."""

    def sort_key(value):
        if isinstance(value, float):
            return (2, 0.0) if math.isnan(value) else (1, round(value, 9))
        return (0, 0) if value is None else (1, value)

    return sorted(
        map(tuple, records), key=lambda row: [sort_key(value) for value in row]
    )


def assert_rows_equal(actual, expected):
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(_values_equal, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual) == len(expected)


def run_sql(data_dir, sql):
    """Run a DuckDB query against a dataset's tables and return the column names and rows."""
    with duckdb.connect() as connection:
        for table in TABLE_SCHEMAS:
            path = Path(data_dir) / f"{table}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {table} AS FROM '{files}'")
        result = connection.execute(sql)
        return [column[0] for column in result.description], result.fetchall()


def assert_matches_sql(df, data_dir, sql):
    columns, expected = run_sql(data_dir, sql)
    assert df.columns == columns
    assert_rows_equal(rows(df), expected)


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(timezone.utc).replace(tzinfo=None)
    return value


def _values_equal(got, wanted):
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return type(got) is type(wanted) and got == wanted
