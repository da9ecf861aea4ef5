"""JDBC round-trip tests against an embedded Derby database."""

from datetime import date
from unittest import mock

import pytest
from pyspark.sql import DataFrameWriter
from sproutline.plans.series import history_backfill
from sproutline.session import session_settings
from sproutline.sources import schemas
from sproutline.sources.database import Database
from tests.compare import sort_rows, rows
from tests.factory import make_df

SERIES = [
    (date(2019, 1, 1), 2**40, 1 / 3),
    (date(2019, 1, 1), 2**40, 1 / 3),
    (None, 1, None),
]


@pytest.fixture
def database(spark):
    return Database.in_memory(spark)


@pytest.fixture
def series(spark):
    return make_df(spark, SERIES, schemas.SERIES_SCHEMA)


def test_append_creates_table_and_preserves_duplicates(database, series):
    database.append(series, "daily")
    database.append(series, "daily")
    assert rows(database.read("daily")) == sort_rows(SERIES * 2)


def test_replace_can_read_from_target_table(database, series):
    database.replace(series, "daily")
    database.replace(database.read("daily").filter("period is null"), "daily")
    assert rows(database.read("daily")) == [(None, 1, None)]


def test_task_retries_do_not_duplicate_rows(database, series):
    original_jdbc = DataFrameWriter.jdbc

    def write_twice(writer, url, table, mode, properties):
        original_jdbc(writer, url, table, mode, properties)
        original_jdbc(writer, url, table, "append", properties)

    with mock.patch.object(DataFrameWriter, "jdbc", write_twice):
        database.append(series, "daily")
    assert rows(database.read("daily")) == sort_rows(SERIES)


def test_failed_replace_preserves_existing_rows(database, series):
    database.replace(series, "daily")
    with pytest.raises(Exception, match="unknown"):
        database.replace(series.withColumnRenamed("n", "unknown"), "daily")
    assert rows(database.read("daily")) == sort_rows(SERIES)
    user_tables_df = database.read("sys.systables").filter("tabletype = 'T'")
    assert rows(user_tables_df, "tablename") == [("DAILY",)]


def test_url_and_credentials_are_read_from_spark_config(spark):
    assert Database.from_settings(spark) is None
    # The URL and credentials are dummy values.
    options = {
        "url": "jdbc:postgresql://db.example/trends",
        "user": "u",
        "password": "not-real",
    }
    with session_settings(
        spark, {f"spark.sproutline.jdbc.{k}": v for k, v in options.items()}
    ):
        database = Database.from_settings(spark)
    assert {"url": database.url, **database.properties} == options
    assert "not-real" not in repr(database)


def test_dry_run_does_not_write_to_configured_dashboard(spark, database, datasets):
    with session_settings(spark, {"spark.sproutline.jdbc.url": database.url}):
        history_backfill(spark, datasets["empty"])
    assert database.read("sys.systables").filter("tabletype = 'T'").isEmpty()
