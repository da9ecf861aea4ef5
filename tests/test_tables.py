"""Tests for persisted tables and scratch storage. Malformed input lines are synthetic."""

from datetime import date, datetime
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql.functions import assert_true, col

from sproutline import scratch
from sproutline.jobs import register
from sproutline.jobs.event_table import EventTable
from sproutline.session import session_settings
from sproutline.site import Site
from sproutline.sources import storage
from sproutline.sources.tables import VersionedTable
from tests.compare import rows
from tests.factory import creation, creation_line, event, make_events_df, make_lines_df
from tests.faults import stopped_at


def test_table_can_be_overwritten_from_its_own_snapshot(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    first_version_df = table.replace(spark.range(2))
    for _ in range(10):
        table.replace(table.read().selectExpr("id + 1 as id"))
    assert rows(table.read()) == [(10,), (11,)]
    assert rows(first_version_df) == [(0,), (1,)]


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    table.replace(spark.range(1))
    with pytest.raises(Exception, match="lost"):
        table.replace(
            spark.range(8).filter(assert_true(col("id") < 7, "lost").isNull())
        )
    assert rows(table.read()) == [(0,)]


def test_obsolete_lists_only_superseded_directories(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    assert table.obsolete() == []
    table.replace(spark.range(1), receipts=spark.sql("select 'a.json' as file_name"))
    superseded_path = table.current()
    table.replace(spark.range(2))
    with table.replacement() as uncommitted_path:
        Path(uncommitted_path).mkdir()
        assert table.obsolete() == [f"file:{superseded_path}"]
        assert rows(table.receipts()) == [("a.json",)]


def test_reading_unwritten_table_requires_schema(spark, tmp_path):
    assert VersionedTable(spark, str(tmp_path), "n int").read().columns == ["n"]
    with pytest.raises(FileNotFoundError):
        VersionedTable(spark, str(tmp_path)).read()


def test_commit_record_cannot_be_overwritten(spark, tmp_path):
    path = str(tmp_path / "1.json")
    storage.create_record(spark, path, "first")
    with pytest.raises(FileExistsError):
        storage.create_record(spark, path, "second")
    assert storage.read_text_file(spark, path) == "first"


def test_scratch_path_is_under_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert scratch.new_scratch_path(spark, "x").startswith(f"{checkpoint_dir}/x-")


def test_only_scratch_tables_can_be_dropped(spark):
    scratch_df = scratch.materialize(spark.range(3), "released")
    [scratch_dir] = Path(spark.conf.get("spark.checkpoint.dir")).glob("released-*")
    with pytest.raises(KeyError):
        scratch.drop_scratch_tables(spark.read.parquet(str(scratch_dir)))
    assert scratch_dir.exists()
    scratch.drop_scratch_tables(scratch_df)
    assert not scratch_dir.exists()


def test_intermediate_tables_are_dropped_after_materialization(spark):
    result_df = scratch.materialize_and_cleanup(
        lambda: scratch.materialize(spark.range(1), "step"), "end"
    )
    assert not any(Path(spark.conf.get("spark.checkpoint.dir")).glob("step-*"))
    assert rows(result_df) == [(0,)]


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_path_requires_checkpoint_dir_on_cluster(master):
    mock_spark = mock.Mock(
        **{"conf.get.return_value": None, "sparkContext.master": master}
    )
    mock_spark.sparkContext.getCheckpointDir.return_value = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.new_scratch_path(mock_spark, "x")


def test_session_settings_are_restored_on_error(spark):
    original_conf = spark.conf.getAll
    overrides = {
        "spark.sql.shuffle.partitions": 3,
        "spark.sql.files.maxPartitionBytes": 9,
    }
    with pytest.raises(KeyError), session_settings(spark, overrides):
        raise KeyError
    assert spark.conf.getAll == original_conf


def test_reingesting_file_replaces_only_its_rows(spark, tmp_path):
    def make_line(day, event_id):
        return creation_line(datetime(2019, 1, day), id=event_id)

    table = EventTable(spark, str(tmp_path))
    assert rows(table.obsolete()) == []
    initial_files = {
        "a.json": [make_line(1, "a1"), make_line(2, "a2"), "{cut"],
        "b.json": [make_line(1, "b"), " ", "{}"],
    }
    table.land(make_lines_df(spark, initial_files))
    assert rows(table.quarantine(), "file_name", "line", "reason") == [
        ("a.json", "{cut", "malformed"),
        ("b.json", " ", "blank"),
    ]

    replacement_df = make_lines_df(spark, {"a.json": [make_line(3, "a3")]})
    with stopped_at(storage, "create_record"):
        table.land(replacement_df)
    assert rows(table.events(), "id") == [(None,), ("a1",), ("a2",), ("b",)]
    assert rows(table.obsolete()) == []

    table.land(replacement_df)
    expected = [(None, None), ("a3", date(2019, 1, 3)), ("b", date(2019, 1, 1))]
    assert rows(table.events(), "id", "event_date") == expected
    assert rows(table.quarantine(), "file_name") == [("b.json",)]
    assert Path(tmp_path, "rows", "area=events", "event_date=2019-01-03").is_dir()
    obsolete_partitions = [Path(path).parent.name for (path,) in rows(table.obsolete())]
    assert obsolete_partitions == ["event_date=2019-01-02", "event_date=2019-01-03"]


@pytest.mark.parametrize("batches", [["abc"], ["c", "b", "a"], ["ab", "ab", "bc"]])
def test_register_is_independent_of_batching(spark, tmp_path, batches):
    days = [datetime(2019, 1, day) for day in (1, 2, 3, 4)]
    events = [
        event(days[0], repo=1, repo_name="z/old", file_name="a"),
        creation(days[1], repo=1, repo_name="z/old", file_name="b"),
        event(days[2], repo=1, repo_name="o/new", file_name="a"),
        event(days[2], repo=1, repo_name="o/lesser", file_name="c"),
        event(days[3], repo=1, file_name="c"),
        event("undated", repo=2, file_name="b"),
    ]
    site = Site(spark, str(tmp_path))
    with stopped_at(storage, "create_record"):
        register.merge_batch(site, make_events_df(spark, events))
    for files in batches:
        batch = [record for record in events if record["file_name"] in files]
        register.merge_batch(site, make_events_df(spark, batch))
    assert rows(register.read_register(site)) == [
        (1, "o/new", days[1], days[0], days[3], 5)
    ]


def test_merge_writes_incrementally_until_deltas_exceed_base_size(site):
    def merge_file(file_name, repo_ids):
        records = [
            event(datetime(2019, 1, 1), repo=n, file_name=file_name) for n in repo_ids
        ]
        register.merge_batch(site, make_events_df(site.spark, records))
        return site.spark.read.parquet(table.current()).count(), len(table.sizes())

    table = site.table("repositories")
    assert merge_file("a", range(5000)) == (5000, 1)
    assert merge_file("b", [1, 2]) == merge_file("b", [1, 2]) == (2, 2)
    assert not any("/data-" in path for path in table.obsolete())
    assert merge_file("c", range(30_000)) == (30_000, 3)
    assert merge_file("d", [1]) == (1, 2)
    assert rows(register.read_register(site).filter("repo_id < 3"), "n_events") == [
        (2,),
        (3,),
        (4,),
    ]
