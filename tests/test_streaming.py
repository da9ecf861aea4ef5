"""Check that streams processing edge-case rows over several runs match the batch SQL results."""

import os
import random
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from sproutline.functions.periods import DAY, MONTH, WEEK
from sproutline.operators.serving import union_grains
from sproutline.plans import streams_sql
from sproutline.sources import storage
from sproutline.sources.dataset import TABLE_SCHEMAS, Dataset
from sproutline.streaming import arrivals, first_push, series
from tests.compare import assert_matches_sql, rows
from tests.factory import (
    make_arrow_table,
    creation,
    creation_line,
    event,
    make_edge_case_tables,
    write_files,
)


def append_stream_input(site, table, file_index, records):
    """Add a file to a table in the site's inbox, and return the table as a stream."""
    inbox = Dataset(site.spark, f"{site.root}/inbox")
    Path(inbox.path(table)).mkdir(parents=True, exist_ok=True)
    staging_path = Path(inbox.path(table), ".draft")
    pq.write_table(make_arrow_table(records, TABLE_SCHEMAS[table]), staging_path)
    staging_path.rename(staging_path.with_name(f"{file_index}.parquet"))
    return inbox.stream(table)


def remove_last_checkpoint_commit(site):
    """Delete the last commit to simulate a crash just after the sink write, forcing a replay."""
    (commits_dir,) = Path(site.root, "progress").glob("*/commits")
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def make_table_reader(name):
    return lambda site: series.get_output_table(site, name).read()


def growth_tables(site):
    return union_grains(
        {grain: site.series(grain).read() for grain in (DAY, WEEK, MONTH)}
    )


STREAMS = {
    "daily_counts": (series.keep_daily_counts, streams_sql.STREAM_DAILY_COUNTS_SQL),
    "headline": (series.keep_headline, streams_sql.STREAM_LATEST_DAY_SQL),
    "sliding_activity": (
        series.keep_sliding_activity,
        streams_sql.STREAM_SLIDING_ACTIVITY_SQL,
    ),
    "hourly_counts": (
        series.keep_distinct_hourly_counts,
        streams_sql.STREAM_DISTINCT_CREATIONS_SQL,
    ),
    "first_push": (first_push.match_first_pushes, streams_sql.STREAM_FIRST_PUSH_SQL),
    "growth": (series.keep_growth_series, streams_sql.STREAM_GROWTH_UPSERT_SQL),
}
READERS = {"first_push": first_push.first_pushes, "growth": growth_tables}


@pytest.mark.parametrize("name", STREAMS)
def test_stream_matches_sql_despite_restarts_replays_and_out_of_order_input(
    site, datasets, name
):
    job, sql = STREAMS[name]
    table = "archive_lines" if name == "growth" else "archive_events"
    records = make_edge_case_tables()[table]
    random.Random(1).shuffle(records)

    job(site, append_stream_input(site, table, 0, records[0::3]))
    job(site, append_stream_input(site, table, 1, records[1::3]))
    remove_last_checkpoint_commit(site)
    job(site, append_stream_input(site, table, 2, records[2::3]))

    assert_matches_sql(
        READERS.get(name, make_table_reader(name))(site), datasets["odd"], sql
    )


def test_backlog_is_processed_in_multiple_micro_batches(site, monkeypatch):
    monkeypatch.setitem(storage.FILE_STREAM_OPTIONS, "maxBytesPerTrigger", "1")
    for file_index in range(3):
        stream_df = append_stream_input(
            site, "archive_events", file_index, [creation(datetime(2019, 1, 9))]
        )
    assert series.keep_daily_counts(site, stream_df).lastProgress.batchId == 2
    assert rows(make_table_reader("daily_counts")(site)) == [(date(2019, 1, 9), 3)]


def test_headline_stays_on_latest_day_when_late_events_arrive(site):
    stream_df = append_stream_input(
        site, "archive_events", 0, [creation(datetime(2019, 1, 9))] * 1200
    )
    query = series.keep_headline(site, stream_df, every="100 milliseconds")
    try:
        query.processAllAvailable()
        assert rows(make_table_reader("headline")(site)) == [
            (date(2019, 1, 9), 1200, "1,200")
        ]
        append_stream_input(
            site,
            "archive_events",
            1,
            [creation(datetime(2019, 1, day)) for day in (2, 9)],
        )
        query.processAllAvailable()
        assert rows(make_table_reader("headline")(site)) == [
            (date(2019, 1, 9), 1201, "1,201")
        ]
    finally:
        query.stop()


def test_most_duplicates_are_dropped_before_stateful_deduplication(site):
    duplicates = [creation(datetime(2019, 1, 1, 5, 30), id="1")] * 30_000
    query = series.keep_distinct_hourly_counts(
        site, append_stream_input(site, "archive_events", 0, duplicates)
    )
    assert rows(make_table_reader("hourly_counts")(site)) == [
        (datetime(2019, 1, 1, 5), 1)
    ]
    (dedupe_op,) = [
        op for op in query.lastProgress.stateOperators if op.operatorName == "dedupe"
    ]
    assert dedupe_op.customMetrics["numDroppedDuplicateRows"] < 10


def test_late_event_updates_first_push_across_hour_boundary(site):
    def make_push(hour, minute, second=0, repo=1):
        return event(datetime(2019, 1, 1, hour, minute, second), repo=repo)

    created_at = datetime(2019, 1, 1, 10, 30)
    batches = [
        ([make_push(11, 30), make_push(10, 29), make_push(11, 30, 1, repo=2)], []),
        ([creation(created_at, repo=1), creation(created_at, repo=2)], [(1, 3600)]),
        ([make_push(11, 0)], [(1, 1800)]),
        ([make_push(10, 30)], [(1, 0)]),
    ]
    for file_index, (records, expected) in enumerate(batches):
        first_push.match_first_pushes(
            site, append_stream_input(site, "archive_events", file_index, records)
        )
        assert (
            rows(first_push.first_pushes(site), "repo_id", "wait_seconds") == expected
        )


def test_new_files_are_appended_exactly_once(site):
    def make_lines(event_id):
        return [creation_line("2019-01-01T00:00:00Z", id=event_id)] * 2

    write_files(site.landing_dir, {"2019-01-01-0.json": make_lines("a")})
    arrivals.append_new_creations(site)
    remove_last_checkpoint_commit(site)
    write_files(site.landing_dir, {"2011-02-12.json": make_lines("b")})
    # A copied file may keep a modification time much older than the files already processed.
    os.utime(Path(site.landing_dir, "2011-02-12.json"), (1e9, 1e9))
    for _ in range(2):
        arrivals.append_new_creations(site)
        assert rows(arrivals.streamed_creations(site), "id") == [
            ("a",),
            ("a",),
            ("b",),
            ("b",),
        ]


def test_streams_can_start_without_input_files(site):
    arrivals.append_new_creations(site)
    arrivals.keep_day_completeness(site)
    assert arrivals.streamed_creations(site).isEmpty()
    assert arrivals.day_completeness(site).read().isEmpty()


def test_day_is_marked_complete_when_missing_hours_arrive(site):
    def make_urls(hours):
        return [f"http://data.example.org/2019-01-01-{hour}.json.gz" for hour in hours]

    batches = [
        (set(range(24)) - {2, 9, 10}, (21, False, "2,9,10")),
        ([0, "02", 9, 10], (24, True, "")),
    ]
    for file_index, (hours, expected) in enumerate(batches):
        write_files(site.ledger_dir, {f"{file_index}.txt": make_urls(hours)})
        arrivals.keep_day_completeness(site)
        assert rows(arrivals.day_completeness(site).read()) == [
            (date(2019, 1, 1), *expected)
        ]
