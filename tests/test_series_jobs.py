"""Tests for building and repairing the series tables. Malformed input lines are synthetic."""

import random
from datetime import date, datetime, timedelta

import pytest

from sproutline.functions.periods import DAY, MONTH, WEEK
from sproutline.jobs import maintenance
from sproutline.sources import schemas, storage
from tests.compare import assert_rows_equal, rows
from tests.factory import creation, creation_line, make_events_df, make_df
from tests.faults import stopped_at

DAYS = [datetime(2019, 1, 10, 12) + timedelta(days=n) for n in range(30) if n != 11]
FILES = {
    f"{day:%F}-12.json": [creation_line(day)] * (1 + day.day % 4) + ["{"]
    for day in DAYS
}


def january_date(day):
    return date(2019, 1, day)


def read_all_series(site):
    return [rows(site.series(grain).read()) for grain in (DAY, WEEK, MONTH)]


def daily_table(site, records):
    site.series(DAY).replace(make_df(site.spark, records, schemas.SERIES_SCHEMA))
    return site.series(DAY)


def test_repair_recovers_from_crash_and_is_idempotent(site):
    records = [
        (january_date(1), 2, 0.0),
        (january_date(1), 4, 0.0),
        (january_date(2), 1, 1e-10),
    ]
    table = daily_table(
        site, records + [(january_date(8), 6, float("nan")), (january_date(9), 3, None)]
    )
    with stopped_at(storage, "create_record"):
        maintenance.repair_series(table)
    assert table.read().count() == 5

    assert rows(maintenance.repair_series(table)) == [
        (january_date(1), 4, 0.0, 2, "repeated"),
        (january_date(8), 6, 0.5, 1, "rate"),
        (january_date(9), 3, 2.0, 1, "rate"),
    ]
    assert table.read().count() == 4
    assert rows(maintenance.repair_series(table)) == []


def test_backfill_fills_only_gaps_and_is_idempotent(site):
    table = daily_table(site, [(january_date(1), 9, 7.0), (january_date(10), 3, 0.0)])
    events_df = make_events_df(
        site.spark, [creation(datetime(2019, 1, day)) for day in (1, 3, 3, 11)]
    )
    expected = [
        (january_date(1), 9, 7.0),
        (january_date(3), 2, 0.0),
        (january_date(10), 3, 0.5),
    ]

    changes_df = maintenance.backfill_gaps(table, events_df)
    assert rows(changes_df, "period", "reason") == [
        (january_date(3), "filled"),
        (january_date(10), "rerated"),
    ]
    assert rows(table.read()) == expected
    assert rows(maintenance.backfill_gaps(table, events_df)) == []
    assert rows(table.read()) == expected


@pytest.mark.parametrize("after_commit", [False, True])
def test_late_files_are_merged_exactly_once(site, after_commit):
    table = daily_table(
        site, [(january_date(1), 3, 0.0), (january_date(8), 10, 7 / 3), (None, 1, 0.0)]
    )
    first_late = creation(datetime(2019, 1, 1), file_name="2019-01-09-0.json")
    second_late = creation(datetime(2019, 1, 1), file_name="2019-01-09-1.json")
    on_time = creation(datetime(2019, 1, 1), file_name="2019-01-08-0.json")

    with stopped_at(storage, "create_record", after=after_commit):
        maintenance.merge_late(table, make_events_df(site.spark, [first_late, on_time]))
    maintenance.repair_series(table)
    for _ in range(2):
        maintenance.merge_late(
            table, make_events_df(site.spark, [first_late, second_late, on_time])
        )
    assert_rows_equal(
        rows(table.read()),
        [(None, 1, 0.0), (january_date(1), 5, 0.0), (january_date(8), 10, 1.0)],
    )
