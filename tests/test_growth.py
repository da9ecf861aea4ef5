"""Test the growth series on a small synthetic archive with hand-calculated expected results."""

import json
from datetime import date

import pytest

from sproutline.functions.events import is_creation
from sproutline.functions.periods import DAY, MONTH, WEEK
from sproutline.operators import growth, serving, trends
from sproutline.operators.parsing import parse_events
from sproutline.sources import schemas
from tests.compare import assert_rows_equal, rows
from tests.factory import make_df, make_lines_df

NEW = {"ref_type": "repository"}
OLD = {"object": "repository"}

RECORDS = [
    ("CreateEvent", "2012-01-01T15:00:00Z", NEW),
    ("Event", "2012-01-01T23:59:59Z", OLD),
    ("CreateEvent", "2012-01-08T00:00:00Z", OLD | NEW),
    ("CreateEvent", "2012-01-08T01:00:00Z", OLD | {"ref_type": "tag"}),
    ("CreateEvent", "2012-01-08T01:00:00Z", OLD | {"ref_type": "tag"}),
    ("CreateEvent", "2012-01-08T02:00:00Z", {"ref_type": "tag"}),
    ("PushEvent", "2012-01-08T03:00:00Z", NEW),
    ("CreateEvent", "2012-01-08T04:00:00Z", None),
    ("createevent", "2012-01-08T05:00:00Z", NEW),
    ("CreateEvent", "2012-01-22T10:00:00Z", NEW),
    ("CreateEvent", "2012-01-31T23:30:00-08:00", NEW),
    ("CreateEvent", "2012-02-29T12:00:00Z", NEW),
    ("CreateEvent", "2012-04-01T00:00:00Z", NEW),
    ("CreateEvent", "not a date", NEW),
    ("CreateEvent", None, NEW),
]

EXPECTED = {
    DAY: [
        (None, 2, 0.0),
        (date(2012, 1, 1), 2, 0.0),
        (date(2012, 1, 8), 3, 0.5),
        (date(2012, 1, 22), 1, 0.0),
        (date(2012, 2, 1), 1, 0.0),
        (date(2012, 2, 29), 1, 0.0),
        (date(2012, 4, 1), 1, 0.0),
    ],
    WEEK: [
        (None, 2, 0.0),
        (date(2011, 12, 26), 2, 0.0),
        (date(2012, 1, 2), 3, 0.5),
        (date(2012, 1, 16), 1, 0.0),
        (date(2012, 1, 30), 1, 0.0),
        (date(2012, 2, 27), 1, 0.0),
        (date(2012, 3, 26), 1, 0.0),
    ],
    MONTH: [
        (None, 2, 0.0),
        (date(2012, 1, 1), 6, 0.0),
        (date(2012, 2, 1), 2, -2 / 3),
        (date(2012, 4, 1), 1, 0.0),
    ],
}


@pytest.fixture(scope="module")
def events(spark):
    lines = [
        json.dumps(dict(zip(("type", "created_at", "payload"), r))) for r in RECORDS
    ]
    return parse_events(make_lines_df(spark, {"a.json": [*lines, "{broken"]}))


@pytest.mark.parametrize("grain", EXPECTED, ids=lambda grain: grain.name)
def test_growth_selects_base_period_by_calendar_offset(events, grain):
    assert_rows_equal(rows(growth.creation_growth(events, grain)), EXPECTED[grain])


def test_daily_rollup_matches_per_grain_results(events):
    rollup_df = growth.growth_at_grains(growth.count_creations(events), list(EXPECTED))
    expected = [
        (grain.name, *row) for grain, series in EXPECTED.items() for row in series
    ]
    assert_rows_equal(rows(rollup_df.drop("n_base")), expected)


def test_null_period_has_null_base_count(events):
    null_period_df = growth.with_base_count(growth.count_creations(events)).filter(
        "period is null"
    )
    assert rows(null_period_df) == [(None, 2, None)]


@pytest.mark.parametrize(("key", "n"), [("object", 4), ("ref_type", 8)])
def test_payload_key_matches_only_its_schema_version(events, key, n):
    assert events.filter(is_creation(keys=[key])).count() == n


def test_growth_by_local_date_does_not_convert_to_utc(events):
    days = [day for (day,) in rows(trends.growth_by_local_date(events), "period")]
    assert date(2012, 1, 31) in days and date(2012, 2, 1) not in days


@pytest.mark.parametrize(
    ("n", "verdict"), [(3, "low"), (4, "normal"), (28, "normal"), (29, "high")]
)
def test_anomaly_score_at_threshold_is_normal(spark, n, verdict):
    mondays = [(date(2018, 1, day), 16) for day in (1, 8, 15, 22)] + [
        (date(2018, 1, 29), n)
    ]
    scored_df = trends.detect_weekday_anomalies(
        make_df(spark, mondays, "period date, n bigint")
    )
    assert rows(scored_df, "usual", "verdict") == [(16.0, verdict)]


def test_chart_feed_sorts_duplicate_periods_with_nulls_first_and_nan_last(spark):
    day = date(2019, 1, 1)
    series_rows = [
        (day, 5, float("nan")),
        (day, 5, 0.5),
        (day, 5, None),
        (day, None, 0.1),
    ]
    series_rows += [(None, 9, 0.0)]
    feed_df = serving.build_chart_feed(
        {WEEK: make_df(spark, series_rows, schemas.SERIES_SCHEMA)}
    )
    assert rows(feed_df, "position", "n", "label") == [
        (1, None, "10.0%"),
        (2, 5, None),
        (3, 5, "50.0%"),
        (4, 5, None),
    ]


def test_assert_rows_equal_detects_mismatches():
    for mismatched_rows in (
        [(1, 0.5001)],
        [(1, None)],
        [(True, 0.5)],
        [(1, 0.5)] * 2,
        [],
    ):
        with pytest.raises(AssertionError):
            assert_rows_equal([(1, 0.5)], mismatched_rows)
