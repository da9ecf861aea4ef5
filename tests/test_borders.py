"""Boundary tests for the reports, using synthetic events and hand-computed expected results."""

from datetime import date, datetime, timedelta

import pytest

from sproutline.plans import creators, events, growth, ingest, repositories
from tests.compare import rows
from tests.factory import creation, event, write_dataset


@pytest.fixture
def run(spark, tmp_path):
    def run_query(query, records=(), **tables):
        return rows(
            query(spark, write_dataset(tmp_path, archive_events=records, **tables))
        )

    return run_query


def test_burst_requires_five_distinct_repositories_and_gaps_of_at_most_ten_minutes(run):
    start = datetime(2018, 12, 31, 23, 40)
    scenarios = {
        1: (600, [1, 2, 3, 4, 5]),
        2: (601, [1, 2, 3, 4, 5]),
        3: (1, [1, 2, 3, 4, 4]),
    }
    records = [
        creation(start + timedelta(seconds=gap_seconds * i), repo=repo, actor=actor)
        for actor, (gap_seconds, repos) in scenarios.items()
        for i, repo in enumerate(repos)
    ]
    bursts = run(creators.creation_bursts, records * 2)
    assert bursts == [(1, start, datetime(2019, 1, 1, 0, 20), 5)]


def monthly_creators():
    """Build creation events: actor 1 in Nov (twice) and Dec, 2 in Nov and Jan, 3 only in Jan."""
    months = {
        1: [(2018, 11), (2018, 11), (2018, 12)],
        2: [(2018, 11), (2019, 1)],
        3: [(2019, 1)],
    }
    return [
        creation(datetime(*m, 1), actor=actor)
        for actor, actor_months in months.items()
        for m in actor_months
    ]


def test_growth_is_attributed_to_new_returning_retained_and_churned_creators(run):
    assert run(creators.growth_contributors, monthly_creators()) == [
        (date(2018, 11, 1), 3, 0, 3, 0, 0, 0),
        (date(2018, 12, 1), 1, 3, 0, 0, -1, 1),
        (date(2019, 1, 1), 2, 1, 1, 1, 0, 1),
    ]


def test_cohorts_count_calendar_months_across_year_boundary(run):
    assert run(creators.creator_cohorts, monthly_creators()) == [
        (date(2018, 11, 1), 0, 2, 2, 1.0),
        (date(2018, 11, 1), 1, 1, 2, 0.5),
        (date(2018, 11, 1), 2, 1, 2, 0.5),
        (date(2019, 1, 1), 0, 1, 1, 1.0),
    ]


def test_month_to_date_baseline_uses_full_previous_month_when_shorter(run):
    days = [(2, 2), (2, 28), (3, 1), (3, 2), (3, 31)]
    assert run(
        growth.month_to_date_growth, [creation(datetime(2019, *day)) for day in days]
    ) == [
        (date(2019, 2, 2), 1, 0, 0.0),
        (date(2019, 2, 28), 2, 0, 0.0),
        (date(2019, 3, 1), 1, 0, 0.0),
        (date(2019, 3, 2), 2, 1, 1.0),
        (date(2019, 3, 31), 3, 2, 0.5),
    ]


def test_initially_reported_growth_uses_point_in_time_baseline(run):
    event_and_file_days = [(1, 1), (1, 8), (1, 9), (1, 9), (8, 8), (8, 9), (8, 9)]
    records = [
        creation(datetime(2019, 1, event_day), file_name=f"2019-01-0{file_day}-0.json")
        for event_day, file_day in event_and_file_days
    ]
    assert run(events.late_file_restatement, records) == [
        (date(2019, 1, 1), 1, 0.0, 4, 0.0),
        (date(2019, 1, 8), 1, -0.5, 3, -0.25),
    ]


def test_only_hours_fetched_on_both_days_are_compared(run):
    urls = [
        f"2019-01-{hour}.json.gz" for hour in ("01-0", "01-05", "08-5", "08-5", "08-23")
    ]
    times = [(1, 0), (1, 5), (8, 5), (8, 5, 59, 59), (8, 5, 30), (8, 6), (8, 23)]
    records = [creation(datetime(2019, 1, *time)) for time in times]
    assert run(
        growth.coverage_adjusted_growth, records, saved_urls=list(enumerate(urls))
    ) == [
        (date(2019, 1, 1), 0, 0, 0, 0.0),
        (date(2019, 1, 8), 1, 3, 1, 2.0),
    ]


def test_rolling_activity_windows_span_exactly_7_and_28_days(run):
    activity = [(1, 1), (1, 1), (7, 2), (8, 2), (28, 3), (29, 3)]
    records = [event(datetime(2019, 1, day), repo=repo) for day, repo in activity]
    actual = run(repositories.rolling_active_repositories, records)
    assert [(period.day, *counts) for period, *counts in actual] == [
        (1, 1, 1, 1),
        (7, 1, 2, 2),
        (8, 1, 1, 2),
        (28, 1, 1, 3),
        (29, 1, 1, 2),
    ]


def test_low_volume_hour_is_flagged_only_below_a_quarter_of_seven_sample_baseline(run):
    line_counts = enumerate([8] * 7 + [2, 1], start=1)
    file_names = [
        f"2019-01-0{day}-5.json" for day, n_lines in line_counts for _ in range(n_lines)
    ]
    lines = [(line_id, name, "{}") for line_id, name in enumerate(file_names)]
    actual = run(ingest.thin_archive_hours, archive_lines=lines)
    assert [row[1:] for row in actual] == [(8, None, None)] * 7 + [
        (2, 8.0, False),
        (1, 8.0, True),
    ]
