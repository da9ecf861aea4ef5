"""Unit tests for column expressions."""

from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from sproutline.functions import labels, names, times
from sproutline.functions.json_text import may_contain_word
from sproutline.functions.periods import DAY, MONTH, QUARTER, WEEK, YEAR, growth_rate
from tests.compare import rows
from tests.factory import INVALID_TIMESTAMPS, make_df


@pytest.fixture
def check(spark):
    """Assert that a column function maps the keys of ``cases`` to their values."""

    def assert_cases(column_fn, input_type, cases):
        input_df = make_df(spark, enumerate(cases), f"number int, value {input_type}")
        results = rows(input_df.select("number", column_fn(F.col("value"))))
        assert dict(zip(cases, (result for _, result in results))) == cases

    return assert_cases


def test_event_times_are_converted_to_utc(check):
    check(
        times.event_time,
        "string",
        {
            "2012-02-29T12:00:00Z": datetime(2012, 2, 29, 12),
            "2012-01-31T23:30:00-08:00": datetime(2012, 2, 1, 7, 30),
            "2019-01-01T03:00:00+05:30": datetime(2018, 12, 31, 21, 30),
        },
    )


def test_event_time_returns_null_for_invalid_timestamps(check):
    check(times.event_time, "string", dict.fromkeys(INVALID_TIMESTAMPS))


def test_utc_date_rounds_down_before_and_after_epoch(check):
    check(
        lambda col: times.utc_date(times.event_time(col)),
        "string",
        {
            "1969-12-31T23:59:59Z": date(1969, 12, 31),
            "2019-01-01T00:00:00Z": date(2019, 1, 1),
        },
    )


def test_date_range_prefilter_allows_for_utc_offsets(check):
    check(
        lambda col: times.may_fall_between(col, date(2019, 1, 1), date(2019, 1, 31)),
        "string",
        {
            "2018-12-30T23:59:59-18:00": False,
            "2018-12-31T06:00:00-18:00": True,
            "2019-02-01T17:59:59+18:00": True,
            "2019-02-02T00:00:00+18:00": False,
        },
    )


def test_written_date_ignores_utc_offset(check):
    day = date(2012, 1, 31)
    cases = {
        "2012-01-31T23:30:00-08:00": day,
        "2012-01-31 junk": day,
        "2012-01-31": day,
    }
    check(
        times.written_date,
        "string",
        {**cases, "2012-01-311": None, "2012-02-30T": None},
    )


def test_last_complete_day_uses_utc():
    assert times.last_complete_day(datetime(2019, 2, 3, 0, 15)) == date(2019, 2, 2)
    local_time = datetime(2019, 2, 3, 0, 15, tzinfo=timezone(timedelta(hours=9)))
    assert times.last_complete_day(local_time) == date(2019, 2, 1)


@pytest.mark.parametrize(
    ("grain", "start", "base"),
    [
        (DAY, date(2016, 1, 3), date(2015, 12, 27)),
        (WEEK, date(2015, 12, 28), date(2015, 12, 21)),
        (MONTH, date(2016, 1, 1), date(2015, 12, 1)),
        (QUARTER, date(2016, 1, 1), date(2015, 10, 1)),
        (YEAR, date(2016, 1, 1), date(2015, 1, 1)),
    ],
)
def test_grain_start_and_base_period(check, grain, start, base):
    check(grain.start, "date", {date(2016, 1, 3): start, None: None})
    check(grain.base_period, "date", {start: base})


def test_growth_rate_is_zero_for_null_or_zero_base(check):
    check(
        lambda base: growth_rate(lit(3), base),
        "bigint",
        {2: 0.5, 6: -0.5, 0: 0.0, None: 0.0},
    )


def test_parses_first_hour_from_file_name(check):
    check(
        names.first_hour_named,
        "string",
        {
            "2019-02-02-1.json.gz": datetime(2019, 2, 2, 1),
            "2014-08-19-06.json": datetime(2014, 8, 19, 6),
            "x2011-02-12.json": datetime(2011, 2, 12),
            "2019-02-02-24.json.gz": None,
            "2019-02-02-001.json": None,
            "2019-02-30-1.json.gz": None,
            "": None,
        },
    )


def test_hour_url_round_trips_for_every_hour_of_leap_year(spark):
    hour = times.make_hour_timestamp(lit(date(2016, 1, 1)), F.col("id"))
    hours_df = spark.range(366 * 24).select(hour.alias("h"))
    url = names.hour_url("h", "http://host.example/")
    assert hours_df.filter(~names.parse_url_hour(url).eqNullSafe(F.col("h"))).isEmpty()
    assert (
        hours_df.select(url).take(10)[-1][0]
        == "http://host.example/2016-01-01-9.json.gz"
    )


def test_percent_labels_round_half_to_even(check):
    check(
        labels.percent_label,
        "double",
        {
            0.0: "0.0%",
            0.07: "7.0%",
            0.0625: "6.2%",
            0.1875: "18.8%",
            -1 / 3: "-33.3%",
            -0.0004: "0.0%",
            -0.004: "-0.4%",
            12.5: "1250.0%",
            1e18: "100000000000000000000.0%",
            float("nan"): None,
            float("-inf"): None,
            None: None,
        },
    )


def test_thousands_labels(check):
    check(
        labels.thousands_label,
        "bigint",
        {0: "0", 999: "999", 2**53 + 1: f"{2**53 + 1:,}"},
    )


def test_may_contain_word_rejects_unsupported_characters(spark):
    with pytest.raises(ValueError):
        may_contain_word(F.col("line"), "Pull/Request")
