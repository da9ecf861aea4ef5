"""Track ingested, pending and missing archive hours.

A *ledger* has one ``url`` per fetched file. Entries may be duplicated, out of order or malformed.
Operators reduce them to distinct hours first, so downstream steps are bounded by the time range.
"""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    floor,
    greatest,
    isnotnull,
    lead,
    lit,
    percentile,
    when,
)

from sproutline.functions import names
from sproutline.functions.times import (
    ARCHIVE_START,
    as_utc,
    complete_day_cutoff,
    from_epoch_hour,
    to_epoch_hour,
    hour_of_day,
    make_hour_timestamp,
)
from sproutline.operators.calendar import hour_spine
from sproutline.operators.events import with_column_evaluated_once
from sproutline.operators.files import file_line_counts, check_file_readability


def parse_url_hours(urls: DataFrame) -> DataFrame:
    """Parse ``archive_hour`` from each hourly file URL, keeping duplicates."""
    hours = urls.select(names.parse_url_hour("url").alias("archive_hour"))
    return hours.filter("archive_hour is not null")


def hours_covered_by_ledger(ledger: DataFrame) -> DataFrame:
    """Return the distinct hours covered by a ledger. A daily file covers all 24 hours."""
    return _expand_covered_hours(
        ledger, names.parse_url_hour("url"), names.parse_daily_url_date("url")
    )


def hours_covered_by_files(files: DataFrame) -> DataFrame:
    """Return the distinct hours covered by the files in ``file_name``."""
    file_names = files.select("file_name").distinct()
    return _expand_covered_hours(
        file_names,
        names.file_hour("file_name"),
        names.parse_daily_file_date("file_name"),
    )


def last_ingested_hour(hours: DataFrame, first_day: date = ARCHIVE_START) -> DataFrame:
    """Return one row with the latest ``archive_hour``, or the hour before ``first_day`` if none."""
    latest_hour = coalesce(
        F.max("archive_hour"), make_hour_timestamp(lit(first_day), -1)
    )
    return hours.agg(latest_hour.alias("archive_hour"))


def pending_hours(
    ledger: DataFrame,
    run_time: datetime,
    base_url: str,
    first_day: date = ARCHIVE_START,
) -> DataFrame:
    """Return the hours after the last ingested hour through the end of yesterday, with URLs."""
    next_hour = from_epoch_hour(to_epoch_hour("archive_hour") + 1)
    cutoff = complete_day_cutoff(lit(as_utc(run_time)))
    hours = hour_spine(
        last_ingested_hour(parse_url_hours(ledger), first_day), next_hour, cutoff
    )
    return hours.withColumn("url", names.hour_url("archive_hour", base_url))


def missing_hours(
    covered_hours: DataFrame,
    run_time: datetime,
    base_url: str,
    first_day: date = ARCHIVE_START,
) -> DataFrame:
    """Return the hours from ``first_day`` through yesterday not in ``covered_hours``, with URLs.

    ``is_hole`` flags hours before the high-water mark, which the nightly job will never fetch.
    """
    cutoff = complete_day_cutoff(lit(as_utc(run_time)))
    expected_hours = hour_spine(
        covered_hours.sparkSession.range(1),
        make_hour_timestamp(lit(first_day), 0),
        cutoff,
    )
    is_gap = col("archive_hour") < covered_hours.agg(F.max("archive_hour")).scalar()
    return expected_hours.join(covered_hours, "archive_hour", "left_anti").select(
        "archive_hour",
        names.hour_url("archive_hour", base_url).alias("url"),
        coalesce(is_gap, lit(False)).alias("is_hole"),
    )


def holes(
    ledger_hours: DataFrame, available_hours: DataFrame, first_day: date = ARCHIVE_START
) -> DataFrame:
    """Return the hours missing from the ledger before its high-water mark.

    Checks every hour from ``first_day`` onward, plus any in ``available_hours``.
    """
    high_water_mark = last_ingested_hour(ledger_hours, first_day)
    expected_hours = hour_spine(
        high_water_mark, make_hour_timestamp(lit(first_day), 0), col("archive_hour")
    )
    is_before_latest = (
        col("archive_hour") < ledger_hours.agg(F.max("archive_hour")).scalar()
    )
    return (
        expected_hours.union(available_hours.select("archive_hour"))
        .filter(is_before_latest)
        .subtract(ledger_hours)
    )


def normalize_urls(ledger: DataFrame, base_url: str) -> DataFrame:
    """Replace ``url`` with its hour, object name and canonical URL; all null for an invalid URL."""
    object_name = when(isnotnull("archive_hour"), names.url_object_name("url"))
    return (
        ledger.withColumn("archive_hour", names.first_hour_named("url"))
        .withColumn("object_name", object_name)
        .withColumn("canonical_url", names.object_url("object_name", base_url))
        .drop("url")
    )


def find_outage_ranges(files: DataFrame) -> DataFrame:
    """Find maximal ranges of consecutive missing hours between the first and last covered hour.

    The window is unpartitioned because it has one row per covered hour, at most 8,784 per year.
    """
    covered_hours = hours_covered_by_files(files).select(
        to_epoch_hour("archive_hour").alias("number")
    )
    gaps = covered_hours.select(
        (col("number") + 1).alias("start"),
        lead("number").over(Window.orderBy("number")).alias("stop"),
    ).filter("start < stop")
    start, stop = col("start"), col("stop")
    return gaps.select(
        from_epoch_hour(start).alias("first_hour"),
        from_epoch_hour(stop - 1).alias("last_hour"),
        (stop - start).alias("n_hours"),
        greatest(floor(stop / 24) - ceil(start / 24), lit(0)).alias("n_whole_days"),
    )


def hourly_volumes(
    lines: DataFrame,
    lookback_days: int = 14,
    min_baseline_days: int = 7,
    min_ratio: float = 0.25,
) -> DataFrame:
    """Compare each landed hour's line count with the trailing median for that hour of day.

    The median covers the previous ``lookback_days``. ``is_thin`` flags hours below ``min_ratio``
    times that baseline, and is null when fewer than ``min_baseline_days`` days have data.
    """
    hourly_counts = _group_by_file_hour(file_line_counts(lines)).agg(
        F.sum("n_lines").alias("n_lines")
    )
    lookback_window = (
        Window.partitionBy(hour_of_day("archive_hour"))
        .orderBy(to_epoch_hour("archive_hour"))
        .rangeBetween(-24 * lookback_days, -24)
    )
    has_baseline = count("*").over(lookback_window) >= min_baseline_days
    baseline = when(has_baseline, percentile("n_lines", 0.5).over(lookback_window))
    counts_with_baseline = hourly_counts.withColumn("usual", baseline)
    return counts_with_baseline.withColumn(
        "is_thin", col("n_lines") < min_ratio * col("usual")
    )


def reconcile_with_files(ledger: DataFrame, lines: DataFrame) -> DataFrame:
    """Reconcile ledger entries with landed files, returning counts and a ``status`` per hour."""
    entry_counts = (
        parse_url_hours(ledger)
        .groupBy("archive_hour")
        .agg(count("*").alias("n_entries"))
    )
    file_stats = _group_by_file_hour(check_file_readability(lines)).agg(
        count("*").alias("n_files"),
        F.sum("n_lines").alias("n_lines"),
        bool_or("is_readable").alias("is_readable"),
    )
    status = (
        when(col("n_files") == 0, "not_landed")
        .when(col("n_entries") == 0, "not_listed")
        .when(~col("is_readable"), "unreadable")
        .otherwise("ok")
    )
    return (
        entry_counts.join(file_stats, "archive_hour", "full")
        .fillna(0)
        .select(
            "archive_hour", "n_entries", "n_files", "n_lines", status.alias("status")
        )
    )


def _group_by_file_hour(files: DataFrame) -> GroupedData:
    """Group hourly files by hour, parsing the name once per file instead of once per line."""
    files_with_hour = with_column_evaluated_once(
        files, "archive_hour", names.file_hour("file_name")
    )
    return files_with_hour.filter("archive_hour is not null").groupBy("archive_hour")


def _expand_covered_hours(
    df: DataFrame, hour: Column, daily_file_date: Column
) -> DataFrame:
    ranges = df.select(
        coalesce(hour, make_hour_timestamp(daily_file_date, 0)).alias("first"),
        coalesce(hour, make_hour_timestamp(daily_file_date, 23)).alias("last"),
    )
    return hour_spine(ranges, col("first"), col("last")).distinct()
