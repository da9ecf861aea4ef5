"""Update and validate stored series.

A stored series may contain duplicate periods appended by reruns. The maximum count is used in that
case, since a run can only undercount. Updating one day's count also changes the growth rate of the
day a week later, so counts are merged before rates are computed.
"""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    collect_set,
    count,
    expr,
    inline,
    isnotnull,
    isnull,
    lit,
    when,
)

from sproutline.functions import names
from sproutline.functions.periods import DAY, Grain
from sproutline.functions.times import ARCHIVE_START
from sproutline.operators.calendar import day_spine
from sproutline.operators.growth import base_period_value, with_growth

# A stored rate is stale if it differs from the recomputed rate by more than this tolerance.
RATE_TOLERANCE = 1e-9


def max_count_per_period(stored: DataFrame) -> DataFrame:
    """Deduplicate a stored series to one ``period, n`` row per period, keeping the maximum."""
    return stored.groupBy("period").agg(F.max("n").alias("n"))


def last_processed_day(
    stored: DataFrame, target_day: date, first_day: date = ARCHIVE_START
) -> DataFrame:
    """Return one row with the last stored ``period`` through ``target_day``, else ``first_day``."""
    through_target = stored.filter(col("period") <= lit(target_day))
    return through_target.agg(coalesce(F.max("period"), lit(first_day)).alias("period"))


def pending_days(
    stored: DataFrame, target_day: date, folder: str, first_day: date = ARCHIVE_START
) -> DataFrame:
    """Return the days a refresh must count, each with the ``path_glob`` of its files in ``folder``.

    The last stored day is included because it may have been counted before it was complete.
    """
    start = last_processed_day(stored, target_day, first_day)
    days = day_spine(start, col("period"), lit(target_day))
    return days.withColumn("path_glob", names.day_glob(col("period"), folder))


def file_day_progress(files: DataFrame, stored: DataFrame) -> DataFrame:
    """Report whether each day with files is stored, and the latest stored day on or before it.

    The running maximum covers only one row per calendar day, so its window needs no partitioning.
    """
    daily_file_counts = (
        files.select("file_name")
        .distinct()
        .groupBy(names.file_day("file_name").alias("period"))
        .agg(count("*").alias("n"))
    )
    is_stored = isnotnull("n_stored")
    latest_stored = F.max(when(is_stored, col("period"))).over(Window.orderBy("period"))
    progress = _join_stored_and_new_counts(stored, daily_file_counts).select(
        "period",
        col("n_new").alias("n_files"),
        is_stored.alias("is_processed"),
        latest_stored.alias("last_processed_day"),
    )
    return progress.filter("period is not null and n_files is not null")


def upsert_counts(stored: DataFrame, new_counts: DataFrame) -> DataFrame:
    """Upsert ``new_counts`` into the stored counts, keyed by period."""
    return _join_stored_and_new_counts(stored, new_counts).select(
        "period", coalesce("n_new", "n_stored").alias("n")
    )


def upsert(stored: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert ``updates`` into the stored series, replacing all rows with a matching period."""
    changed_periods = updates.select(col("period").alias("changed_period"))
    unchanged = stored.join(
        changed_periods, expr("period <=> changed_period"), "left_anti"
    )
    return unchanged.unionByName(updates.select(*stored.columns))


def repair(stored: DataFrame) -> DataFrame:
    """Deduplicate a daily series and recompute its growth rates.

    ``n_stored`` is the number of stored rows for the day. ``reason`` is ``repeated`` for a
    duplicated day, ``rate`` for a stale rate, and null for an unchanged day.
    """
    deduplicated = stored.groupBy("period").agg(
        F.max("n").alias("n"),
        count("*").alias("n_stored"),
        F.max("growth_rate").alias("stored_rate"),
    )
    rate_matches = F.abs(col("stored_rate") - col("growth_rate")) <= RATE_TOLERANCE
    reason = (
        when(col("n_stored") > 1, "repeated").when(rate_matches, None).otherwise("rate")
    )
    recomputed = with_growth(deduplicated)
    return recomputed.select(
        "period", "n", "growth_rate", "n_stored", reason.alias("reason")
    )


def is_hole(stored: DataFrame) -> Column:
    """Check whether a row's ``period`` is a gap: within the stored date range but not stored."""
    first_day, last_day, stored_days = (
        stored.agg(agg_fn("period")).scalar() for agg_fn in (F.min, F.max, collect_set)
    )
    return col("period").between(first_day, last_day) & ~array_contains(
        stored_days, col("period")
    )


def fill_holes(stored: DataFrame, new_counts: DataFrame) -> DataFrame:
    """Backfill gaps in a stored series from ``new_counts`` and return the changed rows.

    ``reason`` is ``filled`` for a backfilled day and ``rerated`` for the stored day a week later.
    """
    first_day, last_day = (
        stored.agg(agg_fn("period")).scalar() for agg_fn in (F.min, F.max)
    )
    daily_counts = (
        _join_stored_and_new_counts(stored, new_counts)
        .filter(col("period").between(first_day, last_day))
        .selectExpr(
            "period", "coalesce(n_stored, n_new) as n", "n_stored is null as is_filled"
        )
    )
    reason = when(col("is_filled"), "filled").when(
        base_period_value("is_filled", DAY), "rerated"
    )
    changes = with_growth(daily_counts).select(
        "period", "n", "growth_rate", reason.alias("reason")
    )
    return changes.filter("reason is not null")


def is_from_later_file(stored: DataFrame) -> Column:
    """Check whether a row's ``file_name`` is dated after the last stored day. Never null."""
    return (
        names.file_day("file_name") > stored.agg(F.max("period")).scalar()
    ).eqNullSafe(True)


def add_counts(stored: DataFrame, increments: DataFrame) -> DataFrame:
    """Add ``increments`` to the counts of a stored daily series and return the changed rows.

    These are the days with a positive ``n_added`` and the days that use one as their base period.
    """
    daily_counts = _join_stored_and_new_counts(stored, increments).fillna(
        0, ["n_stored", "n_new"]
    )
    updated_counts = daily_counts.selectExpr(
        "period", "n_new as n_added", "n_stored + n_new as n"
    )
    return (
        with_growth(updated_counts)
        .withColumn("added_to_base", base_period_value("n_added", DAY))
        .filter("n_added > 0 or added_to_base > 0")
        .drop("added_to_base")
    )


def audit_counts(stored: DataFrame, recounts: DataFrame) -> DataFrame:
    """Compare each period's stored count with a recount and report the result as ``status``."""
    status = (
        when(isnull("n_stored"), "not_stored")
        .when(isnull("n_new"), "not_in_archive")
        .when(col("n_stored") == col("n_new"), "equal")
        .otherwise("different")
    )
    return _join_stored_and_new_counts(stored, recounts).select(
        "period", "n_stored", col("n_new").alias("n_counted"), status.alias("status")
    )


def reconcile_grains(daily: DataFrame, rollups: Mapping[Grain, DataFrame]) -> DataFrame:
    """Compare the sums of a stored daily series with the stored series at coarser grains."""
    daily_counts = max_count_per_period(daily.dropna(subset=["period", "n"]))
    period_keys = [grain.named_start(col("period")) for grain in rollups]
    combined = daily_counts.select(
        inline(array(*period_keys)), col("n").alias("n_of_day")
    )
    for period_key, series in zip(period_keys, rollups.values()):
        stored = series.dropna(subset=["period", "n"]).select(
            inline(array(period_key)), "n"
        )
        combined = combined.unionByName(stored, allowMissingColumns=True)
    comparison = combined.groupBy("grain", "period").agg(
        count("n_of_day").alias("n_days"),
        F.sum("n_of_day").alias("n_from_days"),
        F.max("n").alias("n_stored"),
    )
    return comparison.withColumn("difference", col("n_stored") - col("n_from_days"))


def _join_stored_and_new_counts(stored: DataFrame, new_counts: DataFrame) -> DataFrame:
    """Return each period's maximum stored count and summed new count. Either may be null."""
    combined = stored.selectExpr("period", "n as n_stored").unionByName(
        new_counts.selectExpr("period", "n as n_new"), allowMissingColumns=True
    )
    return combined.groupBy("period").agg(
        F.max("n_stored").alias("n_stored"), F.sum("n_new").alias("n_new")
    )
