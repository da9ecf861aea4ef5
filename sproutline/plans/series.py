"""Building, refreshing, correcting and serving the stored series."""

import functools
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from sproutline.functions.names import file_day
from sproutline.functions.periods import DAY, MONTH, WEEK
from sproutline.jobs import maintenance, series
from sproutline.jobs.dashboard import Dashboard
from sproutline.jobs.datasets import restore_daily_files, restore_lines
from sproutline.operators import serving, stored
from sproutline.operators.growth import count_creations, roll_up, with_growth
from sproutline.plans.defaults import (
    LANDING_URL,
    TARGET_DAY,
    read_refresh_window_lines,
    create_scratch_site,
)
from sproutline.scratch import materialize
from sproutline.site import Site
from sproutline.sources.database import Database
from sproutline.sources.dataset import Dataset


def history_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the stored series from all raw files, and return the daily and monthly tables.

    Returns one row per ``grain`` and ``period``, with ``n`` and ``growth_rate``.
    """
    site = create_scratch_site(spark)
    restore_lines(Dataset(spark, data_dir).lines(), site.landing_dir)
    series.build_history(site)
    return serving.union_grains(
        {grain: site.series(grain).read() for grain in (DAY, MONTH)}
    )


def incremental_refresh(
    spark: SparkSession, data_dir: str, target_day: date = TARGET_DAY
) -> DataFrame:
    """Incrementally refresh the stored daily series through the target day from recent files.

    Returns one row per ``period``, with its updated or existing ``n`` and a recomputed
    ``growth_rate``.
    """
    data = Dataset(spark, data_dir)
    site = _create_site_with_daily_series(data)
    restore_daily_files(read_refresh_window_lines(data, target_day), site.landing_dir)
    series.refresh(site, target_day)
    return site.series(DAY).read()


def history_then_present(
    spark: SparkSession,
    data_dir: str,
    target_day: date = TARGET_DAY,
    first_new_file: str = "2018-12",
) -> DataFrame:
    """Run ``history`` mode on the older files, then ``present`` mode on all files.

    Returns the monthly table: ``period``, ``n`` and ``growth_rate``. Files count as older if their
    names sort before ``first_new_file``.
    """
    site = create_scratch_site(spark)
    lines = Dataset(spark, data_dir).lines()
    is_old = col("file_name") < first_new_file
    restore_daily_files(lines.filter(is_old), site.landing_dir)
    series.run(site, "history")
    restore_daily_files(lines.filter(~is_old), site.landing_dir)
    series.run(site, "present", target_day)
    return site.series(MONTH).read()


def catch_up_runs(
    spark: SparkSession,
    data_dir: str,
    last_old_day: date = date(2018, 11, 30),
    target_days: str = "2019-01-08,2019-01-09,2019-02-02",
) -> DataFrame:
    """Catch up after downtime with incremental runs that each match a full recomputation.

    History is built from the files through ``last_old_day``. Before each run, files through the
    day after its target are added to the landing directory. Returns a snapshot of the daily table
    after each run, up to its ``target_day``: ``period``, ``n`` and ``growth_rate``.
    """
    site = create_scratch_site(spark)
    lines = Dataset(spark, data_dir).lines()
    day = file_day("file_name")
    restore_daily_files(lines.filter(day <= last_old_day), site.landing_dir)
    series.build_history(site)

    snapshots, last_ingested_day = [], last_old_day
    for target_day in sorted(map(date.fromisoformat, target_days.split(","))):
        is_new = (day > last_ingested_day) & (day <= target_day + series.MARGIN)
        restore_daily_files(lines.filter(is_new), site.landing_dir)
        last_ingested_day = max(last_ingested_day, target_day + series.MARGIN)
        maintenance.catch_up(site, target_day)
        daily = site.series(DAY).read().filter(col("period") <= target_day)
        snapshots.append(daily.select(lit(target_day).alias("target_day"), "*"))
    return functools.reduce(DataFrame.unionByName, snapshots)


def refresh_dashboard_database(
    spark: SparkSession, data_dir: str, target_day: date = TARGET_DAY
) -> DataFrame:
    """Refresh the dashboard database from recent files, resuming from its daily table.

    Uses the database configured by ``spark.sproutline.jdbc.*``; if unset, a local session falls
    back to an in-memory database. Three ``rehearsal_*`` tables are first overwritten with the
    stored series. Returns their union: ``grain``, ``period``, ``n`` and ``growth_rate``.
    """
    data = Dataset(spark, data_dir)
    site = create_scratch_site(spark)
    grains = (DAY, WEEK, MONTH)
    dashboard = Dashboard(
        Database.from_settings(spark) or Database.in_memory(spark), "rehearsal_"
    )
    for grain in grains:
        dashboard.replace(data.series(grain), grain)
    restore_daily_files(read_refresh_window_lines(data, target_day), site.landing_dir)
    series.refresh_dashboard(site, dashboard, target_day)
    return serving.union_grains({grain: dashboard.read(grain) for grain in grains})


def pending_day_globs(
    spark: SparkSession,
    data_dir: str,
    target_day: date = TARGET_DAY,
    landing: str = LANDING_URL,
) -> DataFrame:
    """Write the input manifest for the next refresh: one path glob per day to process.

    Returns each ``period`` from the last stored day through the target, with its ``path_glob``.
    """
    site = _create_site_with_daily_series(Dataset(spark, data_dir), landing=landing)
    return series.plan_refresh(site, target_day)


def processed_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which days with files have a stored count, and where a refresh for each would resume.

    Returns one row per file name date prefix (``period``), with ``n_files``, ``is_processed`` and
    ``last_processed_day``.
    """
    data = Dataset(spark, data_dir)
    return stored.file_day_progress(data.lines(), data.series(DAY))


def repair_stored_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the daily table and recompute stale growth rates.

    Returns each repaired ``period`` with its new ``n`` and ``growth_rate``, its original row count
    ``n_stored``, and the ``reason``: repeated or rate.
    """
    return maintenance.repair_series(
        _create_site_with_daily_series(Dataset(spark, data_dir)).series(DAY)
    )


def backfill_missing_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill gaps in the daily table from the events.

    Returns each changed ``period`` with its new ``n`` and ``growth_rate``. The ``reason`` is
    filled, or rerated for a day whose baseline was backfilled.
    """
    data = Dataset(spark, data_dir)
    return maintenance.backfill_gaps(
        _create_site_with_daily_series(data).series(DAY), data.events()
    )


def merge_late_creations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge late-arriving creation events into the daily table's closed days.

    Returns each changed ``period`` with ``n_added`` and its new ``n`` and ``growth_rate``. If only
    a day's baseline changed, its count stays the same.
    """
    data = Dataset(spark, data_dir)
    return maintenance.merge_late(
        _create_site_with_daily_series(data).series(DAY), data.events()
    )


def audit_stored_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the stored daily counts against the events, to decide whether to rebuild history.

    Each ``period`` has ``n_stored``, ``n_counted`` and a ``status``: equal, different, not_stored
    or not_in_archive.
    """
    data = Dataset(spark, data_dir)
    return stored.audit_counts(data.series(DAY), count_creations(data.events()))


def reconcile_stored_grains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the stored weekly and monthly counts with rollups of the daily table.

    Each ``grain`` and ``period`` has the number of stored days ``n_days``, their total
    ``n_from_days``, the coarser table's ``n_stored``, and the ``difference``.
    """
    data = Dataset(spark, data_dir)
    stored_rollups = {grain: data.series(grain) for grain in (WEEK, MONTH)}
    return stored.reconcile_grains(data.series(DAY), stored_rollups)


def publish_series_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the stored series into a database, append new days and overwrite the monthly table.

    Modifies the ``daily`` and ``monthly`` tables in the database configured by
    ``spark.sproutline.jdbc.*``; if unset, a local session falls back to an in-memory database.

    Returns every row of both tables, as ``table_name``, ``period``, ``n`` and ``growth_rate``.
    """
    data = Dataset(spark, data_dir)
    database = Database.from_settings(spark) or Database.in_memory(spark)
    database.replace(data.series(DAY), "daily")
    database.replace(data.series(MONTH), "monthly")

    daily_counts = materialize(count_creations(data.events()), "daily-counts")
    database.append(with_growth(daily_counts), "daily")
    database.replace(with_growth(roll_up(daily_counts, MONTH), MONTH), "monthly")
    daily, monthly = (
        database.read(table_name).select(lit(table_name).alias("table_name"), "*")
        for table_name in ("daily", "monthly")
    )
    return daily.unionByName(monthly)


def serving_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the three stored series for charting: oldest first, with percentage labels.

    Every dated stored row has its ``grain``, its ``position`` on the axis, ``period``, ``n``, and
    its stored growth rate as a ``label`` such as 6.2%.
    """
    data = Dataset(spark, data_dir)
    return serving.build_chart_feed(
        {grain: data.series(grain) for grain in (DAY, WEEK, MONTH)}
    )


def latest_day_headline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Get the dashboard's headline metric: repositories created on the latest stored day.

    Returns at most one row: the ``period``, its maximum stored count ``n``, and a ``label`` such as
    23,607.
    """
    return serving.headline(Dataset(spark, data_dir).series(DAY))


def _create_site_with_daily_series(data: Dataset, **settings) -> Site:
    site = create_scratch_site(data.spark, **settings)
    site.series(DAY).replace(data.series(DAY))
    return site
