"""Plans that run each streaming job until all available input in a dataset is processed."""

from pyspark.sql import DataFrame, SparkSession

from sproutline.functions.periods import DAY, MONTH, WEEK
from sproutline.jobs.datasets import restore_ledger, restore_lines
from sproutline.operators.files import split_into_file_batches
from sproutline.operators.serving import union_grains
from sproutline.plans.defaults import create_scratch_site
from sproutline.sources.dataset import Dataset
from sproutline.streaming import arrivals, first_push, series


def stream_new_files(spark: SparkSession, data_dir: str, n_runs: int = 2) -> DataFrame:
    """Ingest creation events from raw files over several runs, each reading only new files.

    Returns the output table: each creation's ``id``, ``created_time`` and ``repo_id``.
    """
    site = create_scratch_site(spark)
    for batch_df in split_into_file_batches(Dataset(spark, data_dir).lines(), n_runs):
        restore_lines(batch_df, site.landing_dir)
        arrivals.append_new_creations(site)
    return arrivals.streamed_creations(site)


def stream_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count creations per day, including arbitrarily late events.

    Returns the output table: each ``period`` with its count ``n``.
    """
    site = create_scratch_site(spark)
    series.keep_daily_counts(site, Dataset(spark, data_dir).stream("archive_events"))
    return series.get_output_table(site, "daily_counts").read()


def stream_latest_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the dashboard's headline metric from the event stream.

    Returns at most one row: the latest ``period``, its count ``n`` and a formatted ``label``.
    """
    site = create_scratch_site(spark)
    series.keep_headline(site, Dataset(spark, data_dir).stream("archive_events"))
    return series.get_output_table(site, "headline").read()


def stream_growth_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the stored daily, weekly and monthly series from a stream of raw lines.

    Returns one row per ``grain`` and ``period``, with ``n`` and ``growth_rate``.
    """
    site = create_scratch_site(spark)
    series.keep_growth_series(site, Dataset(spark, data_dir).stream("archive_lines"))
    return union_grains(
        {grain: site.series(grain).read() for grain in (DAY, WEEK, MONTH)}
    )


def stream_distinct_creations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count creations per hour, deduplicating redelivered events by id and timestamp.

    Returns one row per ``event_hour``, with its count ``n``.
    """
    site = create_scratch_site(spark)
    series.keep_distinct_hourly_counts(
        site, Dataset(spark, data_dir).stream("archive_events")
    )
    return series.get_output_table(site, "hourly_counts").read()


def stream_sliding_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events by type over seven-day sliding windows to smooth out weekly seasonality.

    Returns the count ``n`` per ``type`` and window (``first_day`` through ``last_day``).
    """
    site = create_scratch_site(spark)
    series.keep_sliding_activity(
        site, Dataset(spark, data_dir).stream("archive_events")
    )
    return series.get_output_table(site, "sliding_activity").read()


def stream_first_push(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find repositories in the event stream that receive a push within an hour of creation.

    Returns ``first_push_time`` and ``wait_seconds`` per ``repo_id`` and ``created_time``.
    """
    site = create_scratch_site(spark)
    first_push.match_first_pushes(
        site, Dataset(spark, data_dir).stream("archive_events")
    )
    return first_push.first_pushes(site)


def stream_day_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the ledger to track which days have all 24 hours and are ready for aggregation.

    Returns one row per ``period``, with ``n_hours``, ``is_complete`` and ``missing_hours``
    (a comma-separated string such as ``2,9,10``).
    """
    site = create_scratch_site(spark)
    restore_ledger(Dataset(spark, data_dir).ledger(), site)
    arrivals.keep_day_completeness(site)
    return arrivals.day_completeness(site).read()
