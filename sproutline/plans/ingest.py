"""Ingestion of hourly archive files and validation of the ingestion ledger."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, zeroifnull

from sproutline.functions.names import file_hour
from sproutline.functions.periods import DAY
from sproutline.functions.times import last_complete_day
from sproutline.jobs import ingest, series
from sproutline.jobs.datasets import (
    restore_daily_files,
    restore_files,
    restore_ledger,
    restore_lines,
)
from sproutline.operators import ledger
from sproutline.operators.joins import join_small_lookup
from sproutline.plans.defaults import (
    RUN_TIME,
    read_refresh_window_lines,
    create_scratch_site,
)
from sproutline.site import BASE_URL, Site
from sproutline.sources import lists
from sproutline.sources.dataset import Dataset


def pending_archive_hours(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Write the list of files to fetch: those after the last ingested hour, through yesterday.

    Returns each ``archive_hour`` with its ``url``.
    """
    return ingest.plan_new_hours(
        _create_site_with_ledger(Dataset(spark, data_dir)), run_time
    )


def missing_archive_hours(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Write the list of all files missing from the ledger, so that gaps are backfilled too.

    Returns each ``archive_hour`` with its ``url`` and ``is_hole``, which is true if a later hour
    has been ingested.
    """
    return ingest.plan_missing_hours(
        _create_site_with_ledger(Dataset(spark, data_dir)), run_time
    )


def land_gzip_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the gzip files on the pending list and report the status of each hour.

    Each ``archive_hour`` has its ``object_name`` and a ``status``: landed, skipped or missing.
    Landed hours also have ``n_lines``, read back from storage, and the recorded ``ledger_url``.
    """
    data = Dataset(spark, data_dir)
    site = _create_site_with_ledger(data)
    lists.replace_list(
        data.table("coming_urls"), site.pending_list, "url", order_by="line_no"
    )
    pending_hours = ledger.parse_url_hours(data.table("coming_urls"))
    restore_files(
        _filter_lines_by_hours(data.lines(), pending_hours), site.source_dir, gzip=True
    )
    return ingest.build_ingest_report(site, ingest.ingest_pending_hours(site))


def nightly_run(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Run the nightly pipeline: list new hours, ingest them and refresh the series.

    Before the run, files for the new hours are staged in the source directory, and recent files
    already in the ledger are restored to the landing directory.

    Returns each recomputed ``period`` with its updated ``n`` and ``growth_rate`` from the daily
    table.
    """
    data = Dataset(spark, data_dir)
    site = _create_site_with_ledger(data)
    site.series(DAY).replace(data.series(DAY))
    new_hours = ledger.pending_hours(data.ledger(), run_time, site.base_url)
    restore_files(
        _filter_lines_by_hours(data.lines(), new_hours), site.source_dir, gzip=True
    )
    recent_lines = read_refresh_window_lines(data, last_complete_day(run_time))
    restore_daily_files(
        _filter_lines_by_hours(recent_lines, ledger.parse_url_hours(data.ledger())),
        site.landing_dir,
    )
    recomputed_days = ingest.nightly(site, run_time)
    return site.series(DAY).read().join(recomputed_days, "period", "left_semi")


def repair_archive_holes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill past hours missing from the ledger and update the series incrementally.

    The series is first built without the files for those hours. Returns the full repaired daily
    table: ``period``, ``n``, ``n_added`` (the backfilled count) and ``growth_rate``.
    """
    data = Dataset(spark, data_dir)
    site = _create_site_with_ledger(data)
    file_hours = (
        data.lines().select("file_name").distinct().select(_file_hour()).dropna()
    )
    unlisted_hours = file_hours.subtract(ledger.parse_url_hours(data.ledger()))
    restore_lines(
        _filter_lines_by_hours(data.lines(), unlisted_hours, "left_anti"),
        site.landing_dir,
    )
    restore_files(
        _filter_lines_by_hours(data.lines(), unlisted_hours), site.source_dir, gzip=True
    )
    series.build_history(site)

    added_counts = ingest.repair_holes(site).selectExpr(
        "period as changed_period", "n_added"
    )
    daily = (
        site.series(DAY)
        .read()
        .join(added_counts, expr("period <=> changed_period"), "left")
    )
    return daily.select(
        "period", "n", zeroifnull("n_added").alias("n_added"), "growth_rate"
    )


def normalize_ledger(
    spark: SparkSession, data_dir: str, base_url: str = BASE_URL
) -> DataFrame:
    """Parse each ledger entry into its hour, object name and canonical URL.

    Returns one row per ``line_no``, with ``archive_hour``, ``object_name`` and ``canonical_url``.
    These are null for malformed entries.
    """
    return ledger.normalize_urls(Dataset(spark, data_dir).ledger(), base_url)


def archive_outage_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find time ranges with no archive files, where the series undercount.

    Each range has its ``first_hour`` and ``last_hour``, its length ``n_hours``, and the number of
    full days it covers, ``n_whole_days``.
    """
    return ledger.find_outage_ranges(Dataset(spark, data_dir).lines())


def thin_archive_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare hourly line counts with a baseline to detect truncated files.

    Each ``archive_hour`` has ``n_lines``, the two-week median for that hour of day (``usual``),
    and ``is_thin``, which is true if the count is below 25% of the median.
    """
    return ledger.hourly_volumes(Dataset(spark, data_dir).lines())


def reconcile_ledger_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the ledger with the files to find failed transfers recorded as successful.

    Each ``archive_hour`` has ``n_entries`` in the ledger, ``n_files`` and ``n_lines`` in the
    archive, and a ``status``: ok, not_landed, not_listed or unreadable.
    """
    data = Dataset(spark, data_dir)
    return ledger.reconcile_with_files(data.ledger(), data.lines())


def _create_site_with_ledger(data: Dataset) -> Site:
    site = create_scratch_site(data.spark)
    restore_ledger(data.ledger(), site)
    return site


def _file_hour() -> Column:
    return file_hour("file_name").alias("archive_hour")


def _filter_lines_by_hours(
    lines: DataFrame, hours: DataFrame, how: str = "left_semi"
) -> DataFrame:
    """Keep lines from the files for the given hours, or exclude them with ``left_anti``."""
    distinct_hours = hours.select("archive_hour").distinct()
    return join_small_lookup(
        lines.select("*", _file_hour()),
        distinct_hours,
        ["archive_hour"],
        ["line_id"],
        how,
    )
