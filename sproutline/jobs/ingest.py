"""Ingestion of new hourly files into the landing zone, and the nightly job that runs it."""

import logging
from collections.abc import Sequence
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    expr,
    lit,
    monotonically_increasing_id,
    when,
)

from sproutline.functions import names
from sproutline.functions.times import last_complete_day
from sproutline.jobs import maintenance, series
from sproutline.operators import ledger
from sproutline.operators.files import file_line_counts
from sproutline.scratch import materialize_with_count
from sproutline.site import Site
from sproutline.sources import archive, gzip_files, lists

_LOG = logging.getLogger(__name__)


def read_ledger(site: Site) -> DataFrame:
    """Return the URLs of the ingested hours."""
    return lists.read_list(site.spark, site.ledger_dir, "url")


def plan_new_hours(site: Site, run_time: datetime) -> DataFrame:
    """Replace the pending list with the hours after the last ingested one, through yesterday."""
    hours = ledger.pending_hours(
        read_ledger(site), run_time, site.base_url, site.first_day
    )
    lists.replace_list(hours, site.pending_list, "url", order_by="archive_hour")
    return hours


def plan_missing_hours(site: Site, run_time: datetime) -> DataFrame:
    """Replace the pending list with every hour missing from the ledger, including past gaps."""
    covered = ledger.hours_covered_by_ledger(read_ledger(site))
    hours = ledger.missing_hours(covered, run_time, site.base_url, site.first_day)
    lists.replace_list(hours, site.pending_list, "url", order_by="archive_hour")
    return hours


def ingest_pending_hours(site: Site, download: bool = False) -> DataFrame:
    """Decompress the pending hours into the landing zone, update the ledger and clear the list.

    Files are read from the site's source folders or, with ``download``, from its base URL.
    The job is safe to rerun after an interruption: an hour is added to the ledger only after its
    files are written, and files that were written but not recorded are not ingested again.

    Returns each pending ``archive_hour`` with its ``status``: ``landed``, ``skipped`` if it was
    already in the ledger, or ``missing`` if there is no valid file for it.
    """
    pending = ledger.parse_url_hours(
        lists.read_list(site.spark, site.pending_list, "url")
    ).distinct()
    recorded = (
        ledger.parse_url_hours(read_ledger(site))
        .distinct()
        .withColumn("known", lit(True))
    )
    statuses = _ingest_hours(
        site, pending.join(recorded, "archive_hour", "left"), download
    )
    _append_to_ledger(site, statuses)
    lists.clear_list(site.spark, site.pending_list)
    return statuses


def repair_holes(site: Site, download: bool = False) -> DataFrame:
    """Backfill past hours missing from the ledger and add their creation events to the series.

    Only the files for those hours are read, and an hour without a file remains a gap. The ledger
    is written last, so a rerun after an interruption finds the same gaps; receipts prevent double
    counting. Returns the days that changed.
    """
    recorded = ledger.parse_url_hours(read_ledger(site))
    gaps = ledger.holes(recorded, _list_source_files(site), site.first_day)
    statuses = _ingest_hours(
        site, gaps.withColumn("known", lit(None).cast("boolean")), download
    )
    changes = maintenance.merge_skipped_files(site, _list_landed_files(site, statuses))
    _append_to_ledger(site, statuses)
    return changes


def record_landed_hours(site: Site, files: DataFrame) -> None:
    """Add the unrecorded hours of landed files to the ledger, e.g. after a manual copy.

    A daily file is recorded as its 24 hours, which would otherwise be ingested and counted again.
    """
    hours = ledger.hours_covered_by_files(files)
    unrecorded = hours.join(
        ledger.parse_url_hours(read_ledger(site)), "archive_hour", "left_anti"
    )
    entries = unrecorded.withColumn(
        "url", names.hour_url("archive_hour", site.base_url)
    )
    lists.append_to_list(entries, site.ledger_dir, "url", order_by="archive_hour")


def build_ingest_report(site: Site, statuses: DataFrame) -> DataFrame:
    """Add landed line counts, read from storage, to the result of :func:`ingest_pending_hours`."""
    hour = names.file_hour("file_name").alias("archive_hour")
    file_counts = file_line_counts(
        archive.read_listed(_list_landed_files(site, statuses))
    )
    hourly_counts = file_counts.groupBy(hour).agg(F.sum("n_lines").alias("n_lines"))
    return statuses.join(hourly_counts, "archive_hour", "left").select(
        "archive_hour",
        names.hour_object_name("archive_hour").alias("object_name"),
        "status",
        coalesce("n_lines", lit(0)).alias("n_lines"),
        "ledger_url",
    )


def nightly(
    site: Site, run_time: datetime, download: bool = False, merge_late: bool = False
) -> DataFrame:
    """Plan and ingest the new hours, then refresh the series through yesterday.

    With ``merge_late``, all other ingested creation events missing from the series are added too,
    so that the series matches a full recount.

    A failing stage raises, so downstream stages do not run. Each stage reads its input from
    storage, so rerunning the job recovers from any interruption. Returns the recounted days.
    """
    plan_new_hours(site, run_time)
    ingest_pending_hours(site, download)
    update_series = maintenance.catch_up if merge_late else series.refresh
    return update_series(site, last_complete_day(run_time))


def _ingest_hours(site: Site, hours: DataFrame, download: bool) -> DataFrame:
    """Ingest each ``archive_hour`` that is not ``known``, and add ``status`` and ``ledger_url``.

    The result is materialized because the lists it is derived from are about to change.
    """
    new_hours = hours.filter("known is null").select("archive_hour")
    complete = (
        _download_hours(site, new_hours)
        if download
        else _ingest_from_source(site, new_hours)
    )
    complete_flags = complete.select(
        "archive_hour", lit(True).alias("is_whole")
    ).distinct()
    status = expr(
        "case when known then 'skipped' when is_whole then 'landed' else 'missing' end"
    )
    url = when(status == "landed", names.hour_url("archive_hour", site.base_url))
    statuses, n_missing = materialize_with_count(
        hours.join(complete_flags, "archive_hour", "left").select(
            "archive_hour", status.alias("status"), url.alias("ledger_url")
        ),
        "landing-outcome",
        where="status = 'missing'",
    )
    if n_missing:
        _LOG.warning("No intact file was found for %d pending hours", n_missing)
    return statuses


def _ingest_from_source(site: Site, hours: DataFrame) -> DataFrame:
    """Copy the hours' files not yet in the landing zone, and return the complete hours."""
    source_files = _list_source_files(site).join(hours, "archive_hour", "left_semi")
    new_files = source_files.join(
        _list_hourly_files(site, site.landing_dir),
        ["file_name", "part_start"],
        "left_anti",
    )
    corrupt_paths = gzip_files.copy_valid_files(
        archive.paths_of(new_files),
        read=partial(archive.read_paths, site.spark),
        copy=partial(archive.copy_decompressed, site.spark, folder=site.landing_dir),
    )
    all_valid = bool_and(~col("path").isin(corrupt_paths)).alias("is_sound")
    return source_files.groupBy("archive_hour").agg(all_valid).filter("is_sound")


def _download_hours(site: Site, hours: DataFrame) -> DataFrame:
    """Download hours not yet in the landing zone. Files already there are always complete."""

    def copy_to_landing(urls: Sequence[str]) -> None:
        order_cols = {"part_start": lit(0), "line_id": monotonically_increasing_id()}
        archive.write_parts(fetch(urls).withColumns(order_cols), site.landing_dir)

    fetch = partial(gzip_files.download_lines, site.spark)
    missing_hours = hours.join(
        _list_hourly_files(site, site.landing_dir), "archive_hour", "left_anti"
    )
    urls = missing_hours.select(
        names.hour_url("archive_hour", site.base_url).alias("path")
    )
    gzip_files.copy_valid_files(archive.paths_of(urls), fetch, copy_to_landing)
    return _list_hourly_files(site, site.landing_dir)


def _append_to_ledger(site: Site, statuses: DataFrame) -> None:
    entries = statuses.filter("status = 'landed'")
    lists.append_to_list(
        entries, site.ledger_dir, "ledger_url", order_by="archive_hour"
    )


def _list_source_files(site: Site) -> DataFrame:
    """List each hour's gzip files from the first folder that has any: source, then mirrors."""
    folders = enumerate([site.source_dir, *site.mirrors])
    listings = (
        _list_hourly_files(site, folder).withColumn("rank", lit(rank))
        for rank, folder in folders
    )
    candidates = reduce(DataFrame.unionByName, listings).filter(
        col("path").endswith(".gz")
    )
    min_rank = F.min("rank").over(Window.partitionBy("archive_hour"))
    return candidates.withColumn("first", min_rank).filter("rank = first")


def _list_landed_files(site: Site, statuses: DataFrame) -> DataFrame:
    landed = statuses.filter("status = 'landed'")
    return _list_hourly_files(site, site.landing_dir).join(
        landed, "archive_hour", "left_semi"
    )


def _list_hourly_files(site: Site, folder: str) -> DataFrame:
    """List the hourly files in a folder, each with its ``archive_hour``."""
    files = archive.list_files(site.spark, folder)
    return files.withColumn("archive_hour", names.file_hour("file_name")).dropna()
