"""Maintenance jobs that correct the stored daily series. Each returns the days it changed.

After a job that takes only the daily table, call :func:`sproutline.jobs.series.rebuild_from_days`
to update the weekly and monthly rollups. Jobs that take a site do this automatically.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit

from sproutline.functions.events import is_creation
from sproutline.functions.periods import DAY
from sproutline.jobs import series
from sproutline.operators import receipts, stored
from sproutline.operators.events import with_event_time
from sproutline.scratch import materialize, materialize_with_count
from sproutline.site import Site
from sproutline.sources import archive
from sproutline.sources.tables import VersionedTable


def repair_series(daily: VersionedTable) -> DataFrame:
    """Deduplicate the series to one row per day and recompute stale growth rates."""
    repaired = stored.repair(daily.read())
    daily.replace(repaired.select("period", "n", "growth_rate"))
    return repaired.filter("reason is not null")


def backfill_gaps(daily: VersionedTable, events: DataFrame) -> DataFrame:
    """Backfill gaps in the series from ``events`` and recompute the growth rate after each gap."""
    existing = daily.read()
    adopted_through = series.adopted_through(daily)
    recorded = receipts.record_read_files(
        daily.receipts(), _build_receipt_contents(events), adopted_through
    )
    updated_receipts = materialize(
        receipts.apply_recount(recorded, stored.is_hole(existing)), "receipts"
    )
    changes = stored.fill_holes(existing, receipts.get_recounted_days(updated_receipts))
    metadata = daily.notes() | {"adopted_through": adopted_through}
    daily.replace(stored.upsert(existing, changes), updated_receipts, metadata)
    return changes


def merge_late(daily: VersionedTable, events: DataFrame) -> DataFrame:
    """Merge late-arriving creation events into closed days, exactly once.

    Only files dated after the last stored day are used, and only earlier days are updated. That
    day is the cutoff because it is still open and its own files have already been read.
    """
    existing = daily.read()
    file_counts = _build_receipt_contents(events).filter(
        stored.is_from_later_file(existing)
    )
    return _merge(
        daily, file_counts, col("period") < existing.agg(F.max("period")).scalar()
    )


def merge_late_files(site: Site, through: date | None = None) -> DataFrame:
    """Merge all uncounted landed creation events: late, early, undated or from a backfilled gap.

    Only files without a receipt are read. Events dated after ``through`` (by default the last
    stored day) are deferred to a later merge.
    """
    daily = site.series(DAY)
    landed_files = archive.list_files(site.spark, site.landing_dir)
    unread_files = landed_files.join(daily.receipts(), "file_name", "left_anti").filter(
        ~receipts.is_legacy_file(series.adopted_through(daily))
    )
    last_day = lit(through) if through else daily.read().agg(F.max("period")).scalar()
    is_due = isnull("period") | (col("period") <= last_day)
    changes = _merge(
        daily, series.file_contents(archive.read_listed(unread_files)), is_due
    )
    series.rebuild_from_days(site)
    return changes


def merge_skipped_files(site: Site, files: DataFrame) -> DataFrame:
    """Merge all creation events from files known to be missing from the series, exactly once.

    Unlike :func:`merge_late_files`, this also covers the days of an adopted (legacy) series.
    """
    daily = site.series(DAY)
    unread_files = files.join(daily.receipts(), "file_name", "left_anti")
    file_counts = series.file_contents(archive.read_listed(unread_files))
    changes = _merge(daily, file_counts, col("was_read"), were_skipped=True)
    series.rebuild_from_days(site)
    return changes


def catch_up(site: Site, target_day: date) -> DataFrame:
    """Refresh and merge late data so the series matches a full recount through ``target_day``.

    Returns the days recounted by the refresh.
    """
    recounted = series.recount_window(site, target_day)
    merge_late_files(site, target_day)
    return recounted


def _build_receipt_contents(events: DataFrame) -> DataFrame:
    creations = events.filter(is_creation()).select("file_name", "created_at")
    return receipts.count_by_file_and_period(with_event_time(creations))


def _merge(
    daily: VersionedTable,
    file_counts: DataFrame,
    is_due: Column,
    were_skipped: bool = False,
) -> DataFrame:
    """Add the due counts and commit them with their receipts, since adding is not idempotent."""
    existing = daily.read()
    adopted_through = series.adopted_through(daily)
    recorded = receipts.record_read_files(
        daily.receipts(), file_counts, None if were_skipped else adopted_through
    )
    updated_receipts, n_changed = materialize_with_count(
        receipts.merge_pending_receipts(recorded, is_due),
        "receipts",
        where="was_read or is_added",
    )
    changes = stored.add_counts(existing, updated_receipts.filter("is_added"))
    if n_changed:
        metadata = daily.notes() | {"adopted_through": adopted_through}
        daily.replace(stored.upsert(existing, changes), updated_receipts, metadata)
    return changes
