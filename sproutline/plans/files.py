"""Queries that read, profile and rewrite the raw archive files."""

from pyspark.sql import DataFrame, SparkSession

from sproutline.jobs import layout, series
from sproutline.jobs.datasets import restore_files, restore_lines
from sproutline.jobs.event_table import EventTable
from sproutline.operators import files, quality
from sproutline.operators.parsing import parse_counting_fields
from sproutline.plans.defaults import create_site_with_manifest_files
from sproutline.scratch import materialize, new_scratch_path
from sproutline.sources import archive
from sproutline.sources.dataset import Dataset
from sproutline.sources.tables import VersionedFolder


def scan_json_glob(spark: SparkSession, data_dir: str, pattern: str = "*") -> DataFrame:
    """Read the files matching a glob pattern and parse the fields used by the counting jobs.

    Returns ``created_at``, ``type``, ``payload_object`` and ``payload_ref_type`` for each non-blank
    line. All are null for a malformed line.
    """
    archive_dir = new_scratch_path(spark, "archive")
    restore = restore_lines if pattern == "*" else restore_files
    restore(Dataset(spark, data_dir).lines(), archive_dir)
    return parse_counting_fields(archive.read_lines(spark, archive_dir, pattern))


def scan_manifest_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read each file matched by the manifest once and count its events and creations.

    Returns one row per ``file_name``, with ``n_patterns`` (the number of matching patterns),
    ``n_events`` and ``n_creations``.
    """
    site = create_site_with_manifest_files(Dataset(spark, data_dir))
    matched_files = materialize(series.todo_files(site), "matched-files")
    file_counts = files.file_contents(archive.read_listed(matched_files))
    return (
        matched_files.select("file_name", "n_patterns")
        .distinct()
        .join(file_counts, "file_name")
    )


def preview_rows(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """Preview the first events in the archive, showing the fields used by the counting jobs.

    Returns ``line_id``, ``created_at``, ``type``, ``payload_object`` and ``payload_ref_type``.
    """
    return quality.get_first_events(Dataset(spark, data_dir).lines(), n)


def count_file_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lines and bytes per file to help detect truncated or oversized files.

    Returns one row per ``file_name``, with ``n_lines``, ``n_bytes`` (including line endings) and
    ``longest_line`` (in bytes).
    """
    return files.file_sizes(Dataset(spark, data_dir).lines())


def record_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the distinct payload key sets to identify the API versions in the archive.

    Returns one row per ``payload_keys`` (sorted and comma-separated), with the event count ``n``
    and ``n_files``.
    """
    return quality.count_payload_key_sets(Dataset(spark, data_dir).lines())


def archive_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily counts of malformed lines and missing fields that the series silently ignore.

    For each ``file_day``, ``n_lines`` = ``n_blank`` + ``n_malformed`` + ``n_events``. Incomplete
    events are counted in ``n_undated``, ``n_no_id``, ``n_no_type`` and ``n_no_payload``.
    """
    return quality.summarize_line_quality(Dataset(spark, data_dir).lines())


def field_type_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track when each field was added, removed or changed JSON type, to guide schema evolution.

    Returns one row per ``parent`` (event or payload), ``field_name`` and ``json_type``, with the
    event count ``n`` and the file date range ``first_day`` to ``last_day``.
    """
    return quality.profile_field_types(Dataset(spark, data_dir).lines())


def land_partitioned_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each line into a typed, date-partitioned table or quarantine, and read both back.

    Each ``line_id`` has a ``status``: dated, undated, malformed or blank. Events also include
    ``event_date``, ``id``, ``type``, ``public``, ``repo_id``, ``actor_id``, ``org_id``,
    ``description`` and ``n_commits``.
    """
    table = EventTable(spark, new_scratch_path(spark, "events"))
    table.land(Dataset(spark, data_dir).lines())
    events = table.events().selectExpr(
        "line_id",
        "status",
        "event_date",
        "id",
        "type",
        "public",
        "repo.id as repo_id",
        "actor.id as actor_id",
        "org.id as org_id",
        "payload.description",
        "n_commits",
    )
    quarantined = table.quarantine().selectExpr("line_id", "reason as status")
    return events.unionByName(quarantined, allowMissingColumns=True)


def compact_day_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact small hourly files into daily files and return each line's new location.

    Returns one row per ``line_id``, with its ``day_file`` and 1-based ``position`` in that file.
    """
    output = VersionedFolder(spark, new_scratch_path(spark, "days"))
    return layout.compact_days(Dataset(spark, data_dir).lines(), output)


def reshard_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the largest file into 6, 12, ... 60 shards for benchmarking reads by file size.

    Returns one row per ``n_shards`` and ``shard``, with ``n_lines``, ``first_line_id``,
    ``last_line_id`` and ``n_bytes``.
    """
    output = VersionedFolder(spark, new_scratch_path(spark, "shards"))
    return layout.reshard_largest_file(Dataset(spark, data_dir).lines(), output)
