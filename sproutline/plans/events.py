"""Queries that build cleaned event tables and measure the impact of API versions and late data."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from sproutline.operators import quality
from sproutline.operators.events import build_creation_table, deduplicate
from sproutline.plans.defaults import TARGET_DAY, create_scratch_site
from sproutline.sources.dataset import Dataset


def extract_creations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all creations to a small flat table so downstream queries avoid an archive scan.

    Returns ``id``, ``created_time``, ``event_date``, ``event_month``, ``repo_id``, ``repo_name``,
    ``actor_id``, ``org_id`` and ``matched_by`` (the payload key that identified the creation).
    """
    creations = build_creation_table(Dataset(spark, data_dir).events())
    return (
        create_scratch_site(spark)
        .table("creations")
        .replace(creations.hint("rebalance"))
    )


def deduplicate_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one full record per event ID so redelivered files do not inflate counts.

    Returns each retained record's ``id``, ``type``, ``created_time``, ``file_name`` and
    ``n_copies`` (its row count before deduplication).
    """
    deduplicated = deduplicate(Dataset(spark, data_dir).events())
    table = create_scratch_site(spark).table("distinct_events").replace(deduplicated)
    return table.select("id", "type", "created_time", "file_name", "n_copies")


def payload_version_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count monthly creations matched by each API version's payload key, including conflicts.

    Of the ``n`` creations in a ``period``, ``n_object`` match the legacy key, ``n_ref_type`` match
    the current key and ``n_both`` match both. ``n_conflict`` counts those where the two keys have
    different values.
    """
    return quality.count_payload_versions(Dataset(spark, data_dir).events())


def late_event_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile event arrival lag in days, to help size the refresh lookback window.

    Returns one row per ``lag_days``, with ``n_events``, ``n_creations`` and ``share_arrived`` (the
    cumulative share of events arriving within that lag).
    """
    return quality.compute_arrival_lags(Dataset(spark, data_dir).events())


def late_file_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how late-arriving files changed each day's metrics after they were first published.

    Returns one row per ``period``, with ``n_first`` and ``growth_first`` from the files up to that
    day, and ``n_final`` and ``growth_final`` from all files.
    """
    return quality.compute_restatements(Dataset(spark, data_dir).events())


def nowcast_recent_days(
    spark: SparkSession, data_dir: str, target_day: date = TARGET_DAY
) -> DataFrame:
    """Adjust the last four weeks of counts for late-arriving events to avoid a false dip.

    Returns one row per ``period``, with its ``age`` in days, the observed count ``n``, the typical
    ``share_arrived`` at that age and the projected final count ``n_expected``.
    """
    return quality.nowcast(Dataset(spark, data_dir).events(), target_day)
