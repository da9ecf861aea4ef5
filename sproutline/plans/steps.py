"""Individual pipeline steps, each run over a full dataset.

Use these to debug a published metric by inspecting intermediate results: event filtering, date
assignment, baseline lookup, storage and label formatting.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col

from sproutline.functions import labels, names, times
from sproutline.functions.events import (
    CREATE_TYPES,
    has_type,
    is_creation,
    payload_has_kind,
)
from sproutline.functions.periods import DAY, MONTH, WEEK, Grain, baseline
from sproutline.jobs import ingest, series
from sproutline.jobs.datasets import restore_ledger
from sproutline.operators import calendar, files, ledger, quality, serving, stored
from sproutline.operators.events import dated, with_event_time
from sproutline.operators.growth import (
    count_creations,
    creation_growth,
    with_base_count,
    with_growth,
)
from sproutline.operators.parsing import parse_counting_fields
from sproutline.plans.defaults import (
    LANDING_URL,
    RUN_TIME,
    TARGET_DAY,
    create_scratch_site,
    create_site_with_manifest_files,
)
from sproutline.site import BASE_URL
from sproutline.sources import archive, lists, schemas, tables
from sproutline.sources.dataset import Dataset

# Event projection and filtering


def project_nested(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each event's id and the four fields used to filter it and assign its period."""
    return _select_counting_fields(Dataset(spark, data_dir).events())


def filter_payload_kind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return events of any type where either payload key equals ``repository``."""
    return _select_counting_fields(
        Dataset(spark, data_dir).events().filter(payload_has_kind())
    )


def filter_event_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all create events, matching the current or legacy type name."""
    return _select_counting_fields(
        Dataset(spark, data_dir).events().filter(has_type(*CREATE_TYPES))
    )


def filter_payload_version(
    spark: SparkSession, data_dir: str, key: str = "object"
) -> DataFrame:
    """Return creation events matched by a single API version's payload key."""
    return _select_counting_fields(
        Dataset(spark, data_dir).events().filter(is_creation(keys=[key]))
    )


def to_event_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event's raw timestamp and UTC event date."""
    return with_event_time(Dataset(spark, data_dir).events()).select(
        "id", "created_at", "event_date"
    )


def to_event_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event's raw timestamp and event month."""
    month = MONTH.start(col("event_date")).alias("event_month")
    return to_event_date(spark, data_dir).select("id", "created_at", month)


# Aggregation and growth rates


def count_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count creations per day."""
    return count_creations(Dataset(spark, data_dir).events(), DAY)


def count_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count creations per week, with weeks starting on Monday."""
    return count_creations(Dataset(spark, data_dir).events(), WEEK)


def count_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count creations per calendar month."""
    return count_creations(Dataset(spark, data_dir).events(), MONTH)


def shift_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each day with creations to its base period."""
    return _base_periods(count_by_day(spark, data_dir), DAY)


def shift_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each month with creations to its base period."""
    return _base_periods(count_by_month(spark, data_dir), MONTH)


def join_week_ago(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each daily count to the count seven days earlier (null if missing)."""
    return with_base_count(count_by_day(spark, data_dir), DAY)


def join_month_ago(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each monthly count to the previous month's count (null if missing)."""
    return with_base_count(count_by_month(spark, data_dir), MONTH)


def default_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's baseline: the count a week earlier, falling back to its own count."""
    daily_df = join_week_ago(spark, data_dir)
    return daily_df.select(
        "period", "n", baseline(daily_df.n, daily_df.n_base).alias("baseline")
    )


def growth_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's growth rate with its current and base counts."""
    return with_growth(join_week_ago(spark, data_dir))


# Incremental processing


def join_stored_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join new daily counts to their base counts, preferring new values over stored ones."""
    stored_df = Dataset(spark, data_dir).series(DAY)
    resume_day = stored.last_processed_day(stored_df, TARGET_DAY).scalar()
    updates_df = count_by_day(spark, data_dir).filter(col("period") >= resume_day)
    return with_base_count(stored.upsert_counts(stored_df, updates_df)).filter(
        col("period") >= resume_day
    )


def semi_join_processed_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days that have both archive files and a stored count."""
    dataset = Dataset(spark, data_dir)
    progress_df = stored.file_day_progress(dataset.lines(), dataset.series(DAY))
    return progress_df.filter("is_processed").select("period")


def last_processed_day(
    spark: SparkSession, data_dir: str, target_day: date = TARGET_DAY
) -> DataFrame:
    """Return the day a refresh would resume from, based on counts computed from the events."""
    return stored.last_processed_day(count_by_day(spark, data_dir), target_day)


def day_spine_globs(
    spark: SparkSession, data_dir: str, landing: str = LANDING_URL
) -> DataFrame:
    """Build a path glob for each day in the files' date range, as needed for a full recompute."""
    file_day = names.file_day("file_name")
    bounds_df = _file_names(spark, data_dir).agg(
        F.min(file_day).alias("first"), F.max(file_day).alias("last")
    )
    spine_df = calendar.day_spine(bounds_df, col("first"), col("last"))
    return spine_df.withColumn("path_glob", names.day_glob(spine_df.period, landing))


# Archive files, hours and URLs


def count_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lines per file, including malformed lines."""
    return files.file_line_counts(Dataset(spark, data_dir).lines())


def distinct_record_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events per distinct set of payload keys."""
    return quality.count_payload_key_sets(Dataset(spark, data_dir).lines()).select(
        "payload_keys", "n"
    )


def parse_archive_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each file's start hour from its name (null if the name has no valid date)."""
    hour = names.first_hour_named("file_name")
    return _file_names(spark, data_dir).withColumn("archive_hour", hour)


def format_archive_url(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the URL for each hour covered by the files."""
    return _file_hours(spark, data_dir).withColumn(
        "url", names.hour_url("archive_hour", BASE_URL)
    )


def archive_object_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each ledger URL to its object name and the matching file's line count."""
    urls_df = (
        Dataset(spark, data_dir)
        .ledger()
        .withColumn("file_name", names.url_object_name("url"))
    )
    joined_df = urls_df.join(count_lines(spark, data_dir), "file_name", "left")
    return joined_df.selectExpr("url", "file_name as object_name", "n_lines")


def hour_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an hourly spine from the first to the last hour covered by the files."""
    return calendar.build_spanning_hour_spine(_file_hours(spark, data_dir))


def complete_day_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each event hour, return the last archive hour that a run at that time would fetch."""
    events_df = dated(with_event_time(Dataset(spark, data_dir).events()))
    hours_df = events_df.select(
        times.truncate_to_hour("created_time").alias("event_hour")
    ).distinct()
    return hours_df.withColumn("cutoff", times.complete_day_cutoff(hours_df.event_hour))


def last_ingested_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ingestion high-water mark, based on landed files instead of the ledger."""
    return ledger.last_ingested_hour(_file_hours(spark, data_dir))


def anti_join_missing_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hours pending ingestion, based on landed files instead of the ledger."""
    return ledger.missing_hours(_file_hours(spark, data_dir), RUN_TIME, BASE_URL)


# Manifests and ledger


def scan_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the manifest from its text file and return the files matching its patterns."""
    dataset = Dataset(spark, data_dir)
    site = create_scratch_site(spark)
    lists.replace_list(
        dataset.table("todo_paths"), site.todo_list, "path", order_by="line_no"
    )
    manifest_df = lists.read_list(spark, site.todo_list, "path")
    return files.match_patterns(_file_names(spark, data_dir), manifest_df)


def scan_json_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and parse the files in the manifest the same way the counting jobs do."""
    site = create_site_with_manifest_files(Dataset(spark, data_dir))
    return parse_counting_fields(archive.read_listed(series.todo_files(site)))


def sink_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the manifest for a full recompute and read it back."""
    manifest_path = create_scratch_site(spark).todo_list
    lists.replace_list(
        day_spine_globs(spark, data_dir), manifest_path, "path_glob", order_by="period"
    )
    return lists.read_list(spark, manifest_path, "path")


def append_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append landed hours missing from the ledger and return the full ledger."""
    dataset = Dataset(spark, data_dir)
    site = create_scratch_site(spark)
    restore_ledger(dataset.ledger(), site)
    ingest.record_landed_hours(site, _file_names(spark, data_dir))
    return ingest.read_ledger(site)


# Storage and serving


def sink_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the monthly series computed from events to the stored one, without deduplicating."""
    dataset = Dataset(spark, data_dir)
    table_dir = create_scratch_site(spark).table_dir("monthly_runs")
    tables.append(dataset.series(MONTH), table_dir)
    tables.append(creation_growth(dataset.events(), MONTH), table_dir)
    return tables.read_append_only_table(spark, table_dir, schemas.SERIES_SCHEMA)


def sink_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the stored monthly series with the one computed from events."""
    dataset = Dataset(spark, data_dir)
    table = create_scratch_site(spark).series(MONTH)
    table.replace(dataset.series(MONTH))
    table.replace(creation_growth(dataset.events(), MONTH))
    return table.read()


def scan_result_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the series computed from events and return the union of all three tables."""
    site = create_scratch_site(spark)
    series.publish(site, count_by_day(spark, data_dir))
    return serving.union_grains(
        {grain: site.series(grain).read() for grain in (DAY, WEEK, MONTH)}
    )


def project_rename(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly series with the legacy column names used by existing dashboards."""
    monthly_df = creation_growth(Dataset(spark, data_dir).events(), MONTH)
    return serving.with_legacy_columns(monthly_df, MONTH)


def ordered_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily series sorted by date ascending, nulls last."""
    return creation_growth(Dataset(spark, data_dir).events()).orderBy(
        asc_nulls_last("period")
    )


def latest_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest day with creations and its count."""
    return serving.latest_period(count_by_day(spark, data_dir))


def percent_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's growth rate with a percentage label."""
    daily_df = creation_growth(Dataset(spark, data_dir).events())
    label = labels.percent_label(daily_df.growth_rate)
    return daily_df.select("period", "growth_rate", label.alias("label"))


def thousands_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's count with a label formatted using thousands separators."""
    return count_by_month(spark, data_dir).withColumn(
        "label", labels.thousands_label("n")
    )


def _select_counting_fields(events: DataFrame) -> DataFrame:
    return events.select(
        "id", "created_at", "type", "payload.object", "payload.ref_type"
    )


def _base_periods(counts: DataFrame, grain: Grain) -> DataFrame:
    return counts.select(
        "period", grain.base_period(counts.period).alias("base_period")
    )


def _file_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return Dataset(spark, data_dir).lines().select("file_name").distinct()


def _file_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    return ledger.hours_covered_by_files(Dataset(spark, data_dir).lines())
