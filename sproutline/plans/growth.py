"""Growth metrics for repository creation and other activity."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from sproutline.functions.periods import DAY, MONTH, WEEK
from sproutline.operators import trends
from sproutline.operators.growth import creation_growth
from sproutline.operators.serving import with_legacy_columns
from sproutline.plans.defaults import create_scratch_site
from sproutline.sources.dataset import Dataset


def daily_wow_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily repository creation counts and week-over-week growth.

    Returns one row per day with creations: ``period``, the count ``n`` and ``growth_rate``.
    Undated creations are grouped under a null period.
    """
    return creation_growth(Dataset(spark, data_dir).events(), DAY)


def weekly_wow_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the weekly table with repository creation counts and week-over-week growth.

    Returns the stored rows: the week's Monday as ``period``, null for undated creations, with ``n``
    and ``growth_rate``. Partial weeks are not extrapolated.
    """
    weekly = creation_growth(Dataset(spark, data_dir).events(), WEEK)
    return create_scratch_site(spark).series(WEEK).replace(weekly)


def monthly_mom_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly repository creation counts and month-over-month growth.

    Returns ``period`` (the first day of the month, or null for undated creations), ``n`` and
    ``growth_rate``. A month has no baseline if the previous calendar month is empty.
    """
    return creation_growth(Dataset(spark, data_dir).events(), MONTH)


def written_date_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily growth by the event's local date, in the schema legacy consumers expect.

    ``date_created_at_1`` is the date part of the raw timestamp, ignoring any UTC offset.
    ``count_1`` and ``weekly_increase_rate`` are its count and growth rate.
    """
    return with_legacy_columns(
        trends.growth_by_local_date(Dataset(spark, data_dir).events())
    )


def coverage_adjusted_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily growth over hours ingested in both weeks, so outages don't look like declines.

    For each ``period`` in the ledger, ``n_hours`` is the number of shared hours. ``growth_rate``
    compares the creations in those hours on that day (``n``) and a week earlier (``n_base``).
    """
    data = Dataset(spark, data_dir)
    return trends.growth_over_shared_hours(data.events(), data.ledger())


def public_distinct_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily growth of new public repositories, deduplicating redelivered events.

    Each repository is counted once in ``n``, in the ``period`` of its first public creation.
    ``growth_rate`` is week over week.
    """
    return trends.public_repository_growth(Dataset(spark, data_dir).events())


def free_private_repos_effect(
    spark: SparkSession, data_dir: str, month: date = date(2019, 1, 1)
) -> DataFrame:
    """Estimate the effect of free private repositories on the growth of public creations.

    Each owner ``segment`` has four counts, named like ``n_jan_2019``: the given month and the
    previous month, and the same two months a year earlier. ``effect`` is ``growth_after`` minus
    ``growth_before``.
    """
    return trends.estimate_policy_effect(Dataset(spark, data_dir).events(), month)


def growth_by_event_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each event type's daily count, share of the daily total and growth.

    Returns one row per ``type`` and ``period``, with ``n``, ``day_share`` and ``growth_rate``.
    Misspelled and null types are kept as separate groups so they remain visible.
    """
    return trends.growth_by_type(Dataset(spark, data_dir).events())


def growth_by_created_kind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute growth of new repositories, branches and tags by day, week, month, quarter and year.

    Returns one row per ``kind``, ``grain`` and ``period``, with ``n`` and ``growth_rate``. Daily
    growth is week over week; other grains are compared with the previous period.
    """
    return trends.growth_by_kind(Dataset(spark, data_dir).events())


def org_monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly repository creation counts, running totals and growth per organization.

    Returns one row per ``org_id`` and ``period``, with ``n``, ``n_total`` and ``growth_rate``.
    Personal repositories are grouped under a null ``org_id``.
    """
    return trends.organization_growth(Dataset(spark, data_dir).events())


def year_over_year_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily and monthly year-over-year growth to control for seasonality.

    Returns one row per ``grain`` and ``period``, with ``n``, the baseline ``n_base`` from 52 weeks
    or 12 months earlier, and ``growth_rate``.
    """
    return trends.year_over_year(
        trends.daily_creations(Dataset(spark, data_dir).events())
    )


def month_to_date_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare month-to-date creations with the same span of the previous month.

    Each ``period`` with creations has ``n_to_date``, the previous month's ``n_base`` through the
    same day of the month, and ``growth_rate``.
    """
    return trends.month_to_date(
        trends.daily_creations(Dataset(spark, data_dir).events())
    )


def dense_daily_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-filled daily series for charts, with moving averages and a running total.

    Every ``period`` from the first creation to the last has ``n``, the trailing averages ``avg_7``
    and ``avg_28``, and ``n_total``.
    """
    return trends.densify_with_moving_averages(
        trends.daily_creations(Dataset(spark, data_dir).events())
    )


def weekday_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each year's distribution of repository creations by weekday and hour.

    Each ``event_year`` has a row for every ``weekday`` (Monday is 1) and ``hour_of_day``, with
    ``n`` and its ``year_share``.
    """
    return trends.hour_of_week_profile(Dataset(spark, data_dir).events())


def daily_count_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect daily counts that are outliers for their weekday, such as spam waves and outages.

    Each ``period`` with enough history has its count ``n``, the same-weekday median of previous
    weeks (``usual``), an anomaly ``score``, and a ``verdict`` of high, low or normal.
    """
    return trends.detect_weekday_anomalies(
        trends.daily_creations(Dataset(spark, data_dir).events())
    )


def commit_and_issue_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly growth of commits and issues, for comparison with repository growth.

    ``measure`` is commits, issues_opened or issues_closed. ``n`` counts each item once per measure,
    in the ``period`` it first appeared. ``growth_rate`` is month over month.
    """
    return trends.growth_of_commits_and_issues(Dataset(spark, data_dir).events())


def description_term_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each month's 20 most frequent terms in new repository descriptions.

    Returns one row per ``period`` and ``position``, with the lowercased ``term``, the number ``n``
    of descriptions containing it, and its ``growth_rate``.
    """
    return trends.top_description_terms(Dataset(spark, data_dir).events())
