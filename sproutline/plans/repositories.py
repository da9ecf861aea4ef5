"""Repository lifecycle metrics: first push, activity, forks and shared contributors."""

from pyspark.sql import DataFrame, SparkSession

from sproutline.jobs import register
from sproutline.operators import repositories
from sproutline.operators.files import split_into_file_batches
from sproutline.plans.defaults import create_scratch_site
from sproutline.sources.dataset import Dataset


def upsert_repository_register(
    spark: SparkSession, data_dir: str, n_batches: int = 2
) -> DataFrame:
    """Build the repository register by upserting one batch of files at a time.

    Each ``repo_id`` has its latest ``repo_name``, its ``created_time`` if known, ``first_seen``,
    ``last_seen`` and ``n_events``.
    """
    site = create_scratch_site(spark)
    for batch in split_into_file_batches(Dataset(spark, data_dir).events(), n_batches):
        register.merge_batch(site, batch)
    return register.read_register(site)


def new_repositories_by_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new repositories by month and origin, including those with no creation event.

    Returns one row per ``origin`` (created, forked or unknown) and ``period``, with the distinct
    repository count ``n`` and its ``growth_rate``.
    """
    return repositories.growth_by_origin(Dataset(spark, data_dir).events())


def time_to_first_push(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the time from creation to first push for each monthly cohort of repositories.

    Of the ``n_repos`` created in a ``period``, ``n_pushed`` received a push, ``n_within_hour``
    within an hour and ``n_within_day`` within a day. ``median_wait`` is exact, in seconds.
    """
    return repositories.first_push_summary(Dataset(spark, data_dir).events())


def trending_repositories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each week's top ten repositories by increase in active accounts.

    Returns one row per ``period`` and ``position``, with ``repo_id`` and its distinct account
    counts: ``n`` for that week and ``n_before`` for the previous week.
    """
    return repositories.rank_weekly_trending(Dataset(spark, data_dir).events())


def rolling_active_repositories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact distinct counts of active repositories over rolling 1, 7 and 28-day windows.

    Each ``period`` with events has ``active_1``, ``active_7`` and ``active_28``.
    """
    return repositories.count_rolling_active(Dataset(spark, data_dir).events())


def fork_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace forks, which have no creation event, back to their root repositories.

    Each ``repo_id`` has its ``parent_id``, ``root_id``, ``depth`` below the root, and
    ``family_size``, the number of forks under that root.
    """
    return repositories.resolve_fork_lineage(Dataset(spark, data_dir).events())


def repository_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of repositories linked by pushes from the same accounts.

    Each ``repo_id`` has the smallest ID in its component as ``community_id``, and the component's
    ``n_repos`` and ``n_actors``.
    """
    return repositories.find_communities(Dataset(spark, data_dir).events())
