"""Queries on repository creators and their contribution to growth."""

from pyspark.sql import DataFrame, SparkSession

from sproutline.operators import creators
from sproutline.sources.dataset import Dataset


def top_creators_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's top ten creators and their share of the monthly total.

    Returns one row per ``period`` and ``position``, with ``actor_id``, creation count ``n`` and
    ``month_share``.
    """
    return creators.top_creators(Dataset(spark, data_dir).events())


def growth_contributors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down month-over-month change by new, returning, continuing and churned creators.

    For each ``period``, ``n`` - ``n_before`` = ``from_new`` + ``from_returning`` +
    ``from_continuing`` - ``from_lost``.
    """
    return creators.decompose_creator_growth(Dataset(spark, data_dir).events())


def creator_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention for monthly cohorts of first-time creators.

    Returns one row per ``cohort`` and ``months_later``. ``retention`` is the active creator count
    ``n_creators`` divided by ``cohort_size``.
    """
    return creators.cohort_retention(Dataset(spark, data_dir).events())


def creation_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect bursts of five or more repositories created by one actor at most ten minutes apart.

    Returns one row per burst, with ``actor_id``, ``first_time``, ``last_time`` and ``n_repos``.
    """
    return creators.detect_bursts(Dataset(spark, data_dir).events())


def growth_without_bulk_creators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily growth, excluding actors on days when they created five or more repositories.

    Returns one row per ``period``, with the excluded count ``n_bulk``, the remaining count ``n``
    and the ``growth_rate`` of the remaining count.
    """
    return creators.growth_without_bulk(Dataset(spark, data_dir).events())
