"""Fast approximate queries using sketches and samples, with known error characteristics."""

from pyspark.sql import DataFrame, SparkSession

from sproutline.operators import estimates
from sproutline.plans.defaults import create_scratch_site
from sproutline.sources.dataset import Dataset


def approx_distinct_actors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct actors and creators by day, month and year from stored daily sketches.

    Returns one row per ``grain`` and ``period``. ``n_events`` is exact; ``n_actors`` and
    ``n_creators`` have a standard error under 1%.
    """
    sketches = estimates.build_daily_actor_sketches(Dataset(spark, data_dir).events())
    return estimates.estimate_distinct_actors(
        create_scratch_site(spark).table("actor_sketches").replace(sketches)
    )


def approx_push_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly quantiles of repository age at push time.

    Returns one row per ``period``. ``n_pushes`` is exact; ``p50``, ``p90`` and ``p99`` are in
    seconds, with a rank error of at most 0.01%.
    """
    return estimates.estimate_push_delay_quantiles(Dataset(spark, data_dir).events())


def approx_heavy_actors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: actors with at least 0.5% of a month's events, who can skew its trends.

    Returns one row per ``period`` and ``actor_id``. The error in ``n_estimate`` is under 0.1% of
    the exact monthly total ``n_month``.
    """
    return estimates.find_heavy_hitters(Dataset(spark, data_dir).events())


def sampled_monthly_creations(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Estimate monthly creation counts from a 10% random sample of the raw lines.

    Returns one row per ``period``, with the sample count ``n_sampled`` scaled by ten to give
    ``n_estimate``.
    """
    return estimates.sampled_monthly_counts(Dataset(spark, data_dir).lines(), seed=seed)
