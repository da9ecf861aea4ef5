"""Query defaults and helpers for running jobs in scratch sites.

Queries never read the system clock.
"""

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from sproutline.functions.periods import DAY
from sproutline.functions.times import last_complete_day
from sproutline.jobs.datasets import restore_files
from sproutline.jobs.series import MARGIN
from sproutline.operators.files import match_patterns
from sproutline.operators.joins import join_small_lookup
from sproutline.operators.stored import last_processed_day
from sproutline.scratch import new_scratch_path
from sproutline.site import Site
from sproutline.sources import lists
from sproutline.sources.dataset import Dataset

RUN_TIME = datetime(2019, 2, 3, 0, 15, tzinfo=timezone.utc)
TARGET_DAY = last_complete_day(RUN_TIME)

# Placeholder landing zone URL used in manifests.
LANDING_URL = "s3n://archive.example/"


def create_scratch_site(spark: SparkSession, **settings) -> Site:
    """Create an empty site in the shared scratch directory, isolated from the live dashboard."""
    return Site(
        spark, new_scratch_path(spark, "site"), feeds_dashboard=False, **settings
    )


def read_refresh_window_lines(dataset: Dataset, target_day: date) -> DataFrame:
    """Read the lines of all files that a refresh of the dataset's series may need.

    Filters on a file name range so the predicate can be pushed down to the Parquet scan.
    """
    start_day = (
        last_processed_day(dataset.series(DAY), target_day).first().period - MARGIN
    )
    end_day_exclusive = target_day + MARGIN + timedelta(days=1)
    return dataset.lines().filter(
        col("file_name").between(str(start_day), str(end_day_exclusive))
    )


def create_site_with_manifest_files(dataset: Dataset) -> Site:
    """Create a scratch site containing the dataset's manifest and the files it matches."""
    site = create_scratch_site(dataset.spark)
    lines = dataset.lines()
    manifest = dataset.table("todo_paths")
    matched_files = match_patterns(lines.select("file_name").distinct(), manifest)
    matched_lines = join_small_lookup(
        lines, matched_files, ["file_name"], ["line_id"], "left_semi"
    )
    restore_files(matched_lines, site.landing_dir)
    lists.replace_list(manifest, site.todo_list, "path", order_by="line_no")
    return site
