"""Receipts track creation counts per file and day, and whether the stored series includes them.

Receipts are committed with the daily series, so each creation is counted once no matter how many
jobs read its file, and no file is reread to find its late or early creations. A receipt has a
``file_name``, a ``period``, a creation count ``n``, and one of these states:

- ``counted``: included in the day's count by a job that recounted the day.
- ``waiting``: read, but not yet included in the day's count. The next merge adds it.
- ``merged``: added to the day's count by a merge. It is still included if the day is recounted.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, lit, when, zeroifnull

from sproutline.functions.names import file_day
from sproutline.functions.periods import DAY
from sproutline.operators.growth import count_by_period, roll_up

COUNTED = "counted"
WAITING = "waiting"
MERGED = "merged"


def count_by_file_and_period(
    creations: DataFrame, files: DataFrame | None = None
) -> DataFrame:
    """Count creations by ``file_name`` and ``period``, ensuring a row for each of ``files``."""
    file_counts = count_by_period(creations, keys=["file_name"])
    if files is None:
        return file_counts
    combined = file_counts.unionByName(
        files.select("file_name"), allowMissingColumns=True
    )
    return combined.groupBy("file_name", "period").agg(
        zeroifnull(F.sum("n")).alias("n")
    )


def is_legacy_file(legacy_cutoff: date | None) -> Column:
    """Check whether a file's day is covered by the legacy series, which recorded no receipts."""
    return (file_day("file_name") <= lit(legacy_cutoff).cast("date")).eqNullSafe(True)


def record_read_files(
    receipts: DataFrame, file_counts: DataFrame, legacy_cutoff: date | None
) -> DataFrame:
    """Upsert :func:`count_by_file_and_period` rows into the receipts and flag them ``was_read``."""
    is_after_cutoff = (col("period") > legacy_cutoff).eqNullSafe(True)
    initial_state = when(
        is_legacy_file(legacy_cutoff) & ~is_after_cutoff, COUNTED
    ).otherwise(WAITING)
    return (
        receipts.unionByName(
            file_counts.withColumnRenamed("n", "n_found"), allowMissingColumns=True
        )
        .groupBy("file_name", "period")
        .agg(
            coalesce(F.max("n_found"), F.max("n")).alias("n"),
            coalesce(F.max("state"), initial_state).alias("state"),
            (count("n_found") > 0).alias("was_read"),
        )
    )


def apply_recount(receipts: DataFrame, is_in_scope: Column) -> DataFrame:
    """Recount the in-scope days that have at least one creation in the files just read.

    Receipts for those days are flagged ``is_recounted``. Any that were ``counted`` from other
    files are reset to ``waiting``.
    """
    has_creations = bool_or(col("was_read") & (col("n") > 0))
    is_recounted = is_in_scope.eqNullSafe(True) & has_creations.over(
        Window.partitionBy("period")
    )
    state = (
        when(~col("is_recounted") | (col("state") == MERGED), col("state"))
        .when(col("was_read"), COUNTED)
        .otherwise(WAITING)
    )
    return receipts.withColumn("is_recounted", is_recounted).withColumn("state", state)


def get_recounted_days(receipts: DataFrame) -> DataFrame:
    """Return the updated ``period, n`` rows from the output of :func:`apply_recount`."""
    return roll_up(
        receipts.filter(col("is_recounted") & (col("state") != WAITING)), DAY
    )


def merge_pending_receipts(receipts: DataFrame, is_in_scope: Column) -> DataFrame:
    """Move in-scope ``waiting`` receipts with creations to ``merged``, flagged ``is_added``."""
    is_added = is_in_scope.eqNullSafe(True) & (col("state") == WAITING) & (col("n") > 0)
    state = when(col("is_added"), MERGED).otherwise(col("state"))
    return receipts.withColumn("is_added", is_added).withColumn("state", state)
