"""Order statistics within groups that may be too large for one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, row_number, shiftright

# Integers are first counted in buckets of 2 ** _RANGE_BITS values.
_RANGE_BITS = 14


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group, with a 1-based ``position``.

    Spark optimizes a filter on a row number into a limit that each task applies before the shuffle,
    so a group's reducer receives ``k`` rows per task instead of the whole group.
    """
    position = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("position", position).filter(col("position") <= k)


def lower_median(
    histogram: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Compute the exact integer ``median`` per group, taking the lower of two middle values.

    ``histogram`` has one row per group and value, with the value's frequency ``n``. A coarse
    histogram locates the bucket containing the median rank, and only that bucket is then sorted.
    """
    bucketed = histogram.select(
        *keys, value_col, "n", shiftright(value_col, _RANGE_BITS).alias("range")
    )
    window = Window.partitionBy(*keys)
    n_before = F.sum("n").over(window.orderBy("range")) - col("n")
    median_rank = shiftright(F.sum("n").over(window) + 1, 1)
    median_bucket = (
        bucketed.groupBy(*keys, "range")
        .agg(F.sum("n").alias("n"))
        .withColumn("rank_in_range", median_rank - n_before)
        .filter("rank_in_range between 1 and n")
        .drop("n")
    )
    return (
        bucketed.join(median_bucket, [*keys, "range"])
        .withColumn("n_through", F.sum("n").over(window.orderBy(value_col)))
        .filter("n_through >= rank_in_range")
        .groupBy(*keys)
        .agg(F.min(value_col).alias("median"))
    )
