"""Hour and date spines. Their size depends on the time range, not on event volume."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_from_unix_date,
    date_sub,
    explode,
    expr,
    lead,
    lit,
    sequence,
    transform,
    unix_date,
    when,
)

from sproutline.functions.times import from_epoch_hour, to_epoch_hour


def hour_spine(
    ranges: DataFrame, start: Column, end: Column, step_hours: int = 1
) -> DataFrame:
    """Return one ``archive_hour`` per step from ``start`` through ``end`` for each ``ranges`` row.

    A range that ends before it starts produces no rows.
    """
    epoch_hours = sequence(
        to_epoch_hour(start), to_epoch_hour(end), lit(step_hours).cast("bigint")
    )
    hours = ranges.select(explode(when(start <= end, epoch_hours)).alias("number"))
    return hours.select(from_epoch_hour(col("number")).alias("archive_hour"))


def build_spanning_hour_spine(hours: DataFrame) -> DataFrame:
    """Return every hour from the earliest ``archive_hour`` in the input through the latest."""
    bounds = hours.agg(
        F.min("archive_hour").alias("first"), F.max("archive_hour").alias("last")
    )
    return hour_spine(bounds, col("first"), col("last"))


def day_spine(ranges: DataFrame, start: Column, end: Column) -> DataFrame:
    """Return one ``period`` per day from ``start`` through ``end`` for each ``ranges`` row."""
    return ranges.select(explode(date_sequence(start, end)).alias("period"))


def date_sequence(start: Column, end: Column) -> Column:
    """Return an array of dates from ``start`` through ``end``, or null if ``end`` is earlier."""
    epoch_days = sequence(unix_date(start), unix_date(end))
    return when(start <= end, transform(epoch_days, lambda n: date_from_unix_date(n)))


def fill_missing_days(daily: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Add a row with ``n`` = 0 for each missing day between a series' first and last dates."""
    next_period = lead("period").over(Window.partitionBy(*keys).orderBy("period"))
    ranges = daily.filter("period is not null").select(
        *keys,
        "n",
        col("period").alias("first"),
        coalesce(date_sub(next_period, 1), "period").alias("last"),
    )
    days = ranges.withColumn(
        "period", explode(date_sequence(col("first"), col("last")))
    )
    return days.select(*keys, "period", expr("if(period = first, n, 0)").alias("n"))
