"""Format time series for dashboards."""

import functools
from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, desc, lit, row_number

from sproutline.functions.labels import percent_label, thousands_label
from sproutline.functions.periods import DAY, Grain
from sproutline.sources.schemas import LEGACY_COLUMNS


def union_grains(series_by_grain: Mapping[Grain, DataFrame]) -> DataFrame:
    """Union multiple series into one DataFrame with a leading ``grain`` column."""
    grain_dfs = (
        df.select(lit(grain.name).alias("grain"), "*")
        for grain, df in series_by_grain.items()
    )
    return functools.reduce(DataFrame.unionByName, grain_dfs)


def build_chart_feed(series_by_grain: Mapping[Grain, DataFrame]) -> DataFrame:
    """Return the dated rows of each series, numbered chronologically, with growth rate labels."""
    window = Window.partitionBy("grain").orderBy("period", "n", "growth_rate")
    dated_rows = union_grains(series_by_grain).filter("period is not null")
    return dated_rows.select(
        "grain",
        row_number().over(window).cast("bigint").alias("position"),
        "period",
        "n",
        percent_label(col("growth_rate")).alias("label"),
    )


def latest_period(series: DataFrame) -> DataFrame:
    """Return the latest period and its maximum count, or no rows if there is no non-null period."""
    dated_rows = series.filter("period is not null").select("period", "n")
    return dated_rows.orderBy(desc("period"), desc("n")).limit(1)


def headline(daily: DataFrame) -> DataFrame:
    """Return the latest day and its count, with the count formatted as ``label``."""
    return latest_period(daily).withColumn("label", thousands_label("n"))


def with_legacy_columns(series: DataFrame, grain: Grain = DAY) -> DataFrame:
    """Convert a series to the column names and types that existing dashboards expect."""
    period = col("period") if grain == DAY else col("period").cast("timestamp_ntz")
    return series.select(period, "n", "growth_rate").toDF(*LEGACY_COLUMNS[grain.name])
