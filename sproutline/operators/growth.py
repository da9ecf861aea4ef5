"""Event counts by period and period-over-period growth.

A *series* has one row per period and optional grouping keys, with ``period``, the count ``n`` and
often ``growth_rate``. Periods without events have no row, and events without a timestamp share a
null period. Only the count processes every event, and it uses map-side aggregation before the
shuffle. All downstream steps process at most one row per key and calendar day.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    floor,
    inline,
    lit,
    pmod,
    struct,
    when,
)

from sproutline.functions.events import is_creation
from sproutline.functions.periods import DAY, Grain, growth_rate
from sproutline.operators.events import with_event_time


def count_by_period(
    events: DataFrame, grain: Grain = DAY, keys: Sequence[str] = ()
) -> DataFrame:
    """Count rows by the period of their ``event_date``."""
    period = grain.start(col("event_date")).alias("period")
    return events.groupBy(*keys, period).agg(count("*").alias("n"))


def count_creations(events: DataFrame, grain: Grain = DAY) -> DataFrame:
    """Count repository creations per period. ``events`` only needs the counting schema."""
    return count_by_period(with_event_time(events.filter(is_creation())), grain)


def roll_up(
    daily_counts: DataFrame, grain: Grain, keys: Sequence[str] = ()
) -> DataFrame:
    """Aggregate a daily series to a coarser grain."""
    period = grain.start(col("period")).alias("period")
    return daily_counts.groupBy(*keys, period).agg(F.sum("n").alias("n"))


def value_at_lag(
    value: Column | str, position: Column, lag: Column | int, keys: Sequence[str] = ()
) -> Column:
    """Return ``value`` from the row exactly ``lag`` positions earlier, or null if there is none.

    A range frame matches on position, whereas ``lag()`` would return the row preceding a gap.
    Unlike a self-join, it scans the input only once. Only rows a multiple of ``lag`` apart can
    match, so the window is partitioned by ``position`` modulo ``lag``.
    """
    lag_window = Window.partitionBy(*keys, pmod(position, lag)).orderBy(
        floor(position / lag)
    )
    return when(
        position.isNotNull(), F.max(value).over(lag_window.rangeBetween(-1, -1))
    )


def base_period_value(
    value: Column | str, grain: Grain, keys: Sequence[str] = ()
) -> Column:
    """Return ``value`` from the base period, or null if that period has no row."""
    return value_at_lag(value, grain.position(col("period")), grain.lag, keys)


def with_base_count(
    series: DataFrame, grain: Grain = DAY, keys: Sequence[str] = ()
) -> DataFrame:
    """Add ``n_base``, the count of the base period."""
    return series.withColumn("n_base", base_period_value("n", grain, keys))


def with_growth(
    series: DataFrame, grain: Grain = DAY, keys: Sequence[str] = ()
) -> DataFrame:
    """Add or recompute ``growth_rate``, defaulting to 0.0 when the base period has no count."""
    return series.withColumn(
        "growth_rate", growth_rate(col("n"), base_period_value("n", grain, keys))
    )


def creation_growth(events: DataFrame, grain: Grain = DAY) -> DataFrame:
    """Count repository creations per period and compute growth relative to the base period."""
    return with_growth(count_creations(events, grain), grain)


def growth_at_grains(
    daily_counts: DataFrame, grains: Sequence[Grain], keys: Sequence[str] = ()
) -> DataFrame:
    """Compute growth at multiple grains in a single pass over a daily series.

    The output columns are the keys, followed by ``grain, period, n, n_base, growth_rate``.
    """

    def build_period_struct(grain: Grain) -> Column:
        period = grain.start(col("period"))
        return struct(
            lit(grain.name).alias("grain"),
            period.alias("period"),
            grain.position(period).alias("position"),
            lit(grain.lag).alias("lag"),
        )

    counts = (
        daily_counts.select(
            *keys, "n", inline(array(*map(build_period_struct, grains)))
        )
        .groupBy(*keys, "grain", "period", "position", "lag")
        .agg(F.sum("n").alias("n"))
    )
    base_count = value_at_lag("n", col("position"), col("lag"), [*keys, "grain"])
    counts_with_base = counts.select(
        *keys, "grain", "period", "n", base_count.alias("n_base")
    )
    return counts_with_base.withColumn(
        "growth_rate", growth_rate(col("n"), col("n_base"))
    )
