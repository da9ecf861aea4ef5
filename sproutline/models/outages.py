"""Impute creation counts for hours missing from the archive.

An hour's expected count is a slowly varying level times a seasonal weight for its weekday and hour
of day. Both are estimated from the archived hours. After the initial aggregation, every step
operates on one row per hour or per day.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count_if,
    expr,
    greatest,
    last,
    least,
    lit,
    nullifzero,
    percentile,
    sequence,
    sqrt,
    struct,
    transform,
    try_divide,
    unix_date,
    weekday,
    when,
    zeroifnull,
)

from sproutline.functions import names
from sproutline.functions.periods import DAY, WEEK, growth_rate
from sproutline.functions.times import hour_of_day, make_hour_timestamp, utc_date
from sproutline.operators.calendar import build_spanning_hour_spine
from sproutline.operators.growth import base_period_value
from sproutline.operators.ledger import hours_covered_by_ledger
from sproutline.operators.trends import hourly_creations
from sproutline.scratch import materialize

# A day's level is estimated from this many days on each side.
_WINDOW_RADIUS_DAYS = 14
# When estimating the level, cap daily counts at this many standard deviations above the baseline.
_SPIKE_LIMIT = 4
# A prior of this many hours of average activity stabilizes the seasonal weights on sparse data.
_PRIOR_HOURS = 24
# With this expected count, the probability of zero events by chance is about 1 in 8,000.
_OUTAGE_EXPECTED_COUNT_THRESHOLD = 9


def corrected_daily_series(events: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return daily creation counts corrected by ``n_lost``, an estimate for the missing hours.

    An hour without a file may simply have had no events. It counts as missing if it is also absent
    from the ledger or, outside the ledger's range, if its whole day has no file. Because the ledger
    also lists failed transfers, any run of such hours where zero events is implausible counts as
    missing too. Creations from a missing hour that arrived in other files reduce the estimate.

    The level is linearly interpolated across fully missing days. More than two weeks from both ends
    of a gap this is unreliable, so the day is flagged ``is_far_from_data`` and gets ``n_guessed``
    instead of a loss, corrected count and growth rate. It is not used as a growth baseline either.
    """
    hourly = _with_seasonal_weight(
        _build_hourly_counts(events, ledger), when(col("is_archived"), col("n"))
    )
    daily = hourly.groupBy("period").agg(
        expr("count_if(not is_archived) as n_hours_missing"),
        expr("sum(n) as n_observed"),
        expr("sum(if(is_archived, n, 0)) as n_archived"),
        expr("sum(if(not is_archived, n, 0)) as n_recovered"),
        expr("sum(if(is_archived, weight, 0)) as archived_weight"),
        expr("sum(if(not is_archived, weight, 0)) as missing_weight"),
    )
    expected = coalesce("level", _interpolate_level(col("level"))) * col(
        "missing_weight"
    )
    estimate = greatest(expected - col("n_recovered"), lit(0.0))
    is_far_from_data = col("is_far_from_data")
    corrected = (
        _with_level(daily)
        .withColumns(
            {
                "n_lost": when(~is_far_from_data, estimate),
                "n_guessed": when(is_far_from_data, estimate),
            }
        )
        .withColumn("n_corrected", col("n_observed") + col("n_lost"))
    )
    rate = growth_rate(col("n_corrected"), base_period_value("n_corrected", DAY))
    return corrected.select(
        "period",
        "n_hours_missing",
        "n_observed",
        "n_lost",
        "n_corrected",
        when(is_far_from_data | base_period_value(is_far_from_data, DAY), None)
        .otherwise(rate)
        .alias("growth_rate"),
        "is_far_from_data",
        "n_guessed",
    )


def _build_hourly_counts(events: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return hourly counts with ``is_archived``, which is null outside the archive's time range."""
    ledger_hours = hours_covered_by_ledger(ledger).withColumn("is_listed", lit(True))
    known_hours = materialize(
        ledger_hours.unionByName(
            _count_delivered_events(events), allowMissingColumns=True
        ),
        "hours",
    )
    first_hour, last_hour = (
        known_hours.filter("is_listed").agg(agg_func("archive_hour"))
        for agg_func in (F.min, F.max)
    )
    in_ledger_span = col("archive_hour").between(
        first_hour.scalar(), last_hour.scalar()
    )
    has_file = col("n_delivered") > 0
    day_has_file = col("day_delivered") > 0
    seems_archived = has_file | when(in_ledger_span, col("is_listed")).otherwise(
        day_has_file
    )
    hourly = (
        build_spanning_hour_spine(known_hours)
        .withColumn("in_span", lit(True))
        .unionByName(known_hours, allowMissingColumns=True)
        .unionByName(hourly_creations(events), allowMissingColumns=True)
        .groupBy("archive_hour")
        .agg(
            expr("coalesce(sum(n), 0) as n"),
            expr("coalesce(sum(n_delivered), 0) as n_delivered"),
            expr("count(in_span) > 0 as in_span"),
            expr("count(is_listed) > 0 as is_listed"),
        )
        .withColumn("period", utc_date("archive_hour"))
        .withColumn(
            "day_delivered", F.sum("n_delivered").over(Window.partitionBy("period"))
        )
        .withColumn("seems_archived", when(col("in_span"), seems_archived))
    )
    is_plausible = has_file | (
        col("expected_in_run") < _OUTAGE_EXPECTED_COUNT_THRESHOLD
    )
    is_archived = when(col("in_span"), col("seems_archived") & is_plausible)
    return _with_expected_gap_events(hourly).withColumn("is_archived", is_archived)


def _count_delivered_events(events: DataFrame) -> DataFrame:
    """Count events of all types per file hour, splitting daily files evenly across 24 hours."""
    hour = names.file_hour("file_name")
    day = names.parse_daily_file_date("file_name")
    day_hours = transform(
        sequence(lit(0), lit(23)),
        lambda hour_index: make_hour_timestamp(day, hour_index),
    )
    hours = when(day.isNotNull(), day_hours).when(hour.isNotNull(), array(hour))
    return (
        events.groupBy("file_name")
        .count()
        .withColumn("hours", hours)
        .selectExpr(
            "explode(hours) as archive_hour", "count / size(hours) as n_delivered"
        )
    )


def _with_expected_gap_events(hourly: DataFrame) -> DataFrame:
    """Add the expected event count over the ``seems_archived`` hours of each run without files.

    A day with a file always has at least one event, so one is subtracted from the daily median.
    """
    rolling_median = (
        percentile(nullifzero("day_delivered"), 0.5)
        .over(_centred_window())
        .alias("usual")
    )
    daily = (
        hourly.select("period", "day_delivered")
        .distinct()
        .select("period", rolling_median)
    )
    weighted = _with_seasonal_weight(
        hourly, when(col("day_delivered") > 0, col("n_delivered"))
    )
    is_empty_hour = col("seems_archived") & (col("n_delivered") == 0)
    expected = when(is_empty_hour, (col("usual") - 1) / 24 * col("weight"))
    time_window = Window.orderBy("archive_hour")
    run_window = Window.partitionBy("run")
    return (
        weighted.join(daily, "period", "left")
        .withColumn("run", count_if(col("n_delivered") > 0).over(time_window))
        .withColumn("expected_in_run", zeroifnull(F.sum(expected).over(run_window)))
    )


def _centred_window() -> WindowSpec:
    return Window.orderBy(unix_date("period")).rangeBetween(
        -_WINDOW_RADIUS_DAYS, _WINDOW_RADIUS_DAYS
    )


def _with_seasonal_weight(hourly: DataFrame, count: Column) -> DataFrame:
    """Add ``weight``, the product of the weekday and hour-of-day seasonal factors.

    Counts are normalized by their weekly mean so that neither growth nor a single spike dominates.
    """
    week_window = Window.partitionBy(WEEK.start(col("period")))
    normalized = hourly.withColumn(
        "relative", try_divide(count, avg(count).over(week_window))
    )

    def seasonal_factor(season_key: Column) -> Column:
        season_window = Window.partitionBy(season_key)
        total = zeroifnull(F.sum("relative").over(season_window))
        n = F.count("relative").over(season_window)
        return (total + _PRIOR_HOURS) / (n + _PRIOR_HOURS)

    weight = seasonal_factor(weekday("period")) * seasonal_factor(
        hour_of_day("archive_hour")
    )
    return normalized.withColumn("weight", weight)


def _with_level(daily: DataFrame) -> DataFrame:
    """Add ``level``: creations per unit of weight in nearby archived hours, with spikes capped.

    The level is null for days with no archived hours. Further into a gap, the window would
    contain progressively fewer archived hours, eventually just one.
    """
    window = _centred_window()
    median_level = percentile(try_divide("n_archived", "archived_weight"), 0.5).over(
        window
    )
    upper_bound = col("usual") + _SPIKE_LIMIT * sqrt(col("usual") + 1)
    total_weight = F.sum("archived_weight").over(window)
    level = try_divide(F.sum("n_trimmed").over(window), total_weight)
    return (
        daily.withColumn("usual", median_level * col("archived_weight"))
        .withColumn("n_trimmed", least("n_archived", upper_bound))
        .withColumn("level", when(col("archived_weight") > 0, level))
        .withColumn(
            "is_far_from_data", (col("n_hours_missing") > 0) & (total_weight == 0)
        )
    )


def _interpolate_level(level: Column) -> Column:
    """Linearly interpolate between the previous and next non-null levels."""
    day = unix_date("period")
    known_point = when(
        level.isNotNull(), struct(day.alias("day"), level.alias("level"))
    )
    prev_point = last(known_point, ignorenulls=True).over(Window.orderBy(day))
    next_point = last(known_point, ignorenulls=True).over(Window.orderBy(day.desc()))
    fraction = try_divide(day - prev_point.day, next_point.day - prev_point.day)
    return prev_point.level + fraction * (next_point.level - prev_point.level)
