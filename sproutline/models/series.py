"""Level, trend and forecast models for daily time series.

Inputs are daily aggregates rather than raw events, so each group has at most one row per day.
"""

from collections.abc import Sequence
from datetime import date, timedelta

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    ceil,
    col,
    count,
    count_if,
    date_from_unix_date,
    datediff,
    explode,
    expm1,
    get,
    greatest,
    isnotnull,
    least,
    lit,
    log,
    log1p,
    nullifzero,
    percentile,
    regr_sxx,
    regr_sxy,
    row_number,
    sqrt,
    try_divide,
    unix_date,
    when,
    zeroifnull,
)

from sproutline.functions.periods import DAY
from sproutline.functions.times import ARCHIVE_START
from sproutline.operators.calendar import date_sequence, fill_missing_days
from sproutline.operators.growth import roll_up

# Gains and coefficients smaller than this are rounding noise.
_EPSILON = 1e-9

# The forecast level uses this many recent days; trend and weekday effects use the full history.
_LEVEL_DAYS = 42
# Weights are integers that decay from this value for the latest day down to 1.
_WEIGHT_SCALE = 1_000_000
# The trend may move the forecast by at most this much, on the log scale.
_MAX_DRIFT = 0.25
# A run of empty days is an outage if at least this many creations were expected.
_OUTAGE_EXPECTED_COUNT_THRESHOLD = 8
# Clip residuals to this many standard deviations to limit one day's influence on the level.
_MAX_INFLUENCE = 3


def apply_exponential_smoothing(
    daily: DataFrame,
    keys: Sequence[str],
    smoothing_level: float = 0.2,
    smoothing_seasonal: float = 0.1,
) -> DataFrame:
    """Apply exponential smoothing with multiplicative weekday seasonality to each series.

    Adds ``expected``, the one-step-ahead forecast, and the ``smooth_level`` and ``weekday_factor``
    updated with the day's count. Missing days leave the state unchanged.
    """

    def smooth_series(series: pd.DataFrame) -> pd.DataFrame:
        series = series.sort_values("period")
        level = float(series["n"].iloc[0])
        factors = [1.0] * 7
        estimates = []
        for day, n in zip(series["period"], series["n"]):
            factor = factors[day % 7]
            expected = level * factor
            level = smoothing_level * n / factor + (1 - smoothing_level) * level
            factors[day % 7] = (
                smoothing_seasonal * n / level + (1 - smoothing_seasonal) * factor
            )
            estimates.append((expected, level, factors[day % 7]))
        series[["expected", "smooth_level", "weekday_factor"]] = estimates
        return series

    counts = daily.select(*keys, unix_date("period").alias("period"), "n")
    schema = f"{counts.schema.toDDL()}, expected double, smooth_level double, weekday_factor double"
    return _day_numbers_to_dates(
        counts.groupBy(*keys).applyInPandas(smooth_series, schema), "period"
    )


def segment_by_level_shifts(
    daily: DataFrame, max_change_points: int = 8, min_days: int = 14
) -> DataFrame:
    """Split a series where its level shifts, by binary segmentation of its log counts.

    Each change point maximizes the reduction in squared error while leaving at least ``min_days``
    days on both sides; ties go to the earliest. ``typical_n`` is a segment's geometric mean.
    """

    def segment_series(series: pd.DataFrame) -> pd.DataFrame:
        series = series.sort_values("period")
        days = series["period"].to_numpy()
        y = np.log(series["n"].to_numpy())
        prefix_sums = np.concatenate([[0.0], np.cumsum(y - y.mean())])
        splits = np.arange(len(y))
        bounds = np.array([0, len(y)])
        for _ in range(max_change_points):
            bound_index = np.searchsorted(bounds, splits, side="right")
            start = bounds[bound_index - 1]
            stop = bounds[bound_index]
            n_left = np.maximum(splits - start, 1)
            n_right = stop - splits
            shift = (prefix_sums[splits] - prefix_sums[start]) / n_left - (
                prefix_sums[stop] - prefix_sums[splits]
            ) / n_right
            is_valid_split = (splits - start >= min_days) & (n_right >= min_days)
            gains = np.where(
                is_valid_split, shift**2 * n_left * n_right / (stop - start), -np.inf
            )
            if gains.max() <= _EPSILON:
                break
            bounds = np.sort(
                np.append(bounds, np.argmax(gains >= gains.max() - _EPSILON))
            )
        starts, lengths = bounds[:-1], np.diff(bounds)
        return pd.DataFrame(
            {
                "first_day": days[starts],
                "last_day": days[starts + lengths - 1],
                "n_days": lengths,
                "typical_n": np.exp(np.add.reduceat(y, starts) / lengths),
            }
        )

    counts = daily.select(unix_date("period").alias("period"), "n")
    schema = "first_day int, last_day int, n_days bigint, typical_n double"
    return _day_numbers_to_dates(
        counts.groupBy().applyInPandas(segment_series, schema), "first_day", "last_day"
    )


def fit_trend(
    daily: DataFrame,
    keys: Sequence[str],
    origin: date = ARCHIVE_START,
    min_days: int = 14,
) -> DataFrame:
    """Fit ``log n = intercept + yearly_slope * years + weekend_effect * weekend`` by least squares.

    The model is two parallel lines, one for weekdays and one for weekends. Their common slope is
    computed from each group's centred moments, which are numerically stable far from ``origin``.
    """
    years = datediff("period", lit(origin)) / 365.25
    y = log("n")
    moments = daily.groupBy(*keys, (F.weekday("period") >= 5).alias("is_weekend")).agg(
        count("*").alias("n"),
        avg(years).alias("mean_t"),
        avg(y).alias("mean_y"),
        regr_sxx(y, years).alias("sxx"),
        regr_sxy(y, years).alias("sxy"),
    )
    slope = try_divide(F.sum("sxy"), F.sum("sxx"))

    def get_intercept(is_weekend: bool) -> Column:
        def get_moment(moment: str) -> Column:
            return F.max(when(col("is_weekend") == is_weekend, col(moment)))

        return get_moment("mean_y") - slope * get_moment("mean_t")

    fitted = moments.groupBy(*keys).agg(
        F.sum("n").alias("n_days"),
        get_intercept(False).alias("intercept"),
        slope.alias("yearly_slope"),
        (get_intercept(True) - get_intercept(False)).alias("weekend_effect"),
    )
    coefficients = {
        name: when(F.abs(name) < _EPSILON, 0.0).otherwise(col(name))
        for name in ("intercept", "yearly_slope", "weekend_effect")
    }
    is_valid_fit = (col("n_days") >= min_days) & isnotnull("weekend_effect")
    return fitted.where(is_valid_fit).withColumns(coefficients)


def forecast(
    daily: DataFrame, first_day: date, n_days: int = 28, half_life_days: int = 182
) -> DataFrame:
    """Forecast ``n_days`` from ``first_day`` using earlier data, alongside the actual counts.

    Log counts are modelled as a level plus a trend and a weekday effect. Each is estimated with
    medians, which are robust to spam waves and partially ingested days. Medians of small counts are
    coarse, so the mean of the recent residuals is added, each clipped to the expected noise range.
    The full history is used, with weights that halve for every ``half_life_days`` of later data.
    With no history, the forecast is 0.
    """
    day = unix_date("period")
    weekday = F.weekday("period")
    y = log1p("n")
    week_window = Window.orderBy(day).rangeBetween(-3, 3)
    history = (
        _exclude_outage_days(daily, first_day - timedelta(days=1), half_life_days)
        .withColumn("recency", row_number().over(Window.orderBy(day.desc())))
        .withColumn("weight", _decay_weight(col("recency"), half_life_days))
        .withColumn("is_recent", col("recency") <= _LEVEL_DAYS)
        .withColumn("swing", y - percentile(y, 0.5).over(week_window))
        .withColumn(
            "effect", _weighted_median(col("swing")).over(Window.partitionBy(weekday))
        )
        .withColumn(
            "level",
            _weighted_median(y - col("effect")).over(Window.partitionBy("is_recent")),
        )
    )

    def when_recent(value: Column, is_recent: bool = True) -> Column:
        return when(col("is_recent") == is_recent, value)

    baseline = expm1(col("level") + col("effect"))
    residual = _clip(col("n") - baseline, _MAX_INFLUENCE * sqrt(baseline + 1))
    level_delta = F.max(when_recent(col("level"))) - F.max(
        when_recent(col("level"), False)
    )
    day_delta = _weighted_median(when_recent(day)) - _weighted_median(
        when_recent(day, False)
    )
    effects = [
        F.max(when(weekday == weekday_index, col("effect")))
        for weekday_index in range(7)
    ]
    model = history.agg(
        F.max(when_recent(col("level"))).alias("level"),
        _weighted_median(when_recent(day)).alias("level_day"),
        avg(when_recent(residual)).alias("correction"),
        zeroifnull(level_delta / day_delta).alias("slope"),
        array(*effects).alias("effects"),
    )

    horizon = date_sequence(lit(first_day), lit(first_day + timedelta(days=n_days - 1)))
    drift = _clip(col("slope") * (day - col("level_day")), lit(_MAX_DRIFT))
    fitted = expm1(col("level") + drift + zeroifnull(get("effects", weekday)))
    predicted = greatest(fitted + col("correction"), lit(0.0))
    return (
        model.withColumn("period", explode(horizon))
        .join(daily, "period", "left")
        .select(
            "period", zeroifnull("n").alias("n_actual"), predicted.alias("n_forecast")
        )
    )


def _exclude_outage_days(
    daily: DataFrame, last_day: date, half_life_days: int
) -> DataFrame:
    """Return the series through ``last_day`` with empty days zero-filled and outage days removed.

    A run of empty days is an outage if its expected creation count reaches the threshold. A
    non-empty day always has at least one creation, so one is subtracted from the daily median.
    """
    sentinel_row = daily.sparkSession.range(1).select(lit(last_day), lit(0))
    history = daily.where(col("period") <= lit(last_day)).union(sentinel_row)
    time_window = Window.orderBy("period")
    unbounded_window = time_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    run_length = count_if(col("n") == 0).over(Window.partitionBy("run"))
    return (
        fill_missing_days(roll_up(history, DAY))
        .withColumn("run", count_if(col("n") > 0).over(time_window))
        .withColumn("later_runs", F.max("run").over(unbounded_window) - col("run"))
        .withColumn("weight", _decay_weight(col("later_runs"), half_life_days))
        .withColumn(
            "expected", _weighted_median(nullifzero("n")).over(unbounded_window) - 1
        )
        .withColumn("expected_in_run", run_length * col("expected"))
        .where(
            (col("n") > 0) | (col("expected_in_run") < _OUTAGE_EXPECTED_COUNT_THRESHOLD)
        )
        .select("period", "n")
    )


def _decay_weight(age: Column, half_life: int) -> Column:
    return greatest(ceil(_WEIGHT_SCALE * F.pow(0.5, age / half_life)), lit(1))


def _weighted_median(value: Column) -> Column:
    """Return the median of ``value``, weighted by the ``weight`` column."""
    return percentile(value, 0.5, col("weight"))


def _clip(value: Column, limit: Column) -> Column:
    return greatest(least(value, limit), -limit)


def _day_numbers_to_dates(df: DataFrame, *columns: str) -> DataFrame:
    """Convert epoch-day columns back to dates.

    Dates pass through pandas as integers because Spark supports a wider date range than Python.
    """
    return df.withColumns({name: date_from_unix_date(name) for name in columns})
