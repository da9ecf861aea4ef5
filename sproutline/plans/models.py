"""Statistical models for trends, forecasts, creator segmentation and outage losses."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from sproutline.models import automation, clusters, outages, series, survival
from sproutline.operators.trends import daily_counts_by_type, daily_creations
from sproutline.scratch import materialize
from sproutline.sources.dataset import Dataset


def smoothed_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply exponential smoothing with weekly seasonality to each event type's daily counts.

    Each ``type`` and ``period`` has its count ``n``, the count ``expected`` from earlier days, and
    the updated ``smooth_level`` and ``weekday_factor``.
    """
    typed_events = Dataset(spark, data_dir).events().filter("type is not null")
    return series.apply_exponential_smoothing(
        daily_counts_by_type(typed_events), ["type"]
    )


def fit_growth_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a log-linear growth trend with a weekend effect for each event type.

    Each ``type`` with enough days has ``n_days``, ``intercept``, ``yearly_slope`` and
    ``weekend_effect``.
    """
    typed_events = Dataset(spark, data_dir).events().filter("type is not null")
    return series.fit_trend(daily_counts_by_type(typed_events), ["type"])


def trend_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment the daily series at sustained level shifts.

    Each segment has its ``first_day`` and ``last_day``, the number ``n_days`` of days with
    creations, and the geometric mean of their counts, ``typical_n``.
    """
    return series.segment_by_level_shifts(
        daily_creations(Dataset(spark, data_dir).events())
    )


def forecast_daily_creations(
    spark: SparkSession, data_dir: str, first_day: date = date(2018, 11, 19)
) -> DataFrame:
    """Forecast four weeks of daily creations from the history before ``first_day``.

    Each ``period`` has ``n_actual`` and ``n_forecast`` for comparison.
    """
    daily_counts = materialize(
        daily_creations(Dataset(spark, data_dir).events()), "daily-counts"
    )
    return series.forecast(daily_counts, first_day)


def predict_repository_survival(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2018, 10, 1),
    last_day: date = date(2018, 12, 31),
) -> DataFrame:
    """Predict whether each new repository gets a push within 30 days, an early sign of real growth.

    Each ``repo_id`` created in the date range has its predicted ``probability`` and the observed
    outcome ``was_pushed``.
    """
    return survival.predict_survival(
        Dataset(spark, data_dir).events(), first_day, last_day
    )


def cluster_creators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group creators into four clusters by their create, push, issue and watch activity.

    Each ``actor_id`` has its ``n_events`` and a ``cluster_id`` from 0 to 3, in ascending order of
    the cluster's share of creations.
    """
    features = clusters.creator_points(Dataset(spark, data_dir).events())
    return clusters.cluster_points(features).select(
        "actor_id", "n_events", "cluster_id"
    )


def automated_creator_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each creator's likelihood of being a bot or spammer, with supporting evidence.

    Each ``actor_id`` has ``n_creations``, ``peak_per_hour``, ``score``, ``is_automated`` and
    ``evidence``: login, burst, clockwork or model. For accounts in the training set, ``example_of``
    holds the label: program or person.
    """
    return automation.score_creators(Dataset(spark, data_dir).events())


def detect_automated_creators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect bot and spam accounts and compute daily growth excluding them.

    Each ``period`` has the total creation count ``n_all``, the count ``n_automated`` from those
    accounts, and the remainder ``n`` with its ``growth_rate``.
    """
    events = Dataset(spark, data_dir).events()
    return automation.growth_without_automated(
        events, automation.score_creators(events)
    )


def estimate_outage_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct the daily series by imputing creations for hours missing from the archive.

    Each ``period`` has ``n_hours_missing``, ``n_observed``, the estimate ``n_lost``,
    ``n_corrected`` (observed plus lost) and its ``growth_rate``. A day with no archived hour within
    two weeks is flagged ``is_far_from_data`` and has only a rough estimate, ``n_guessed``, in place
    of the last three.
    """
    data = Dataset(spark, data_dir)
    return outages.corrected_daily_series(data.events(), data.ledger())
