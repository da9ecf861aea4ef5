"""Predict at creation time whether a repository will receive a push."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, isnotnull, lit, log, struct, when

from sproutline.functions.events import is_bot_login
from sproutline.functions.times import to_epoch_hour, utc_date
from sproutline.models.logistic import fit_predict_probability
from sproutline.operators.events import creations, dated
from sproutline.operators.joins import join_lookup
from sproutline.operators.repositories import with_first_push_delay
from sproutline.scratch import materialize

# A repository counts as used if it is pushed to within this time.
HORIZON = timedelta(days=30)

_FEATURES = (
    "in_organization",
    "has_description",
    "is_private",
    "by_bot",
    "is_hurried",
    "haste",
)


def predict_survival(events: DataFrame, first_day: date, last_day: date) -> DataFrame:
    """Score the repositories created from ``first_day`` through ``last_day``.

    Training uses only repositories whose outcome was final before ``first_day``, and features use
    only data available at creation time. No later event can leak into ``probability``, so it can
    be evaluated against the actual outcome, ``was_pushed``.
    """
    repo_features = materialize(
        _build_creation_features(events, last_day), "birth-features"
    )
    was_pushed = coalesce(col("wait") <= HORIZON.total_seconds(), lit(False))
    outcomes = materialize(
        with_first_push_delay(events, repo_features).withColumn(
            "was_pushed", was_pushed
        ),
        "outcomes",
    )
    creation_date = utc_date("birth_time")
    training = outcomes.filter(creation_date < lit(first_day - HORIZON))
    probability = fit_predict_probability(training, _FEATURES, "was_pushed")
    holdout = outcomes.filter(creation_date >= lit(first_day))
    return holdout.select("repo_id", "was_pushed", probability.alias("probability"))


def _build_creation_features(events: DataFrame, last_day: date) -> DataFrame:
    """Build features from the creation event and the account's running creation count that hour."""
    creation = struct(
        col("created_time").alias("birth_time"),
        "actor_id",
        isnotnull("org_id").alias("in_organization"),
        expr("coalesce(description != '', false)").alias("has_description"),
        expr("public <=> false").alias("is_private"),
        is_bot_login(col("actor_login")).eqNullSafe(True).alias("by_bot"),
    )
    repos = materialize(
        dated(creations(events))
        .filter(isnotnull("repo_id") & (col("event_date") <= lit(last_day)))
        .groupBy("repo_id")
        .agg(F.min(creation).alias("birth"))
        .select("repo_id", "birth.*"),
        "births",
    )
    # Pre-aggregate by second so that each window partition has at most 3,600 rows.
    actor_hour_window = Window.partitionBy(
        "actor_id", to_epoch_hour("birth_time")
    ).orderBy("birth_time")
    running_counts = (
        repos.groupBy("actor_id", "birth_time")
        .count()
        .select(
            "actor_id",
            "birth_time",
            F.sum("count").over(actor_hour_window).alias("n_this_hour"),
        )
        .filter("n_this_hour > 1")
    )
    repos_with_counts = join_lookup(
        repos,
        running_counts,
        ["actor_id", "birth_time"],
        spread_by=["repo_id"],
        how="left",
    )
    # A burst of creations suggests spam, except from declared bots, where it is normal.
    is_burst = isnotnull("n_this_hour") & ~col("by_bot")
    log_burst_size = when(is_burst, F.round(log("n_this_hour"), 1)).otherwise(0.0)
    return repos_with_counts.withColumns(
        {"is_hurried": is_burst, "haste": log_burst_size}
    )
