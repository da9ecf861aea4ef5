"""Classify repository creators as automated (bots or spammers) or human.

Training labels come from heuristics, so no manual labelling is needed. A bot login, dozens of
repositories within an hour, or creations at regular intervals label an account as automated. Other
activity on many days labels it as human. A classifier is trained on these examples using volume,
timing, naming and activity features. The columns used by the flagging rules are excluded to avoid
label leakage, and the classifier alone decides every account that no rule flags.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    bool_or,
    call_function,
    coalesce,
    col,
    count,
    count_if,
    expr,
    floor,
    greatest,
    isnotnull,
    lag,
    lit,
    unix_seconds,
    when,
)

from sproutline.functions.events import PUSH, is_bot_login, has_type
from sproutline.functions.times import hour_of_day
from sproutline.models.logistic import fit_predict_probability
from sproutline.operators.events import flatten_events, creations, dated
from sproutline.operators.growth import count_by_period, with_growth
from sproutline.scratch import materialize

# Creations in any 60-minute window that indicate automation, outright or with little other activity.
AUTOMATED_PEAK_THRESHOLD = 20
ABANDONED_PEAK_THRESHOLD = 5
# Periodic: at least this many long gaps between creations, and at least half, match the previous gap.
AUTOMATED_PERIODICITY_THRESHOLD = 10
# Minimum days with non-creation activity for an account to be labelled human.
HUMAN_DAYS_THRESHOLD = 3
# Accounts with fewer creations carry too little signal for the classifier to train on or flag.
MIN_CREATIONS = 3

# Features are rounded so that similar accounts aggregate into a few weighted training examples.
_FEATURES = {
    "volume": "round(ln(n_creations), 1)",
    "haste": "round(n_short_pauses / n_creations, 1)",
    "round_the_clock": "round(bit_count(hours_of_day) / 24, 1)",
    "creation_share": "round(n_creations / n_events, 1)",
    "follow_up": "round(ln((n_pushes + 1) / (n_creations + 1)), 1)",
    "described_share": "round(n_described / n_creations, 1)",
    "numbered_name_share": "round(n_numbered_names / n_creations, 1)",
    "numbered_login": "has_numbered_login",
}
_SHORT_PAUSE_MINUTES = 5
# The classes are easily separable, so the model needs strong regularization to use every feature.
_REG_PARAM = 0.03


def score_creators(events: DataFrame) -> DataFrame:
    """Return a ``score`` from 0 to 1 and ``is_automated`` for each account with a dated creation.

    ``evidence`` is the source of the decision: ``login``, ``burst``, ``clockwork`` or ``model``.
    ``example_of`` is the heuristic training label, if any: ``program`` or ``person``.
    """
    profiles = materialize(_build_account_profiles(events), "creator-profiles")
    is_periodic = expr(
        f"n_beats >= greatest({AUTOMATED_PERIODICITY_THRESHOLD}, n_pauses / 2)"
    )
    evidence = (
        when(col("has_bot_login"), "login")
        .when(col("peak_per_hour") >= AUTOMATED_PEAK_THRESHOLD, "burst")
        .when(is_periodic, "clockwork")
        .otherwise("model")
    )
    features = {name: expr(formula) for name, formula in _FEATURES.items()}
    accounts = profiles.withColumns({**features, "evidence": evidence}).select(
        "*", _training_label()
    )
    has_min_creations = col("n_creations") >= MIN_CREATIONS
    labelled = accounts.withColumn("label", col("example_of") == "program")
    examples = labelled.filter(has_min_creations & isnotnull("label"))
    probability = fit_predict_probability(
        examples, list(features), "label", balanced=True, penalty=_REG_PARAM
    )
    score = when(col("evidence") == "model", probability).otherwise(1.0)
    is_likely_automated = has_min_creations & (score > 0.5)
    return accounts.select(
        "actor_id",
        "n_creations",
        "peak_per_hour",
        score.alias("score"),
        ((col("evidence") != "model") | is_likely_automated).alias("is_automated"),
        "evidence",
        "example_of",
    )


def growth_without_automated(events: DataFrame, scores: DataFrame) -> DataFrame:
    """Return daily creation counts ``n`` and their growth, excluding automated accounts.

    Creations are pre-aggregated to one row per account and day to limit skew in the join to scores.
    """
    actor_days = count_by_period(dated(creations(events)), keys=["actor_id"])
    automated = scores.filter("is_automated").select("actor_id", "is_automated")
    daily = (
        actor_days.join(automated, "actor_id", "left")
        .groupBy("period")
        .agg(
            expr("sum(n) as n_all"), expr("sum(if(is_automated, n, 0)) as n_automated")
        )
    )
    return with_growth(daily.withColumn("n", col("n_all") - col("n_automated")))


def _training_label() -> Column:
    """Return the heuristic training label: ``program``, ``person`` or null.

    Small bursts with little other activity do not flag an account, but are labelled ``program`` so
    that the model does not rely on volume alone.
    """
    peak = col("peak_per_hour")
    active_days = col("n_working_days")
    is_abandoned = (peak >= ABANDONED_PEAK_THRESHOLD) & (peak > 2 * active_days)
    has_sustained_activity = active_days >= greatest(
        lit(HUMAN_DAYS_THRESHOLD), "n_creations"
    )
    automated_label = when((col("evidence") != "model") | is_abandoned, "program")
    return automated_label.when(has_sustained_activity, "person").alias("example_of")


def _build_account_profiles(events: DataFrame) -> DataFrame:
    """Aggregate activity metrics per account, deduplicating redelivered creations.

    Creations are pre-aggregated by minute, so window size is bounded by time, not event volume.
    """
    count_columns = [
        "n_events",
        "n_creations",
        "n_pushes",
        "n_described",
        "n_numbered_names",
    ]
    aggregations = [
        *(F.sum(name).alias(name) for name in [*count_columns, "n_working_days"]),
        *(
            bool_or(name).alias(name)
            for name in ["has_bot_login", "has_numbered_login"]
        ),
        bit_or("hours_of_day").alias("hours_of_day"),
    ]
    minute = floor(unix_seconds("creation_time") / 60).alias("minute")
    actor_window = Window.partitionBy("actor_id").orderBy("minute")
    gap = col("pause")
    per_minute = (
        _extract_account_activity(events)
        .groupBy("actor_id", minute)
        .agg(*aggregations)
        .withColumn(
            "in_last_hour", F.sum("n_creations").over(actor_window.rangeBetween(-59, 0))
        )
        .withColumn("pause", col("minute") - lag("minute").over(actor_window))
        .withColumn("is_beat", F.abs(gap - lag(gap).over(actor_window)) <= 1)
    )
    is_long_gap = gap > _SHORT_PAUSE_MINUTES
    accounts = per_minute.groupBy("actor_id").agg(
        *aggregations,
        F.max("in_last_hour").alias("peak_per_hour"),
        count_if(is_long_gap).alias("n_pauses"),
        count_if(is_long_gap & col("is_beat")).alias("n_beats"),
        (F.sum("n_creations") - count_if(is_long_gap) - 1).alias("n_short_pauses"),
    )
    return accounts.filter("n_creations > 0")


def _extract_account_activity(events: DataFrame) -> DataFrame:
    """Return, for each account, one row per distinct creation and one per day of other events."""

    def when_creation(column: str) -> Column:
        return when(col("is_creation"), col(column))

    def any_match(condition: Column) -> Column:
        return count_if(condition) > 0

    is_creation = any_match(col("is_creation"))
    hour_bit = call_function(
        "shiftleft", lit(1), hour_of_day(when_creation("created_time"))
    )
    dedup_keys = [
        when_creation("created_time").alias("creation_time"),
        when_creation("subject"),
    ]
    return (
        dated(flatten_events(events))
        .filter("actor_id is not null")
        .withColumn("subject", coalesce(col("repo_id").cast("string"), "id"))
        .groupBy("actor_id", "event_date", *dedup_keys)
        .agg(
            when(is_creation, 1).otherwise(count("*")).alias("n_events"),
            is_creation.cast("int").alias("n_creations"),
            (~is_creation).cast("int").alias("n_working_days"),
            count_if(has_type(PUSH)).alias("n_pushes"),
            any_match(when_creation("description") != "")
            .cast("int")
            .alias("n_described"),
            any_match(when_creation("repo_name").rlike(r"\d\z"))
            .cast("int")
            .alias("n_numbered_names"),
            any_match(is_bot_login(when_creation("actor_login"))).alias(
                "has_bot_login"
            ),
            any_match(when_creation("actor_login").rlike(r"\d{3}")).alias(
                "has_numbered_login"
            ),
            bit_or(hour_bit).alias("hours_of_day"),
        )
    )
