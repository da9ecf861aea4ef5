"""Repository creator analytics: rankings, growth, retention and bursts.

The data is skewed: one actor may account for a third of all events. Rows are therefore always
aggregated by actor and period before any per-actor window, which then has at most one row per period.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    floor,
    isnotnull,
    isnull,
    lag,
    lead,
    unix_seconds,
    when,
)

from sproutline.functions.periods import MONTH
from sproutline.operators.events import creations, dated
from sproutline.operators.growth import base_period_value, count_by_period, with_growth
from sproutline.operators.joins import join_lookup
from sproutline.operators.ranking import top_per_group
from sproutline.scratch import materialize_with_count

BURST_GAP_SECONDS = 600
MIN_BURST_REPOSITORIES = 5
BULK_CREATION_THRESHOLD = 5


def top_creators(events: DataFrame, k: int = 10) -> DataFrame:
    """Return each month's top ``k`` actors by creations, with their share of the monthly total."""
    monthly_counts = count_by_period(dated(creations(events)), MONTH, ["actor_id"])
    monthly_totals = monthly_counts.groupBy("period").agg(F.sum("n").alias("n_month"))
    # Rank the null actor last instead of filtering it out first, so both branches share one scan.
    order_by = [isnull("actor_id"), desc("n"), "actor_id"]
    top_actors = top_per_group(monthly_counts, ["period"], order_by, k).filter(
        "actor_id is not null"
    )
    return top_actors.join(monthly_totals, "period").selectExpr(
        "period", "position", "actor_id", "n", "n / n_month as month_share"
    )


def decompose_creator_growth(events: DataFrame) -> DataFrame:
    """Break down the monthly change in creations by new, returning, continuing and churned creators."""
    month_index = MONTH.position(col("period"))
    actor_window = Window.partitionBy("actor_id").orderBy("period")
    actor_months = _count_by_actor_month(events).select(
        "period",
        "n",
        (month_index - lag(month_index).over(actor_window)).alias("months_since"),
        (lead(month_index).over(actor_window) - month_index).alias("months_until"),
        lag("n").over(actor_window).alias("n_previous"),
    )
    monthly_totals = actor_months.groupBy("period").agg(
        expr("sum(n) as n"),
        expr("sum(if(months_since is null, n, 0)) as from_new"),
        expr("sum(if(months_since > 1, n, 0)) as from_returning"),
        expr("sum(if(months_since = 1, n - n_previous, 0)) as from_continuing"),
        expr("sum(if(months_until = 1, 0, n)) as n_leaving"),
    )
    return monthly_totals.select(
        "period",
        "n",
        base_period_value("n", MONTH).alias("n_before"),
        "from_new",
        "from_returning",
        "from_continuing",
        base_period_value("n_leaving", MONTH).alias("from_lost"),
    ).fillna(0)


def cohort_retention(events: DataFrame) -> DataFrame:
    """Compute monthly creator retention, with cohorts defined by the month of first creation."""
    cohort = F.min("period").over(Window.partitionBy("actor_id"))
    months_later = MONTH.position(col("period")) - MONTH.position(col("cohort"))
    return (
        _count_by_actor_month(events)
        .withColumn("cohort", cohort)
        .groupBy("cohort", months_later.alias("months_later"))
        .agg(count("*").alias("n_creators"))
        # Every member is active in the cohort's first month, so the maximum is the cohort size.
        .withColumn(
            "cohort_size", F.max("n_creators").over(Window.partitionBy("cohort"))
        )
        .withColumn("retention", col("n_creators") / col("cohort_size"))
    )


def detect_bursts(
    events: DataFrame,
    gap_seconds: int = BURST_GAP_SECONDS,
    min_repos: int = MIN_BURST_REPOSITORIES,
) -> DataFrame:
    """Sessionize each actor's creations, starting a new session after a gap over ``gap_seconds``.

    Events are bucketed into time slots of ``gap_seconds``, so a session cannot break within a slot.
    The windows then run over an actor's slots, which are bounded by the time range, instead of
    individual events. Only sessions with at least ``min_repos`` distinct repositories are returned.
    """
    slot = floor(unix_seconds("created_time") / gap_seconds).alias("slot")
    valid_creations = dated(creations(events)).filter(
        "actor_id is not null and repo_id is not null"
    )
    deduplicated = valid_creations.select(
        "actor_id", slot, "repo_id", "created_time"
    ).distinct()
    unique_creations, n_creations = materialize_with_count(deduplicated, "creations")

    actor_window = Window.partitionBy("actor_id").orderBy("slot")
    idle_seconds = unix_seconds("first_time") - unix_seconds(
        lag("last_time").over(actor_window)
    )
    session_window = Window.partitionBy("actor_id", "run")
    candidate_slots = (
        unique_creations.groupBy("actor_id", "slot")
        .agg(
            F.min("created_time").alias("first_time"),
            F.max("created_time").alias("last_time"),
            count("*").alias("n"),
        )
        .withColumn("starts_run", idle_seconds > gap_seconds)
        .withColumn("run", count_if("starts_run").over(actor_window))
        .select(
            "actor_id",
            "slot",
            F.min("first_time").over(session_window).alias("first_time"),
            F.max("last_time").over(session_window).alias("last_time"),
            F.sum("n").over(session_window).alias("n_creations"),
        )
        .filter(col("n_creations") >= min_repos)
    )
    salt_columns = ["repo_id", "created_time"]
    return (
        join_lookup(
            unique_creations,
            candidate_slots,
            ["actor_id", "slot"],
            salt_columns,
            n_rows=n_creations,
        )
        .groupBy("actor_id", "first_time", "last_time")
        .agg(count_distinct("repo_id").alias("n_repos"))
        .filter(col("n_repos") >= min_repos)
    )


def growth_without_bulk(
    events: DataFrame, bulk_threshold: int = BULK_CREATION_THRESHOLD
) -> DataFrame:
    """Compute daily growth, excluding actor-days with at least ``bulk_threshold`` creations."""
    actor_days = count_by_period(dated(creations(events)), keys=["actor_id"])
    is_bulk = isnotnull("actor_id") & (col("n") >= bulk_threshold)
    n_bulk = when(is_bulk, col("n")).otherwise(0)
    daily_counts = actor_days.groupBy("period").agg(
        F.sum(col("n") - n_bulk).alias("n"), F.sum(n_bulk).alias("n_bulk")
    )
    return with_growth(daily_counts)


def _count_by_actor_month(events: DataFrame) -> DataFrame:
    creations_with_actor = dated(creations(events)).filter("actor_id is not null")
    return count_by_period(creations_with_actor, MONTH, ["actor_id"])
