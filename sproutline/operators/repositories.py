"""Repository lifecycle analytics: creation, activity, fork lineage and communities."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    date_add,
    datediff,
    expr,
    isnotnull,
    lead,
    least,
    lit,
    spark_partition_id,
    struct,
    when,
)

from sproutline.functions.events import FORK, PUSH, has_type
from sproutline.functions.periods import MONTH, WEEK
from sproutline.functions.times import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    seconds_between,
    utc_date,
)
from sproutline.operators import graphs
from sproutline.operators.events import (
    flatten_events,
    creations,
    dated,
    with_event_time,
)
from sproutline.operators.growth import base_period_value, count_by_period, with_growth
from sproutline.operators.joins import join_lookup
from sproutline.operators.ranking import lower_median, top_per_group
from sproutline.scratch import materialize, materialize_with_count

REGISTRY_SCHEMA = """repo_id bigint, repo_name string, named_time timestamp, created_time timestamp,
    first_seen timestamp, last_seen timestamp, n_events bigint"""


def births(events: DataFrame) -> DataFrame:
    """Return the time of each repository's earliest dated creation event as ``birth_time``."""
    creation_events = dated(creations(events)).filter("repo_id is not null")
    return creation_events.groupBy("repo_id").agg(
        F.min("created_time").alias("birth_time")
    )


def growth_by_origin(events: DataFrame) -> DataFrame:
    """Compute the monthly growth of distinct new repositories by origin.

    The ``origin`` is ``created`` if the repository has a creation event, otherwise ``forked`` if
    a fork event produced it, otherwise ``unknown``. Each repository is counted in the month of
    its earliest event of that kind.
    """
    origins = ["created", "forked", "unknown"]
    fork_id = when(has_type(FORK), col("payload.forkee.id"))
    repo_events = dated(
        flatten_events(events.withColumn("fork_id", fork_id))
    ).selectExpr(
        "stack(2, repo_id, if(is_creation, 'created', 'unknown'), fork_id, 'forked') as (id, kind)",
        "event_date",
    )
    first_seen_dates = (
        repo_events.filter("id is not null")
        .groupBy("id")
        .agg(
            *(
                expr(f"min(if(kind = '{o}', event_date, null))").alias(o)
                for o in origins
            )
        )
    )
    repo_origins = first_seen_dates.select(
        coalesce(*(when(isnotnull(origin), origin) for origin in origins)).alias(
            "origin"
        ),
        coalesce(*origins).alias("event_date"),
    )
    return with_growth(
        count_by_period(repo_origins, MONTH, ["origin"]), MONTH, ["origin"]
    )


def compute_push_delays(events: DataFrame, creation_times: DataFrame) -> DataFrame:
    """Return each push at or after repository creation, with its date and ``delay`` in seconds."""
    pushes = events.filter(has_type(PUSH)).selectExpr(
        "repo.id as repo_id", "created_at"
    )
    matched = join_lookup(
        pushes.filter("repo_id is not null"),
        creation_times.select("repo_id", "birth_time"),
        ["repo_id"],
        spread_by=["created_at", spark_partition_id()],
    )
    delay = seconds_between("birth_time", "created_time").alias("delay")
    return (
        with_event_time(matched)
        .select("repo_id", "event_date", delay)
        .filter("delay >= 0")
    )


def with_first_push_delay(events: DataFrame, creation_times: DataFrame) -> DataFrame:
    """Add ``wait``, the seconds from repository creation to first push, or null if never pushed."""
    first_push_delays = (
        compute_push_delays(events, creation_times)
        .groupBy("repo_id")
        .agg(F.min("delay").alias("wait"))
    )
    return creation_times.join(first_push_delays, "repo_id", "left")


def first_push_summary(events: DataFrame) -> DataFrame:
    """Summarize time to first push by creation month, with repository counts and median delay."""
    creation_times = materialize(births(events), "births")
    delay_histogram = materialize(
        with_first_push_delay(events, creation_times)
        .groupBy(MONTH.start(utc_date("birth_time")).alias("period"), "wait")
        .agg(count("*").alias("n")),
        "waits",
    )
    monthly_counts = delay_histogram.groupBy("period").agg(
        expr("sum(n) as n_repos"),
        expr("sum(if(wait is null, 0, n)) as n_pushed"),
        expr(f"sum(if(wait <= {SECONDS_PER_HOUR}, n, 0)) as n_within_hour"),
        expr(f"sum(if(wait <= {SECONDS_PER_DAY}, n, 0)) as n_within_day"),
    )
    medians = lower_median(
        delay_histogram.filter("wait is not null"), ["period"], "wait"
    )
    return monthly_counts.join(
        medians.withColumnRenamed("median", "median_wait"), "period", "left"
    )


def rank_weekly_trending(events: DataFrame, k: int = 10) -> DataFrame:
    """Return each week's top ``k`` repositories by gain in distinct active accounts."""
    weekly = (
        dated(flatten_events(events))
        .filter("repo_id is not null and actor_id is not null")
        .groupBy("repo_id", WEEK.start(col("event_date")).alias("period"))
        .agg(count_distinct("actor_id").alias("n"))
        .withColumn(
            "n_before", coalesce(base_period_value("n", WEEK, ["repo_id"]), lit(0))
        )
    )
    gain = col("n") - col("n_before")
    top_repos = top_per_group(
        weekly.filter(gain > 0), ["period"], [gain.desc(), "repo_id"], k
    )
    return top_repos.select("period", "position", "repo_id", "n", "n_before")


def count_rolling_active(
    events: DataFrame, window_days: Sequence[int] = (1, 7, 28)
) -> DataFrame:
    """Compute exact active repository counts over trailing windows for each day with events.

    Each active day starts an interval that lasts at most until the repository's next active day.
    A repository's intervals never overlap, so distinct counts reduce to sums. Intervals are
    aggregated by start and length before being exploded into days, so event rows never fan out.
    """
    active_days = (
        dated(flatten_events(events))
        .filter("repo_id is not null")
        .select("repo_id", "event_date")
        .distinct()
    )
    next_active_day = lead("event_date").over(
        Window.partitionBy("repo_id").orderBy("event_date")
    )
    length = least(datediff(next_active_day, "event_date"), lit(max(window_days)))
    interval_counts = (
        active_days.withColumn("length", length)
        .groupBy("event_date", "length")
        .agg(count("*").alias("n"))
    )
    return (
        interval_counts.selectExpr("*", "explode(sequence(0, length - 1)) as age")
        .groupBy(date_add("event_date", "age").alias("period"))
        .agg(
            F.min("age").alias("least_age"),
            *(
                expr(f"sum(if(age < {days}, n, 0)) as active_{days}")
                for days in window_days
            ),
        )
        .filter("least_age = 0")
        .drop("least_age")
    )


def build_registry_entries(events: DataFrame) -> DataFrame:
    """Build one registry entry per dated repository event, including its source file name."""
    return (
        dated(flatten_events(events))
        .filter("repo_id is not null")
        .selectExpr(
            "repo_id",
            "repo_name",
            "if(repo_name is null, null, created_time) as named_time",
            "if(is_creation, created_time, null) as created_time",
            "created_time as first_seen",
            "created_time as last_seen",
            "1L as n_events",
            "file_name",
        )
    )


def merge_registry_entries(entries: DataFrame) -> DataFrame:
    """Merge entries into one record per repository. The merge is commutative and associative.

    Selecting the latest name requires a sort, so entries are first aggregated by name, which
    does not.
    """
    agg_exprs = [
        F.min("created_time").alias("created_time"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.sum("n_events").alias("n_events"),
    ]
    merged = (
        entries.groupBy("repo_id", "repo_name")
        .agg(F.max("named_time").alias("named_time"), *agg_exprs)
        .groupBy("repo_id")
        .agg(F.max(struct("named_time", "repo_name")).alias("latest"), *agg_exprs)
    )
    return merged.select("*", "latest.*").select(*entries.columns)


def resolve_fork_lineage(events: DataFrame) -> DataFrame:
    """Return each fork's parent, root repository, depth and the number of forks under that root.

    If multiple parents are recorded, the smallest id is used. A fork whose ancestry contains a
    cycle has no root.
    """
    parents = (
        events.filter(has_type(FORK))
        .selectExpr("payload.forkee.id as node", "repo.id as parent")
        .filter("node != parent")
        .groupBy("node")
        .agg(F.min("parent").alias("parent"))
    )
    lineage = graphs.find_roots(parents)
    fork_counts = lineage.groupBy("root").agg(count("*").alias("family_size"))
    return join_lookup(
        lineage, fork_counts, ["root"], spread_by=["node"], how="left"
    ).selectExpr(
        "node as repo_id",
        "parent as parent_id",
        "root as root_id",
        "cast(depth as int) as depth",
        "family_size",
    )


def find_communities(events: DataFrame) -> DataFrame:
    """Group repositories with pushes into connected components linked by shared pushers.

    Each account's repositories are linked to its anchor, the one with the smallest id. This gives
    the same components as linking all pairs, with only one edge per account-repository pair.
    """
    pushes = events.filter(has_type(PUSH)).selectExpr(
        "actor.id as actor_id", "repo.id as repo_id"
    )
    actor_repo_pairs, n_pairs = materialize_with_count(
        pushes.dropna().distinct(), "links"
    )
    anchors = actor_repo_pairs.groupBy("actor_id").agg(F.min("repo_id").alias("anchor"))
    pairs_with_anchor = join_lookup(
        actor_repo_pairs, anchors, ["actor_id"], ["repo_id"], n_rows=n_pairs
    )
    edges = materialize(pairs_with_anchor, "ties")
    components = graphs.connected_components(
        edges.selectExpr("repo_id as a", "anchor as b")
    )

    # Each account has exactly one anchor, so counting it there avoids double counting.
    repos = edges.groupBy("repo_id").agg(
        expr("count_if(repo_id = anchor) as n_anchored")
    )
    members = materialize(
        repos.join(components, repos.repo_id == components.node, "left").selectExpr(
            "repo_id", "n_anchored", "coalesce(component, repo_id) as component"
        ),
        "members",
    )
    community_stats = members.groupBy("component").agg(
        F.min("repo_id").alias("community_id"),
        count("*").alias("n_repos"),
        F.sum("n_anchored").alias("n_actors"),
    )
    enriched = join_lookup(
        members, community_stats, ["component"], ["repo_id"], n_rows=n_pairs
    )
    return enriched.select("repo_id", "community_id", "n_repos", "n_actors")
