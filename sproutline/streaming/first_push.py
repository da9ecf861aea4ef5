"""Match each repository creation to its first push within an hour, regardless of arrival order.

A stream-stream join would pair every creation of a busy repository with every one of its pushes.
Instead, the state stores the distinct creation and push times in epoch seconds per repository and
clock hour. This bounds it to 3,600 values of each kind per key, regardless of event volume.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, expr, lit, unix_seconds, when
from pyspark.sql.streaming import StreamingQuery

from sproutline.functions.events import PUSH, has_type
from sproutline.functions.times import SECONDS_PER_HOUR, to_epoch_hour, seconds_between
from sproutline.operators.events import flatten_events, dated
from sproutline.site import Site
from sproutline.sources.tables import append, read_append_only_table
from sproutline.streaming.runner import LARGE_STATE_SETTINGS, run_stream

_MATCHES_SCHEMA = "repo_id bigint, created_time timestamp, push_time timestamp"


def match_first_pushes(
    site: Site, events: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Append the earliest push seen so far for each creation to the ``push_matches`` table."""
    candidates_df = dated(flatten_events(events)).filter(
        col("is_creation") | has_type(PUSH)
    )
    # Also assign pushes to the previous hour's bucket, where only the earliest one can match.
    hours_back = explode(when(has_type(PUSH), lit([0, 1])).otherwise(lit([0])))
    exploded_df = candidates_df.filter("repo_id is not null").select(
        "repo_id",
        to_epoch_hour("created_time").alias("own_hour"),
        unix_seconds("created_time").alias("second"),
        has_type(PUSH).alias("is_push"),
        hours_back.alias("hours_back"),
    )
    hourly_df = exploded_df.groupBy(
        "repo_id", expr("own_hour - hours_back as hour")
    ).agg(
        expr("collect_set(if(is_push, null, second)) as creations"),
        expr("collect_set(if(is_push and hours_back = 0, second, null)) as pushes"),
        expr("min(if(hours_back = 1, second, null)) as push_of_next_hour"),
    )

    def append_matches(batch_df: DataFrame, _batch_id: int) -> None:
        append(_match_creations_to_pushes(batch_df), site.table_dir("push_matches"))

    writer = hourly_df.writeStream.outputMode("update").foreachBatch(append_matches)
    return run_stream(site, "push_matches", writer, every, LARGE_STATE_SETTINGS)


def first_pushes(site: Site) -> DataFrame:
    """Return each matched creation with its first push time and the delay in seconds.

    A late-arriving push can only move a match earlier, so taking the minimum gives the current
    result and also deduplicates rows from replayed micro-batches.
    """
    matches_df = read_append_only_table(
        site.spark, site.table_dir("push_matches"), _MATCHES_SCHEMA
    )
    first_pushes_df = matches_df.groupBy("repo_id", "created_time").agg(
        F.min("push_time").alias("first_push_time")
    )
    return first_pushes_df.withColumn(
        "wait_seconds", seconds_between("created_time", "first_push_time")
    )


def _match_creations_to_pushes(hourly_df: DataFrame) -> DataFrame:
    """Find each creation's next push within an hour via a running minimum in reverse time order."""
    events_df = hourly_df.filter("size(creations) > 0").selectExpr(
        "repo_id",
        "hour",
        "push_of_next_hour",
        """inline(concat(
            transform(creations, s -> named_struct('second', s, 'is_push', false)),
            transform(pushes, s -> named_struct('second', s, 'is_push', true))))""",
    )
    lookahead_window = Window.partitionBy("repo_id", "hour").orderBy(desc("second"))
    next_push = F.min(expr("if(is_push, second, push_of_next_hour)")).over(
        lookahead_window
    )
    return (
        events_df.withColumn("next_push", next_push)
        .filter(f"not is_push and next_push - second <= {SECONDS_PER_HOUR}")
        .selectExpr(
            "repo_id",
            "timestamp_seconds(second) as created_time",
            "timestamp_seconds(next_push) as push_time",
        )
    )
