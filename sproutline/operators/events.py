"""Flatten, filter and deduplicate nested event records for reporting."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    isnull,
    lit,
    min_by,
    struct,
)

from sproutline.functions.events import is_creation, matched_key
from sproutline.functions.periods import MONTH
from sproutline.functions.times import event_time, utc_date

_FLAT_FIELDS = (
    "repo.id as repo_id",
    "repo.name as repo_name",
    "actor.id as actor_id",
    "actor.login as actor_login",
    "org.id as org_id",
    "payload.description as description",
)


def with_column_evaluated_once(
    df: DataFrame, name: str, expression: Column
) -> DataFrame:
    """Add an expensive column, ensuring that it is evaluated only once per row.

    Catalyst inlines a projected expression into every filter that references it, but does not
    inline generator output. Using a generator halves the cost of parsing timestamps and JSON.
    """
    return df.select("*", explode(array(expression)).alias(name))


def with_event_time(events: DataFrame) -> DataFrame:
    """Add ``created_time`` and its UTC ``event_date``; both are null without a valid timestamp."""
    timestamped = with_column_evaluated_once(
        events, "created_time", event_time(col("created_at"))
    )
    return timestamped.withColumn("event_date", utc_date("created_time"))


def dated(events: DataFrame) -> DataFrame:
    """Filter to rows with a non-null ``created_time``."""
    return events.filter("created_time is not null")


def flatten(events: DataFrame) -> DataFrame:
    """Add the nested fields used by reports as top-level columns, plus an ``is_creation`` flag.

    Projecting the fields first enables nested schema pruning regardless of downstream operators.
    """
    return events.selectExpr("*", *_FLAT_FIELDS).withColumn(
        "is_creation", is_creation()
    )


def flatten_events(events: DataFrame) -> DataFrame:
    """Flatten all events and add the event time columns."""
    return with_event_time(flatten(events))


def creations(events: DataFrame) -> DataFrame:
    """Return flattened repository creations with event times, keeping duplicates and null times."""
    return with_event_time(flatten(events).filter("is_creation"))


def build_creation_table(events: DataFrame) -> DataFrame:
    """Build a narrow table with one row per creation, including the payload key that matched."""
    return creations(events.withColumn("matched_by", matched_key())).select(
        "id",
        "created_time",
        "event_date",
        MONTH.start(col("event_date")).alias("event_month"),
        "repo_id",
        "repo_name",
        "actor_id",
        "org_id",
        "matched_by",
    )


def deduplicate(events: DataFrame) -> DataFrame:
    """Keep one full record per id, adding ``created_time`` and ``n_copies``.

    The earliest record is kept, with ties broken by ascending file name and then type. Records with
    a null id are only rebalanced, never deduplicated. Using an aggregate instead of a window allows
    map-side combining, so each task shuffles one record per id regardless of the duplicate count.
    """
    timestamped = with_event_time(events).drop("event_date")
    sort_key = struct(
        isnull("created_time"), "created_time", "file_name", isnull("type"), "type"
    )
    record = struct(*(name for name in timestamped.columns if name != "id"))
    deduplicated = (
        timestamped.filter("id is not null")
        .groupBy("id")
        .agg(min_by(record, sort_key).alias("kept"), count("*").alias("n_copies"))
        .select("id", "kept.*", "n_copies")
    )
    null_id_events = timestamped.filter("id is null").withColumn(
        "n_copies", lit(1).cast("bigint")
    )
    return deduplicated.unionByName(null_id_events.hint("rebalance"))
