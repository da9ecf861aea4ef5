"""Streaming aggregations that update counts as events arrive.

Archive events can arrive weeks late, so these streams set no watermark and never drop late data.
They store and write running totals rather than deltas, so replaying a micro-batch is idempotent.
"""

from collections.abc import Callable, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, date_add, date_sub
from pyspark.sql.streaming import StreamingQuery

from sproutline.functions.periods import DAY
from sproutline.functions.times import truncate_to_hour
from sproutline.jobs.series import publish
from sproutline.operators.events import creations, dated
from sproutline.operators.growth import count_by_period, count_creations
from sproutline.operators.parsing import line_creations
from sproutline.operators.serving import headline
from sproutline.operators.stored import upsert_counts
from sproutline.operators.trends import daily_counts_by_type
from sproutline.site import Site
from sproutline.sources.tables import VersionedTable
from sproutline.streaming.runner import (
    SMALL_STATE_SETTINGS,
    LARGE_STATE_SETTINGS,
    run_stream,
)

_TABLE_SCHEMAS = {
    "daily_counts": "period date, n bigint",
    "headline": "period date, n bigint, label string",
    "hourly_counts": "event_hour timestamp, n bigint",
    "sliding_activity": "first_day date, last_day date, type string, n bigint",
}


def get_output_table(site: Site, name: str) -> VersionedTable:
    """Return a stream's output table, which is safe to read at any time."""
    return site.table(name, _TABLE_SCHEMAS[name])


def keep_daily_counts(
    site: Site, events: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain the ``daily_counts`` table of creations per day."""
    return _run_aggregate_stream(
        site, "daily_counts", count_creations(events), every, SMALL_STATE_SETTINGS
    )


def keep_headline(
    site: Site, events: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain the single-row ``headline`` table with the latest day and its creation count."""
    return _run_aggregate_stream(
        site, "headline", count_creations(events), every, SMALL_STATE_SETTINGS, headline
    )


def keep_sliding_activity(
    site: Site, events: DataFrame, every: str | None = None, days: int = 7
) -> StreamingQuery:
    """Maintain the ``sliding_activity`` table of event counts by type per ``days``-day window.

    The state holds only daily counts, which are then exploded into the overlapping windows.
    """

    def sum_by_window(daily_df: DataFrame) -> DataFrame:
        exploded_df = daily_df.selectExpr(
            "*", f"explode(sequence(0, {days - 1})) as age"
        )
        first_day = date_sub("period", "age")
        return exploded_df.groupBy(
            first_day.alias("first_day"),
            date_add(first_day, days - 1).alias("last_day"),
            "type",
        ).agg(F.sum("n").alias("n"))

    counts_df = daily_counts_by_type(events)
    return _run_aggregate_stream(
        site, "sliding_activity", counts_df, every, SMALL_STATE_SETTINGS, sum_by_window
    )


def keep_distinct_hourly_counts(
    site: Site, events: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain the ``hourly_counts`` table of deduplicated creations per hour.

    The deduplication key is the event ID and timestamp. Duplicates can arrive arbitrarily late, so
    keys are never evicted from state. Creations with a null ID cannot be deduplicated and are all
    counted.
    """
    creations_df = dated(creations(events)).select("id", "created_time")
    deduplicated_df = _deduplicate_within_batches(
        creations_df.filter("id is not null")
    ).dropDuplicates()
    combined_df = deduplicated_df.union(creations_df.filter("id is null"))
    hour = truncate_to_hour("created_time").alias("event_hour")
    counts_df = combined_df.groupBy(hour).agg(count("*").alias("n"))
    return _run_aggregate_stream(
        site, "hourly_counts", counts_df, every, LARGE_STATE_SETTINGS
    )


def keep_growth_series(
    site: Site, lines: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain the site's daily, weekly and monthly series from a stream of raw lines.

    Each micro-batch upserts the changed days. Weekly and monthly counts and all growth rates are
    then recomputed, which also corrects periods whose baseline period changed.

    Raises ``ValueError`` if another job has written counts to the series. Those may cover the same
    input files, so they cannot be reconciled with the stream's totals.
    """
    daily_table = site.series(DAY)
    owner_metadata = {"kept_by": "stream"}

    def validate_ownership() -> None:
        if daily_table.notes() != owner_metadata and not daily_table.read().isEmpty():
            raise ValueError(
                "The site's series holds counts that this stream did not make"
            )

    def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
        validate_ownership()
        publish(site, upsert_counts(daily_table.read(), batch_df), owner_metadata)

    validate_ownership()
    counts_df = count_by_period(line_creations(lines))
    writer = counts_df.writeStream.outputMode("update").foreachBatch(upsert_batch)
    return run_stream(site, "growth_series", writer, every, SMALL_STATE_SETTINGS)


def _deduplicate_within_batches(df: DataFrame) -> DataFrame:
    """Drop duplicate rows within each Arrow batch.

    Streaming deduplication has no map-side step before the shuffle, so it would otherwise send
    every copy of a heavily duplicated event to one task, causing skew.
    """

    def deduplicate(batches):
        for batch in batches:
            yield from pa.table(batch).group_by(batch.schema.names).aggregate(
                []
            ).to_batches()

    return df.mapInArrow(deduplicate, df.schema)


def _run_aggregate_stream(
    site: Site,
    table_name: str,
    totals_df: DataFrame,
    every: str | None,
    state_settings: Mapping[str, object],
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> StreamingQuery:
    """Overwrite a table on each micro-batch with ``transform`` applied to the complete totals."""

    def overwrite_table(batch_df: DataFrame, _batch_id: int) -> None:
        get_output_table(site, table_name).replace(transform(batch_df))

    writer = totals_df.writeStream.outputMode("complete").foreachBatch(overwrite_table)
    return run_stream(site, table_name, writer, every, state_settings)
