"""Streams that process new files in the landing zone and the download ledger."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from sproutline.functions.times import hour_of_day, utc_date
from sproutline.operators.ledger import parse_url_hours
from sproutline.operators.parsing import line_creations, parse_events
from sproutline.site import Site
from sproutline.sources import archive, lists, schemas
from sproutline.sources.dataset import Dataset
from sproutline.sources.tables import VersionedTable, read_append_only_table
from sproutline.streaming.runner import SMALL_STATE_SETTINGS, run_stream

_CREATIONS_SCHEMA = "id string, created_time timestamp, repo_id bigint"
_COMPLETENESS_SCHEMA = (
    "period date, n_hours bigint, is_complete boolean, missing_hours string"
)


def append_new_creations(site: Site, every: str | None = None) -> StreamingQuery:
    """Append creation events from newly landed files to the ``streamed_creations`` table.

    Spark's file sink records each micro-batch's files in a metadata log, and readers see only
    logged files, so each creation appears exactly once, even across restarts.
    """
    lines_df = archive.stream_lines(site.spark, site.landing_dir)
    creations_df = line_creations(lines_df, schemas.COUNTING_WITH_IDS_SCHEMA)
    # Rebalance to avoid writing one small file per input split.
    output_df = creations_df.selectExpr(
        "id", "created_time", "repo.id as repo_id"
    ).hint("rebalance")
    writer = output_df.writeStream.format("parquet").option(
        "path", site.table_dir("streamed_creations")
    )
    return run_stream(site, "streamed_creations", writer, every)


def streamed_creations(site: Site) -> DataFrame:
    """Read the table written by :func:`append_new_creations`."""
    return read_append_only_table(
        site.spark, site.table_dir("streamed_creations"), _CREATIONS_SCHEMA
    )


def append_new_events(site: Site, every: str | None = None) -> StreamingQuery:
    """Append events from newly landed files to the site's dataset, exactly once.

    This lets event queries run on current data while parsing each raw file only once.
    """
    lines_df = archive.stream_lines(site.spark, site.landing_dir)
    events_df = parse_events(lines_df, schemas.EVENT_SCHEMA).drop("line")
    path = Dataset(site.spark, site.dataset_dir).path("archive_events")
    writer = events_df.writeStream.format("parquet").option("path", path)
    return run_stream(site, "archive_events", writer, every)


def keep_day_completeness(site: Site, every: str | None = None) -> StreamingQuery:
    """Maintain the ``day_completeness`` table of hours missing from the ledger for each day.

    The state for each day is a bitmask with one bit per hour, so duplicate entries have no effect.
    """
    hours_df = parse_url_hours(
        lists.stream_list(site.spark, site.ledger_dir, "url")
    ).select(
        utc_date("archive_hour").alias("period"),
        hour_of_day("archive_hour").alias("hour"),
    )
    bitmasks_df = hours_df.groupBy("period").agg(
        expr("bit_or(shiftleft(1, hour)) as seen")
    )

    def overwrite_table(batch_df: DataFrame, _batch_id: int) -> None:
        completeness_df = batch_df.selectExpr(
            "period",
            "cast(bit_count(seen) as bigint) as n_hours",
            "bit_count(seen) = 24 as is_complete",
            "concat_ws(',', filter(sequence(0, 23), h -> getbit(seen, h) = 0)::array<string>)"
            " as missing_hours",
        )
        day_completeness(site).replace(completeness_df)

    writer = bitmasks_df.writeStream.outputMode("complete").foreachBatch(
        overwrite_table
    )
    return run_stream(site, "day_completeness", writer, every, SMALL_STATE_SETTINGS)


def day_completeness(site: Site) -> VersionedTable:
    """Return the table maintained by :func:`keep_day_completeness`."""
    return site.table("day_completeness", _COMPLETENESS_SCHEMA)
