"""Run streaming queries with an available-now or processing-time trigger."""

from collections.abc import Mapping

from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from sproutline.session import session_settings
from sproutline.site import Site
from sproutline.sources import storage

# For state with a few rows per calendar day. Partial aggregation keeps the shuffle small, so each
# extra partition would only add another state file per micro-batch.
SMALL_STATE_SETTINGS = {"spark.sql.shuffle.partitions": 4}

# For state that grows with event volume and needs disk storage and incremental checkpoints.
LARGE_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def run_stream(
    site: Site,
    checkpoint_name: str,
    writer: DataStreamWriter,
    every: str | None = None,
    state_settings: Mapping[str, object] | None = None,
) -> StreamingQuery:
    """Run a streaming query, resuming from the site's checkpoint for ``checkpoint_name``.

    By default, process all available input and block until the query terminates. If ``every`` is
    set to a trigger interval such as ``"60 seconds"``, return the running query instead.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = writer.option(
        "checkpointLocation", site.progress_dir(checkpoint_name)
    ).trigger(**trigger)
    with session_settings(site.spark, storage.get_listing_settings(site.spark)):
        with session_settings(site.spark, state_settings or {}):
            query = writer.start()
        if not every:
            query.awaitTermination()
    return query
