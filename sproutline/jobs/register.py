"""The repository registry: one record per repository, updated incrementally.

Each batch is appended as a delta, and a repository's records are merged on read. Once the deltas
outgrow the base, everything is compacted into one table, which keeps write amplification low.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from sproutline.operators.joins import join_small_lookup
from sproutline.operators.repositories import (
    REGISTRY_SCHEMA,
    merge_registry_entries,
    build_registry_entries,
)
from sproutline.scratch import materialize_with_count, drop_scratch_tables
from sproutline.site import Site
from sproutline.sources.tables import VersionedTable

# Maximum number of deltas a reader has to open, regardless of their size.
_MAX_DELTAS = 64


def merge_batch(site: Site, events: DataFrame) -> None:
    """Upsert repositories from a batch of events, which must consist of complete files.

    The names of merged files are committed with the records, and later batches skip those files.
    Batches may therefore overlap, arrive in any order and be replayed after an interruption.
    """
    registry = _table(site)
    merged_files = registry.receipts()
    new_files, n_new = materialize_with_count(
        events.select("file_name")
        .distinct()
        .join(merged_files, "file_name", "left_anti"),
        "files",
    )
    if n_new:
        _compact_if_needed(registry)
        entries = build_registry_entries(events)
        salt_cols = ["repo_id", spark_partition_id()]
        new_entries = join_small_lookup(
            entries, new_files, ["file_name"], salt_cols, "left_semi"
        )
        records = merge_registry_entries(new_entries.drop("file_name"))
        registry.add(records, receipts=merged_files.union(new_files))
    drop_scratch_tables(new_files)


def read_register(site: Site) -> DataFrame:
    """Return each repository's current name, creation time, first/last event and event count."""
    return merge_registry_entries(_table(site).read()).drop("named_time")


def _compact_if_needed(registry: VersionedTable) -> None:
    base_size, *delta_sizes = registry.sizes() or [0]
    if len(delta_sizes) >= _MAX_DELTAS or sum(delta_sizes) > base_size:
        registry.replace(merge_registry_entries(registry.read()))


def _table(site: Site) -> VersionedTable:
    return site.table("repositories", REGISTRY_SCHEMA)
