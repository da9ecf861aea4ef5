"""Compaction and resharding of archive files, leaving line contents unchanged."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    desc,
    floor,
    inline,
    lit,
    octet_length,
    struct,
)

from sproutline.operators import files
from sproutline.operators.numbering import (
    MAX_PART_LINES,
    partition_and_sort_lines,
    with_line_offset,
)
from sproutline.session import get_shuffle_partitions
from sproutline.sources import archive
from sproutline.sources.tables import VersionedFolder

SHARD_COUNTS = range(6, 61, 6)


def compact_days(
    lines: DataFrame, output: VersionedFolder, part_lines: int | None = None
) -> DataFrame:
    """Overwrite ``output`` with one file per day, in the archive format that all jobs read.

    Any text reader can load a full day from its folder, and the part paths sort in line order.
    Returns each line's ``day_file`` and its 1-based ``position`` in that file.
    """
    compacted = files.compact_into_daily_files(lines, part_lines)
    with output.replacement() as folder:
        archive.write_parts(compacted, folder, order_by=["offset"])
    return compacted.selectExpr(
        "line_id", "file_name as day_file", "offset + 1 as position"
    )


def reshard_largest_file(
    lines: DataFrame,
    output: VersionedFolder,
    shard_counts: Sequence[int] = SHARD_COUNTS,
    part_lines: int | None = None,
) -> DataFrame:
    """Apply :func:`reshard_file` to the file with the most lines, breaking ties by file name."""
    largest = (
        files.file_line_counts(lines).orderBy(desc("n_lines"), "file_name").first()
    )
    file_name, n_lines = largest or ("", 0)
    file_lines = lines.filter(col("file_name") == file_name)
    return _write_shards(file_lines, n_lines, output, shard_counts, part_lines)


def reshard_file(
    lines: DataFrame,
    file_name: str,
    output: VersionedFolder,
    shard_counts: Sequence[int] = SHARD_COUNTS,
    part_lines: int | None = None,
) -> DataFrame:
    """Split a file into contiguous shards, once for each shard count.

    ``output`` is overwritten with one ``n_shards=N/shard=K`` partition per shard. Each partition
    holds one file, unless the shard exceeds ``part_lines``, in which case it may hold several whose
    names sort in line order. Returns the size and boundaries of each shard.
    """
    file_lines = lines.filter(col("file_name") == file_name)
    n_lines = file_lines.count()
    if not n_lines:
        raise FileNotFoundError(f"The archive has no lines of {file_name}")
    return _write_shards(file_lines, n_lines, output, shard_counts, part_lines)


def _write_shards(
    file_lines: DataFrame,
    n_lines: int,
    output: VersionedFolder,
    shard_counts: Sequence[int],
    part_lines: int | None,
) -> DataFrame:
    sized_lines = file_lines.withColumn("n_bytes", octet_length("line") + 1)
    numbered = with_line_offset(
        partition_and_sort_lines(sized_lines, part_lines=part_lines)
    )
    unique_counts = sorted(set(shard_counts))

    def build_shard_key(n_shards: int) -> Column:
        shard, shard_start = files.assign_shard(n_lines, n_shards)
        part = floor((col("offset") - shard_start) / (part_lines or MAX_PART_LINES))
        return struct(
            lit(n_shards).alias("n_shards"), shard.alias("shard"), part.alias("part")
        )

    sharded = (
        numbered.select(
            "line", "offset", inline(array(*map(build_shard_key, unique_counts)))
        )
        .repartitionByRange(
            get_shuffle_partitions(output.spark), "n_shards", "shard", "part"
        )
        .sortWithinPartitions("n_shards", "shard", "offset")
    )
    with output.replacement() as folder:
        sharded.drop("offset", "part").write.partitionBy("n_shards", "shard").text(
            folder
        )
    return files.summarize_shards(numbered, n_lines, unique_counts)
