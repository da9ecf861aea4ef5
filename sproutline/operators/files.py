"""Select, profile, compact and shard archive files."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_if,
    explode,
    expr,
    inline,
    left,
    length,
    like,
    lit,
    octet_length,
    pmod,
    regexp_replace,
    struct,
    substring_index,
    translate,
    xxhash64,
)

from sproutline.functions import names
from sproutline.functions.events import is_creation
from sproutline.functions.times import hour_of_day, utc_date
from sproutline.operators.joins import join_small_lookup
from sproutline.operators.numbering import partition_and_sort_lines, with_line_offset
from sproutline.operators.parsing import parse_lines
from sproutline.scratch import materialize


def match_patterns(files: DataFrame, requested_paths: DataFrame) -> DataFrame:
    """Return the ``files`` whose ``file_name`` matches a requested ``path``, with ``n_patterns``.

    Each path's basename is a pattern in which ``*`` matches any sequence of characters and all
    other characters are literal. File names are equi-joined to patterns on the prefix before the
    first ``*``, so each name is only tested against patterns with a matching prefix.
    """
    patterns = requested_paths.select(
        names.path_basename("path").alias("pattern")
    ).distinct()
    escaped = regexp_replace("pattern", r"[\\%_]", r"\\$0")
    like_patterns = patterns.select(
        substring_index("pattern", "*", 1).alias("prefix"),
        translate(escaped, "*", "%").alias("like_pattern"),
    )
    prefix_lengths = like_patterns.agg(collect_set(length("prefix"))).scalar()
    return (
        files.withColumn("lengths", prefix_lengths)
        .withColumn("length", explode("lengths"))
        .filter(col("length") <= length("file_name"))
        .withColumn("prefix", left("file_name", "length"))
        .join(like_patterns, "prefix")
        .filter(like("file_name", "like_pattern"))
        .groupBy(*files.columns)
        .agg(count("*").alias("n_patterns"))
    )


def split_into_file_batches(df: DataFrame, n_batches: int) -> list[DataFrame]:
    """Hash-partition rows into batches of whole files, to process a large backlog in steps."""
    batch = pmod(xxhash64("file_name"), n_batches)
    return [df.filter(batch == batch_id) for batch_id in range(n_batches)]


def file_sizes(lines: DataFrame) -> DataFrame:
    """Return each file's physical line count, bytes including newlines, and maximum line bytes."""
    line_bytes = octet_length("line").cast("bigint")
    return lines.groupBy("file_name").agg(
        count("*").alias("n_lines"),
        F.sum(line_bytes + 1).alias("n_bytes"),
        F.max(line_bytes).alias("longest_line"),
    )


def file_line_counts(lines: DataFrame) -> DataFrame:
    """Count physical lines per file. When reading a lines table, the text column is pruned."""
    return lines.groupBy("file_name").agg(count("*").alias("n_lines"))


def check_file_readability(lines: DataFrame) -> DataFrame:
    """Return each file's line count and ``is_readable``, true if it contains at least one event.

    The first line is almost always an event, so only files where it is not are parsed in full.
    """

    def parse_matching_lines(filter_keys: DataFrame) -> DataFrame:
        candidates = join_small_lookup(
            lines, filter_keys, filter_keys.columns, ["line_id"], "left_semi"
        )
        return parse_lines(candidates, "id string")

    aggregations = [count("*").alias("n_lines"), F.min("line_id").alias("line_id")]
    files = materialize(lines.groupBy("file_name").agg(*aggregations), "files")
    suspect_files = (
        parse_matching_lines(files.select("line_id"))
        .filter("event is null")
        .select("file_name")
    )
    suspect_lines = parse_matching_lines(materialize(suspect_files, "doubtful-files"))
    readability = suspect_lines.groupBy("file_name").agg(
        (count("event") > 0).alias("is_readable")
    )
    return files.drop("line_id").join(readability, "file_name", "left").fillna(True)


def file_contents(lines: DataFrame) -> DataFrame:
    """Count events and repository creations per file."""
    parsed = parse_lines(lines).select("file_name", "event", "event.*")
    return parsed.groupBy("file_name").agg(
        count("event").alias("n_events"), count_if(is_creation()).alias("n_creations")
    )


def compact_into_daily_files(
    lines: DataFrame, part_lines: int | None = None
) -> DataFrame:
    """Reassign lines from hourly files to a daily ``file_name`` and add each line's ``offset``.

    Within a day, lines are ordered by hour, source file name and original line order. Non-hourly
    files keep their names and are treated as hour 0.
    """
    hour = names.file_hour("file_name")
    daily_file_name = concat(utc_date(hour).cast("string"), lit(".json"))
    daily_lines = lines.select(
        "line_id",
        "line",
        coalesce(hour_of_day(hour), lit(0)).alias("hour"),
        col("file_name").alias("source_file"),
        coalesce(daily_file_name, "file_name").alias("file_name"),
    )
    order_by = ["hour", "source_file"]
    return with_line_offset(
        partition_and_sort_lines(daily_lines, order_by, part_lines), order_by
    )


def assign_shard(n_lines: int, n_shards: int) -> tuple[Column, Column]:
    """Return the shard index for a line's ``offset`` and the start offset of that shard.

    Shards are contiguous and equally sized, except that the last also includes the remainder.
    """
    shard_size = max(n_lines // n_shards, 1)
    shard = expr(f"least(offset div {shard_size}, {n_shards - 1})")
    return shard.cast("int"), shard * shard_size


def summarize_shards(
    numbered_lines: DataFrame, n_lines: int, shard_counts: Sequence[int]
) -> DataFrame:
    """Compute each shard's size and line id range from one file's ``line_id, offset, n_bytes``."""
    shard_assignments = [
        struct(lit(n).alias("n_shards"), assign_shard(n_lines, n)[0].alias("shard"))
        for n in shard_counts
    ]
    return (
        numbered_lines.select("line_id", "n_bytes", inline(array(*shard_assignments)))
        .groupBy("n_shards", "shard")
        .agg(
            count("*").alias("n_lines"),
            F.min("line_id").alias("first_line_id"),
            F.max("line_id").alias("last_line_id"),
            F.sum("n_bytes").alias("n_bytes"),
        )
    )
