"""Distributed sorting and line numbering for files of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, count, lit, row_number

from sproutline.scratch import materialize
from sproutline.session import get_core_count

# Bounds on the default lines per part: about 30 MB and 600 MB of typical events.
MIN_PART_LINES = 50_000
MAX_PART_LINES = 1_000_000

_BLOCKS_PER_PART = 8
_BLOCKS_PER_SECTION = 2**24


def partition_and_sort_lines(
    lines: DataFrame, order_by: Sequence[str] = (), part_lines: int | None = None
) -> DataFrame:
    """Partition each file into contiguous parts of about ``part_lines`` lines and sort each part.

    Lines within a file are ordered by ``order_by`` and then by the unique ``line_id``. The added
    ``part_start`` column is the part's zero-based line offset in the file. By default, parts are
    as large as possible while still providing several per core.

    Lines are first counted in blocks of adjacent ids, without reading the text column. Running
    totals of those counts assign each block to a part. The text is then shuffled once, by part, so
    even a file containing a third of all lines causes no skew.
    """
    line_counts = lines.groupBy("file_name").count()
    max_file_lines, total_lines = (
        line_counts.agg(F.max("count"), F.sum("count")).fillna(0).first()
    )
    target_part_lines = total_lines // (4 * get_core_count(lines.sparkSession))
    part_lines = part_lines or min(
        max(target_part_lines, MIN_PART_LINES), MAX_PART_LINES
    )
    if max_file_lines <= part_lines:
        part_key = ["file_name"]
        lines_with_part = lines.withColumn("part_start", lit(0).cast("bigint"))
    else:
        part_key = ["file_name", "part_start"]
        lines_with_part = _with_part_start(lines, order_by, part_lines)
    return lines_with_part.repartition(*part_key).sortWithinPartitions(
        *part_key, *order_by, "line_id"
    )


def with_line_offset(
    sorted_lines: DataFrame, order_by: Sequence[str] = ()
) -> DataFrame:
    """Add each line's zero-based ``offset`` in its file to ``partition_and_sort_lines`` output.

    The window matches the existing partitioning and ordering, so it adds no shuffle or sort.
    """
    part_window = Window.partitionBy("file_name", "part_start").orderBy(
        *order_by, "line_id"
    )
    return sorted_lines.withColumn(
        "offset", col("part_start") + row_number().over(part_window) - 1
    )


def _with_part_start(
    lines: DataFrame, order_by: Sequence[str], part_lines: int
) -> DataFrame:
    block_key = ["file_name", *order_by, "block"]
    ids_per_block = max(part_lines // _BLOCKS_PER_PART, 1)
    lines_with_block = lines.withColumn(
        "block", _integer_divide(col("line_id"), ids_per_block)
    )
    block_counts = materialize(
        lines_with_block.groupBy(*block_key).agg(count("*").alias("n")), "blocks"
    )
    part_window = Window.partitionBy(
        "file_name", _integer_divide(col("offset"), part_lines)
    )
    part_starts = _with_block_offsets(block_counts, order_by).select(
        *block_key, F.min("offset").over(part_window).alias("part_start")
    )
    nonzero_starts = materialize(part_starts.filter("part_start > 0"), "parts")
    return (
        lines_with_block.join(nonzero_starts, block_key, "left")
        .fillna(0, ["part_start"])
        .drop("block")
    )


def _with_block_offsets(block_counts: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Add each block's starting line ``offset`` within its file.

    Sparse ids can produce nearly as many blocks as lines, so the running total is computed at two
    levels: over the blocks in a section and over the sections in a file.
    """
    section_key = ["file_name", *order_by, "section"]
    block_counts = block_counts.withColumn(
        "section", _integer_divide(col("block"), _BLOCKS_PER_SECTION)
    )
    section_counts = block_counts.groupBy(*section_key).agg(F.sum("n").alias("n"))
    section_starts = section_counts.select(
        *section_key,
        _exclusive_running_sum(["file_name"], [*order_by, "section"]).alias(
            "section_start"
        ),
    )
    offset = col("section_start") + _exclusive_running_sum(section_key, ["block"])
    return block_counts.join(section_starts, section_key).withColumn("offset", offset)


def _exclusive_running_sum(
    partition_by: Sequence[str], order_by: Sequence[str]
) -> Column:
    return F.sum("n").over(Window.partitionBy(*partition_by).orderBy(*order_by)) - col(
        "n"
    )


def _integer_divide(dividend: Column, divisor: int) -> Column:
    """Perform integer division that is exact and order-preserving for all 64-bit integers."""
    return call_function("div", dividend, lit(divisor))
