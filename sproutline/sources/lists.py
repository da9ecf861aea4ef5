"""Read and write lists of URLs and paths, stored as text with one entry per line.

A list holds at most about one entry per calendar hour, so it is written as a single file that
other tools can read directly.
"""

import posixpath
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, replace

from sproutline.functions.names import trim_line
from sproutline.sources import schemas, storage


def read_list(spark: SparkSession, path: str, column: str) -> DataFrame:
    """Read the trimmed, non-empty lines of a file or folder. A missing path yields no rows."""
    if not storage.exists(spark, path):
        return schemas.empty(spark, f"{column} string")
    return _parse_entries(spark.read.text(path), column)


def stream_list(spark: SparkSession, folder: str, column: str) -> DataFrame:
    """Read a list folder as a stream that picks up new entries."""
    storage.make_folder(spark, folder)
    reader = spark.readStream.options(**storage.FILE_STREAM_OPTIONS)
    return _parse_entries(reader.text(folder), column)


def replace_list(entries: DataFrame, path: str, column: str, order_by: str) -> None:
    """Overwrite a list file with one line per row, leaving it empty if there are no rows."""
    if not _write_entries(entries, path, column, order_by):
        clear_list(entries.sparkSession, path)


def write_list(spark: SparkSession, path: str, entries: Iterable[str]) -> None:
    """Overwrite a list file with a small collection of entries held on the driver."""
    storage.write_file_atomically(
        spark, path, "".join(f"{entry}\n" for entry in entries)
    )


def clear_list(spark: SparkSession, path: str) -> None:
    """Overwrite a list file with an empty file."""
    write_list(spark, path, [])


def append_to_list(entries: DataFrame, folder: str, column: str, order_by: str) -> None:
    """Append entries to a list folder as a new file. Existing files are never modified."""
    _write_entries(entries, f"{folder}/{uuid.uuid4().hex}.txt", column, order_by)


def _write_entries(entries: DataFrame, path: str, column: str, order_by: str) -> bool:
    """Write the entries, if any, to a single file and return whether it was written."""
    spark = entries.sparkSession
    # Readers treat carriage returns as line endings, so percent-encode any within an entry.
    escaped_line = replace(column, lit("\r"), lit("%0D"))
    lines_df = (
        entries.repartition(1).sortWithinPartitions(order_by).select(escaped_line)
    )
    with storage.staging_folder(spark, posixpath.dirname(path) or ".") as staging_dir:
        lines_df.write.options(compression="none", maxRecordsPerFile=0).text(
            staging_dir
        )
        part_files = storage.glob_paths(spark, f"{staging_dir}/part-*")
        has_entries = any(
            storage.size_in_bytes(spark, part_file) for part_file in part_files
        )
        if has_entries:
            storage.rename_with_overwrite(spark, *part_files, path)
    return has_entries


def _parse_entries(text_df: DataFrame, column: str) -> DataFrame:
    return text_df.select(trim_line("value").alias(column)).filter(col(column) != "")
