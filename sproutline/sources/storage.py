"""File system operations that Spark's readers and writers do not provide.

Paths resolve through the cluster's Hadoop configuration, exactly as they do for Spark itself.
"""

import os
import posixpath
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from sproutline.session import get_core_count

FILE_STREAM_OPTIONS = {
    # By default, Spark skips files modified more than a week before the newest file.
    "maxFileAge": "36500d",
    # Split a large backlog into micro-batches so an interruption does not lose all progress.
    "maxBytesPerTrigger": str(2**40),
}


def get_listing_settings(spark: SparkSession) -> dict[str, int]:
    """Return settings that limit parallel file listing to one task per core, not per path."""
    return {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": get_core_count(
            spark
        )
    }


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of a path, including the file system scheme."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isDirectory(hadoop_path)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or []]


def has_glob_match(spark: SparkSession, pattern: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return bool(fs.globStatus(hadoop_path))


def size_in_bytes(spark: SparkSession, folder: str) -> int:
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    return fs.getContentSummary(hadoop_path).getLength()


def read_text_file(spark: SparkSession, path: str) -> str:
    """Read a small text file into a string."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_record(spark: SparkSession, path: str, content: str | bytes) -> None:
    """Create a small file atomically, failing if it already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.draft")
    _write(fs, temp_path, content)
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(path)


def write_file_atomically(spark: SparkSession, path: str, content: str) -> None:
    """Write a small file atomically, overwriting any existing file."""
    with staging_folder(spark, posixpath.dirname(path) or ".") as staging_dir:
        _write(*_resolve_hadoop_path(spark, f"{staging_dir}/draft"), content)
        rename_with_overwrite(spark, f"{staging_dir}/draft", path)


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def rename_with_overwrite(spark: SparkSession, draft: str, path: str) -> None:
    """Rename the staged file ``draft`` to ``path``, overwriting any existing file.

    On a local file system the checksum file is not moved, so the result can be edited by hand.
    """
    (fs, source), (_, target) = _resolve_hadoop_path(
        spark, draft
    ), _resolve_hadoop_path(spark, path)
    if fs.getUri().getScheme() == "file":
        os.replace(
            *(fs.pathToFile(hadoop_path).getPath() for hadoop_path in (source, target))
        )
        return
    hadoop = spark._jvm.org.apache.hadoop.fs
    options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    options[0] = hadoop.Options.Rename.OVERWRITE
    context = hadoop.FileContext.getFileContext(fs.getUri(), fs.getConf())
    context.rename(source, target, options)


def allocate_temp_folder(
    spark: SparkSession, parent: str, label: str
) -> tuple[str, Callable[[], None]]:
    """Return a unique folder path and a cleanup callback, without creating the folder.

    The callback is the only way to delete the folder through this module.
    """
    path = f"{parent}/{label}-{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return path, lambda: fs.delete(hadoop_path, True)


@contextmanager
def staging_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield the path of a new hidden staging folder and delete it on exit."""
    path, cleanup = allocate_temp_folder(spark, parent, "_staging")
    try:
        yield path
    finally:
        cleanup()


def _write(fs, hadoop_path, content: str | bytes) -> None:
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content.encode() if isinstance(content, str) else content)
    finally:
        stream.close()


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
