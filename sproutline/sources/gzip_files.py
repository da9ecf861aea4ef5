"""Download gzip files and detect corrupt ones without loading whole files into memory."""

import gzip
import re
import urllib.error
import urllib.request
from collections.abc import Callable, Sequence

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from sproutline.functions.names import url_object_name

# Download throughput is limited by the upstream server, not the cluster.
CONNECTIONS = 16

_TIMEOUT_SECONDS = 120
_BATCH_BYTES = 2**23
# Errors that the Spark and Python readers raise for corrupt or truncated files.
_CORRUPTION_ERROR_PATTERN = re.compile(
    r"FAILED_READ_FILE|BadGzipFile|zlib\.error|end-of-stream marker"
)


def download_lines(spark: SparkSession, urls: Sequence[str]) -> DataFrame:
    """Stream gzip files from URLs as ``file_name, line``. Each file is read in order by one task.

    Missing files produce no rows. Any other error, such as a truncated transfer, fails the task
    so that Spark retries it.
    """

    def download_partition(batches):
        for url in (url for batch in batches for url in batch["url"].to_pylist()):
            try:
                response = urllib.request.urlopen(url, timeout=_TIMEOUT_SECONDS)
            except urllib.error.URLError as error:
                if getattr(error, "code", 0) == 404 or isinstance(
                    error.reason, FileNotFoundError
                ):
                    continue
                raise
            with response, gzip.open(response) as stream:
                while lines := [
                    line.removesuffix(b"\n") for line in stream.readlines(_BATCH_BYTES)
                ]:
                    yield pa.record_batch({"url": [url] * len(lines), "line": lines})

    urls_df = spark.createDataFrame(pa.table({"url": pa.array(urls, pa.string())}))
    raw_df = urls_df.repartition(CONNECTIONS, "url").mapInArrow(
        download_partition, "url string, line binary"
    )
    return raw_df.select(
        url_object_name("url").alias("file_name"), col("line").cast("string")
    )


def copy_valid_files(
    files: Sequence[str],
    read: Callable[[Sequence[str]], DataFrame],
    copy: Callable[[Sequence[str]], None],
) -> list[str]:
    """Copy the valid files and return the corrupt ones.

    Files are validated only if the copy fails, so a run without corruption reads each file once.
    Validation streams them through the same reader and bisects the list to isolate failures.
    """

    def find_corrupt(candidates: Sequence[str]) -> list[str]:
        if not _fails_on_corrupt_file(lambda: read(candidates).count()):
            return []
        mid = len(candidates) // 2
        return (
            find_corrupt(candidates[:mid]) + find_corrupt(candidates[mid:])
            if mid
            else candidates
        )

    if not _fails_on_corrupt_file(lambda: copy(files)):
        return []
    corrupt_files = find_corrupt(list(files))
    copy(sorted(set(files) - set(corrupt_files)))
    return corrupt_files


def _fails_on_corrupt_file(action: Callable[[], object]) -> bool:
    try:
        action()
    except (Py4JJavaError, PySparkException) as error:
        if _CORRUPTION_ERROR_PATTERN.search(str(error)):
            return True
        raise
    return False
