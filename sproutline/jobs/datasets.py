"""Convert between a site (files used by jobs) and a dataset (tables used by reports)."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, concat, lit, rtrim

from sproutline.functions.names import file_day
from sproutline.functions.periods import DAY, MONTH, WEEK
from sproutline.operators.numbering import partition_and_sort_lines
from sproutline.operators.parsing import parse_events
from sproutline.operators.serving import with_legacy_columns
from sproutline.session import get_shuffle_partitions
from sproutline.site import Site
from sproutline.sources import archive, lists, schemas
from sproutline.sources.dataset import SERIES_TABLES, Dataset


def capture(site: Site, dataset: Dataset, pattern: str = "*") -> None:
    """Snapshot a site's lists, series and the landed files matching a glob as a new dataset."""
    spark = site.spark
    lines = archive.read_numbered_lines(spark, site.landing_dir, pattern)
    lines.write.parquet(dataset.path("archive_lines"))
    events = parse_events(dataset.lines(), schemas.EVENT_SCHEMA).drop("line_id", "line")
    events.write.parquet(dataset.path("archive_events"))

    line_without_cr = rtrim("line", lit("\r"))
    for table, path, column in [
        ("saved_urls", site.ledger_dir, "url"),
        ("coming_urls", site.pending_list, "url"),
        ("todo_paths", site.todo_list, "path"),
    ]:
        entries = archive.read_numbered_lines(spark, path).select(
            "line_id", line_without_cr
        )
        entries.toDF("line_no", column).write.parquet(dataset.path(table))

    for grain in (DAY, WEEK, MONTH):
        series = with_legacy_columns(site.series(grain).read(), grain)
        series.write.parquet(dataset.path(SERIES_TABLES[grain.name]))


def restore_files(
    lines: DataFrame, folder: str, gzip: bool = False, part_lines: int | None = None
) -> None:
    """Reconstruct the source files from a DataFrame of lines."""
    archive.write_parts(
        partition_and_sort_lines(lines, part_lines=part_lines), folder, gzip=gzip
    )


def restore_daily_files(lines: DataFrame, folder: str) -> None:
    """Write lines as one unsorted file per day, for jobs that only need counts.

    This needs 24x fewer files than hourly output and skips line numbering. Range partitioning
    splits skewed days across tasks.
    """
    day = coalesce(file_day("file_name").cast("string"), lit("undated"))
    daily_lines = lines.withColumn("file_name", concat(day, lit(".json")))
    partitioned = daily_lines.repartitionByRange(
        get_shuffle_partitions(lines.sparkSession), "file_name", "line_id"
    )
    parts = partitioned.withColumn("part_start", lit(0))
    archive.write_parts(parts, folder, order_by=[])


def restore_lines(lines: DataFrame, folder: str) -> None:
    """Write lines as one file per task, without a shuffle, for jobs that do a full scan."""
    lines.select("line").write.mode("append").text(folder)


def restore_ledger(ledger: DataFrame, site: Site) -> None:
    """Append a DataFrame of ``line_no, url`` to the site's ledger."""
    lists.append_to_list(ledger, site.ledger_dir, "url", order_by="line_no")
