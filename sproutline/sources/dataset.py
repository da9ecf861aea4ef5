"""A folder of Parquet tables holding the event archive, URL and path lists, and stored series."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from sproutline.functions.periods import Grain
from sproutline.sources import schemas
from sproutline.sources.storage import FILE_STREAM_OPTIONS, is_folder

SERIES_TABLES = {
    "day": "stored_daily",
    "week": "stored_weekly",
    "month": "stored_monthly",
}


def _build_legacy_schema(grain_name: str) -> str:
    period_col, count_col, rate_col = schemas.LEGACY_COLUMNS[grain_name]
    period_type = "date" if grain_name == "day" else "timestamp_ntz"
    return f"{period_col} {period_type}, {count_col} bigint, {rate_col} double"


TABLE_SCHEMAS = {
    "archive_events": f"{schemas.EVENT_SCHEMA}, file_name string",
    "archive_lines": schemas.LINES_SCHEMA,
    "saved_urls": "line_no bigint, url string",
    "coming_urls": "line_no bigint, url string",
    "todo_paths": "line_no bigint, path string",
    **{
        table: _build_legacy_schema(grain_name)
        for grain_name, table in SERIES_TABLES.items()
    },
}


@dataclass(frozen=True)
class Dataset:
    """Reader for tables stored at ``<folder>/<name>.parquet``, each a file or a folder of files."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        return self.spark.read.schema(TABLE_SCHEMAS[name]).parquet(self.path(name))

    def stream(self, name: str) -> DataFrame:
        """Read a table as a stream that picks up new files."""
        reader = self.spark.readStream.schema(TABLE_SCHEMAS[name]).options(
            **FILE_STREAM_OPTIONS
        )
        if is_folder(self.spark, self.path(name)):
            return reader.parquet(self.path(name))
        # The streaming file source requires a folder or a glob, so match a single file with a glob.
        return reader.parquet(f"{self.folder}/{{{name}.parquet}}")

    def events(self) -> DataFrame:
        """Return the parsed events, each with its source file name."""
        return self.table("archive_events")

    def lines(self) -> DataFrame:
        """Return one row per raw line. ``line_id`` gives the line order within each file."""
        return self.table("archive_lines")

    def ledger(self) -> DataFrame:
        """Return the URLs of the downloaded files."""
        return self.table("saved_urls")

    def series(self, grain: Grain) -> DataFrame:
        """Return a stored series as ``period, n, growth_rate``, keeping duplicate periods."""
        return schemas.from_legacy_columns(
            self.table(SERIES_TABLES[grain.name]), grain.name
        )
