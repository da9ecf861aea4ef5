"""Storage layout for a deployment's files, manifests and tables."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import SparkSession

from sproutline.functions.periods import Grain
from sproutline.functions.times import ARCHIVE_START
from sproutline.sources import schemas
from sproutline.sources.tables import VersionedTable

# Placeholder base URL for the hourly archive files.
BASE_URL = "http://data.example.org/"

SERIES_NAMES = {"day": "daily", "week": "weekly", "month": "monthly"}


@dataclass(frozen=True)
class Site:
    """Directory layout under ``root``, which can be on any file system shared by the cluster.

    The ``source`` and ``landing`` directories are large and often stored elsewhere, so each can be
    overridden. ``mirrors`` are fallback directories of gzip files for hours missing from the
    source. If the session has a database configured, series updates are also written to it unless
    ``feeds_dashboard`` is false.
    """

    spark: SparkSession
    root: str
    source: str | None = None
    landing: str | None = None
    base_url: str = BASE_URL
    first_day: date = ARCHIVE_START
    mirrors: Sequence[str] = ()
    feeds_dashboard: bool = True

    @property
    def source_dir(self) -> str:
        """Directory of the published gzip files, or a mirror of it."""
        return self.source or f"{self.root}/source"

    @property
    def landing_dir(self) -> str:
        """Directory of decompressed files read by the counting jobs."""
        return self.landing or f"{self.root}/landing"

    @property
    def ledger_dir(self) -> str:
        """Directory of text files recording the URL of each ingested hour."""
        return f"{self.root}/lists/ledger"

    @property
    def pending_list(self) -> str:
        """Path to the manifest of URLs pending ingestion."""
        return f"{self.root}/lists/pending_urls.txt"

    @property
    def todo_list(self) -> str:
        """Path to the manifest of file globs pending aggregation."""
        return f"{self.root}/lists/todo_paths.txt"

    @property
    def dataset_dir(self) -> str:
        """Directory of the dataset whose events are updated by a streaming job."""
        return f"{self.root}/dataset"

    def table_dir(self, name: str) -> str:
        return f"{self.root}/tables/{name}"

    def table(self, name: str, schema: str | None = None) -> VersionedTable:
        return VersionedTable(self.spark, self.table_dir(name), schema)

    def series(self, grain: Grain) -> VersionedTable:
        """Return the daily, weekly or monthly time series table of repository creations."""
        path = self.table_dir(SERIES_NAMES[grain.name])
        return VersionedTable(
            self.spark, path, schemas.SERIES_SCHEMA, schemas.RECEIPTS_SCHEMA
        )

    def progress_dir(self, stream_name: str) -> str:
        """Return the checkpoint directory for a stream's offsets and state."""
        return f"{self.root}/progress/{stream_name}"
