"""A typed event table partitioned by date, with a quarantine for blank and malformed lines."""

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from sproutline.operators.joins import join_small_lookup
from sproutline.operators.parsing import classify_lines
from sproutline.site import Site
from sproutline.sources import schemas, storage
from sproutline.sources.tables import VersionedTable, read_append_only_table

_EVENTS_SCHEMA = f"""line_id bigint, file_name string, status string, {schemas.RAW_EVENT_SCHEMA},
    n_commits int, created_time timestamp, batch string, event_date date"""
_QUARANTINE_SCHEMA = (
    f"{schemas.LINES_SCHEMA}, reason string, batch string, event_date date"
)
_BATCHES_SCHEMA = "file_name string, batch string"


@dataclass(frozen=True)
class EventTable:
    """Stores events in ``area=events/event_date=.../`` and invalid lines in ``area=quarantine/``.

    A source file can span any number of dates, so an in-place overwrite would rewrite entire
    partitions shared with other files. Instead, each row is tagged with its ingestion ``batch``,
    and a small manifest maps each file to its one valid batch. Readers see only matching rows.
    The manifest is committed last, so an interrupted batch is never visible.

    Rows are keyed by ``file_name`` and ``line_id``; files from different batches may share ids.
    """

    spark: SparkSession
    path: str

    @classmethod
    def of(cls, site: Site) -> "EventTable":
        return cls(site.spark, site.table_dir("events"))

    def land(self, lines: DataFrame) -> None:
        """Load complete files, given as ``line_id, file_name, line``, replacing earlier loads.

        A single write populates both areas, so each line is parsed once. The rebalance hint keeps
        the file count per date low while splitting partitions that are too large for one task.
        """
        batch_id = lit(uuid.uuid4().hex).alias("batch")
        is_invalid = col("status").isin("blank", "malformed")
        classified = classify_lines(
            lines.select("line_id", "file_name", "line", batch_id)
        ).withColumns(
            {
                "area": when(is_invalid, "quarantine").otherwise("events"),
                "line": when(is_invalid, col("line")),
                "reason": when(is_invalid, col("status")),
            }
        )
        writer = classified.hint("rebalance", "area", "event_date").write.mode("append")
        writer.partitionBy("area", "event_date").parquet(f"{self.path}/rows")

        loaded_files = (
            lines.select("file_name").distinct().select("file_name", batch_id)
        )
        unchanged_files = (
            self._valid_batches().read().join(loaded_files, "file_name", "left_anti")
        )
        self._valid_batches().replace(unchanged_files.unionByName(loaded_files))

    def events(self) -> DataFrame:
        """Read dated and undated events. Filtering on ``event_date`` enables partition pruning."""
        return self._read("events", _EVENTS_SCHEMA)

    def quarantine(self) -> DataFrame:
        """Read blank and malformed lines with their raw text, source file and ``reason``."""
        return self._read("quarantine", _QUARANTINE_SCHEMA).drop("event_date")

    def obsolete(self) -> DataFrame:
        """Return the ``path`` of each Parquet file that has no valid rows and is safe to delete.

        Files newer than all valid files are excluded because their batch may still be committed.
        """
        if not storage.exists(self.spark, f"{self.path}/rows"):
            return schemas.empty(self.spark, "path string")
        manifest = self._valid_batches().read()
        file_batches = (
            self.spark.read.schema(_BATCHES_SCHEMA)
            .parquet(f"{self.path}/rows")
            .selectExpr(
                "*",
                "_metadata.file_path",
                "_metadata.file_modification_time as written",
            )
            .distinct()
        )
        live_files = file_batches.join(manifest, manifest.columns, "left_semi")
        older_files = file_batches.filter(
            col("written") < live_files.agg(F.max("written")).scalar()
        )
        obsolete_files = older_files.select("file_path").subtract(
            live_files.select("file_path")
        )
        return obsolete_files.selectExpr(
            "url_decode(replace(file_path, '+', '%2B')) as path"
        )

    def _read(self, area: str, schema: str) -> DataFrame:
        df = read_append_only_table(self.spark, f"{self.path}/rows/area={area}", schema)
        manifest = self._valid_batches().read()
        return join_small_lookup(
            df, manifest, manifest.columns, ["line_id"], "left_semi"
        ).drop("batch")

    def _valid_batches(self) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.path}/files", _BATCHES_SCHEMA)
