"""Versioned tables and folders that can be overwritten safely, even by a query that reads them.

Spark's overwrite mode deletes before it writes, so a failure in between loses the table. Here each
version is written to a new subfolder, then published through a numbered commit file in
``commits/``. Nothing is deleted; ``obsolete`` lists the subfolders that are safe to remove.
Concurrent writers to the same table are not supported.
"""

import bisect
import itertools
import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from sproutline.session import session_settings, run_concurrently
from sproutline.sources import schemas, storage


def append(df: DataFrame, folder: str) -> None:
    """Append rows to a plain Parquet table, creating it if it does not exist."""
    df.write.mode("append").parquet(folder)


def read_append_only_table(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """Read an append-only Parquet table, or return an empty DataFrame if it does not exist yet."""
    if not storage.exists(spark, folder):
        return schemas.empty(spark, schema)
    with session_settings(spark, storage.get_listing_settings(spark)):
        return spark.read.schema(schema).parquet(folder)


@dataclass(frozen=True)
class VersionedFolder:
    """A set of files in any format that is replaced atomically."""

    spark: SparkSession
    path: str

    def current(self) -> str:
        """Return the path of the latest commit's data subfolder."""
        commit = self._last_commit()
        if not commit:
            raise FileNotFoundError(f"Nothing has been committed at {self.path}")
        return f"{self.path}/{commit['data']}"

    def obsolete(self) -> list[str]:
        """List subfolders of earlier versions that the latest commit does not reference."""
        commit = self._last_commit()
        referenced = {*_get_data_folders(commit), commit.get("receipts")}

        def is_obsolete(name: str) -> bool:
            return (
                int(name.split("-")[1]) < commit.get("version", 0)
                and name not in referenced
            )

        subfolders = storage.glob_paths(self.spark, f"{self.path}/{{data,receipts}}-*")
        return [path for path in subfolders if is_obsolete(path.rpartition("/")[2])]

    @contextmanager
    def replacement(self) -> Iterator[str]:
        """Yield a new subfolder path and commit it as the next version if the block succeeds."""
        version = self._last_commit().get("version", 0) + 1
        data_folder = _unique_subfolder_name("data", version)
        yield f"{self.path}/{data_folder}"
        self._commit(version, data=data_folder)

    def _commit(self, version: int, **fields) -> None:
        commit_json = json.dumps({"version": version, **fields}, default=str)
        storage.create_record(self.spark, self._record_path(version), commit_json)

    def _last_commit(self) -> dict:
        """Return the latest commit, or an empty dict if there is none.

        Versions are contiguous, so exponential search finds it without a directory listing.
        """

        def is_missing(version: int) -> bool:
            return not storage.exists(self.spark, self._record_path(version))

        upper_bound = next(
            filter(is_missing, (2**power for power in itertools.count()))
        )
        latest = (
            bisect.bisect_left(
                range(upper_bound), True, upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )
        return (
            json.loads(storage.read_text_file(self.spark, self._record_path(latest)))
            if latest
            else {}
        )

    def _record_path(self, version: int) -> str:
        return f"{self.path}/commits/{version:010d}.json"


@dataclass(frozen=True)
class VersionedTable(VersionedFolder):
    """A versioned Parquet table. If ``schema`` is set, it reads as empty until the first commit."""

    schema: str | None = None
    receipts_schema: str = "file_name string"

    def read(self) -> DataFrame:
        """Read the latest snapshot. Later commits do not affect the returned DataFrame."""
        commit = self._last_commit()
        if commit:
            return self._parquet(
                _get_data_folders(commit), StructType.fromJson(commit["schema"])
            )
        if self.schema is None:
            raise FileNotFoundError(f"Nothing has been committed at {self.path}")
        return schemas.empty(self.spark, self.schema)

    def receipts(self) -> DataFrame:
        """Return the receipts, which track the input files processed into this table."""
        subfolder = self._last_commit().get("receipts")
        if subfolder:
            return self._parquet([subfolder], self.receipts_schema)
        return schemas.empty(self.spark, self.receipts_schema)

    def notes(self) -> dict:
        """Return the latest commit's custom metadata, with dates serialized as strings."""
        return self._last_commit().get("notes") or {}

    def sizes(self) -> list[int]:
        """Return the size in bytes of the last overwrite and of each subsequent append."""
        folders = _get_data_folders(self._last_commit())
        return [
            storage.size_in_bytes(self.spark, f"{self.path}/{folder}")
            for folder in folders
        ]

    def replace(
        self,
        df: DataFrame,
        receipts: DataFrame | None = None,
        notes: dict | None = None,
    ) -> DataFrame:
        """Overwrite the data, and any given receipts and notes, in one commit. Return the data."""
        return self._write(self._last_commit(), [], df, receipts, notes)

    def add(self, df: DataFrame, receipts: DataFrame | None = None) -> DataFrame:
        """Like :meth:`replace`, but append to the existing rows without rewriting them."""
        last_commit = self._last_commit()
        return self._write(
            last_commit, _get_data_folders(last_commit), df, receipts, None
        )

    def _write(
        self,
        last_commit: dict,
        retained_folders: list[str],
        df: DataFrame,
        receipts: DataFrame | None,
        notes: dict | None,
    ) -> DataFrame:
        version = last_commit.get("version", 0) + 1
        outputs = {"data": df}
        if receipts is not None:
            outputs["receipts"] = receipts.select(
                StructType.fromDDL(self.receipts_schema).names
            )
        folders = {kind: _unique_subfolder_name(kind, version) for kind in outputs}
        writes = (
            partial(outputs[k].write.parquet, f"{self.path}/{folders[k]}")
            for k in outputs
        )
        run_concurrently(self.spark, *writes)
        self._commit(
            version,
            **{"receipts": last_commit.get("receipts"), **folders},
            earlier=retained_folders,
            notes=last_commit.get("notes") if notes is None else notes,
            schema=df.schema.jsonValue(),
        )
        return self._parquet([*retained_folders, folders["data"]], df.schema)

    def _parquet(self, subfolders: list[str], schema: StructType | str) -> DataFrame:
        paths = (f"{self.path}/{subfolder}" for subfolder in subfolders)
        return self.spark.read.schema(schema).parquet(*paths)


def _get_data_folders(commit: dict) -> list[str]:
    return [*commit.get("earlier", []), commit["data"]] if commit else []


def _unique_subfolder_name(kind: str, version: int) -> str:
    """Return a subfolder name that is unique across attempts to write the same version."""
    return f"{kind}-{version:010d}-{uuid.uuid4().hex[:8]}"
