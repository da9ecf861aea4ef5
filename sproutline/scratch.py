"""Scratch storage that is shared by all executors and survives executor loss.

A scratch table exists until it is dropped or the process that created it exits.
"""

import atexit
import contextlib
import functools
import io
import shutil
import tempfile
import uuid
import weakref
import zipfile
from collections.abc import Callable
from contextvars import ContextVar
from pathlib import Path

from py4j.protocol import Py4JError
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if

from sproutline.session import is_local
from sproutline.sources import storage

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Paths and cleanup callbacks for the scratch tables created by this process.
_scratch_paths: weakref.WeakKeyDictionary[DataFrame, str] = weakref.WeakKeyDictionary()
_cleanup_callbacks: dict[str, Callable[[], None]] = {}
# Paths of intermediate tables created during the current materialize_and_cleanup call.
_intermediate_paths: ContextVar[list[str]] = ContextVar("working_paths")
_contexts_with_package: weakref.WeakSet[SparkContext] = weakref.WeakSet()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the cluster's checkpoint directory."""
    return f"{_get_scratch_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write ``df`` to a scratch table and return a DataFrame that reads from it.

    This truncates the lineage and gives the optimizer accurate size statistics.
    """
    spark = df.sparkSession
    path, cleanup = storage.allocate_temp_folder(
        spark, _get_scratch_root(spark), prefix
    )
    _cleanup_callbacks[path] = cleanup
    _intermediate_paths.get([]).append(path)
    df.write.parquet(path, compression="zstd")
    materialized_df = spark.read.schema(df.schema).parquet(path)
    _scratch_paths[materialized_df] = path
    return materialized_df


def materialize_with_metrics(
    df: DataFrame, prefix: str, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Like :func:`materialize`, but also compute aggregate metrics in the same pass."""
    observation = Observation()
    observed_df = df.observe(
        observation, *(expr.alias(name) for name, expr in metrics.items())
    )
    return materialize(observed_df, prefix), observation.get


def materialize_with_count(
    df: DataFrame, prefix: str, where: str = "true"
) -> tuple[DataFrame, int]:
    """Like :func:`materialize`, but also count the rows matching the ``where`` predicate."""
    materialized_df, metrics = materialize_with_metrics(
        df, prefix, n=count_if(F.expr(where))
    )
    return materialized_df, metrics["n"]


def materialize_and_cleanup(compute: Callable[[], DataFrame], prefix: str) -> DataFrame:
    """Materialize the result of ``compute`` and drop the intermediate tables it created."""
    paths: list[str] = []
    token = _intermediate_paths.set(paths)
    try:
        df = compute()
    finally:
        _intermediate_paths.reset(token)
    materialized_df = materialize(df, prefix)
    for path in _cleanup_callbacks.keys() & paths:
        _cleanup_callbacks.pop(path)()
    return materialized_df


def drop_scratch_tables(*tables: DataFrame) -> None:
    """Drop tables returned by :func:`materialize`. They must not be read afterwards."""
    for table in tables:
        _cleanup_callbacks.pop(_scratch_paths.pop(table))()


def distribute_package(spark: SparkSession) -> None:
    """Ship this package to the executors so Python workers can import it without installing it."""
    if spark.sparkContext in _contexts_with_package:
        return
    package_dir = Path(__file__).parent
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for source in package_dir.rglob("*.py"):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    path = f"{new_scratch_path(spark, 'library')}.zip"
    storage.create_record(spark, path, buffer.getvalue())
    spark.sparkContext.addPyFile(storage.qualify_path(spark, path))
    _contexts_with_package.add(spark.sparkContext)


def _get_scratch_root(spark: SparkSession) -> str:
    root = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root and not is_local(spark):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    return (root or _get_local_scratch_root()).rstrip("/")


@functools.cache
def _get_local_scratch_root() -> str:
    """Return the URI of a per-process temporary directory that is deleted on exit."""
    root = tempfile.mkdtemp(prefix="sproutline-")
    atexit.register(shutil.rmtree, root, ignore_errors=True)
    return f"file://{Path(root).as_posix()}"


@atexit.register
def _cleanup_all() -> None:
    # Best effort: file system access requires the JVM, which may already have shut down.
    with contextlib.suppress(Py4JError, ConnectionError):
        while _cleanup_callbacks:
            _cleanup_callbacks.popitem()[1]()
