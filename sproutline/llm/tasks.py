"""Helpers for running Python functions inside Spark tasks."""

import itertools
import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, struct
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from sproutline.llm.documents import decodable
from sproutline.scratch import distribute_package

Batches = Iterator[pa.RecordBatch]

# Python objects use far more memory than Arrow values, so convert only a few rows at a time.
_SLICE_ROWS = 256


def map_values(func: Callable, result_type: str, *columns: Column | str) -> Column:
    """Apply a function to each row's column values using an Arrow UDF."""
    distribute_package(SparkSession.active())
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    @arrow_udf(spark_type)
    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in _slice_batches(batches):
            arguments = (column.to_pylist() for column in batch.flatten())
            yield pa.array(list(map(func, *arguments)), arrow_type)

    input_columns = (
        col(column) if isinstance(column, str) else column for column in columns
    )
    fields = (
        column.alias(f"argument{index}") for index, column in enumerate(input_columns)
    )
    # Mark the UDF nondeterministic so the optimizer does not re-evaluate it for each reference.
    return apply.asNondeterministic()(struct(*fields))


def map_text(func: Callable, result_type: str, *text_columns: Column | str) -> Column:
    """Apply a function to each row's full text values, treating null as an empty string."""
    return map_values(func, result_type, *map(decodable, text_columns))


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Transform each partition's Arrow batches with ``mapInArrow``."""
    distribute_package(df.sparkSession)
    return df.mapInArrow(func, schema)


def map_to_rows(
    df: DataFrame, func: Callable[[Batches], Iterable[dict | tuple]], schema: str
) -> DataFrame:
    """Map each partition's Arrow batches to a stream of rows."""
    row_type = to_arrow_type(DataType.fromDDL(schema))

    def process_partition(batches: Batches) -> Batches:
        for chunk in itertools.batched(func(batches), _SLICE_ROWS):
            yield pa.RecordBatch.from_struct_array(pa.array(chunk, row_type))

    return map_batches(df, process_partition, schema)


def map_rows(
    df: DataFrame, func: Callable[[Iterator[dict]], Iterable[dict]], schema: str
) -> DataFrame:
    """Transform each partition with a function that takes and yields rows as dictionaries."""

    def process_partition(batches: Batches) -> Iterable[dict]:
        return func(
            row for batch in _slice_batches(batches) for row in batch.to_pylist()
        )

    return map_to_rows(df, process_partition, schema)


def sum_vectors(
    df: DataFrame, compute_vector: Callable[[Batches], np.ndarray], length: int
) -> np.ndarray:
    """Sum one fixed-length vector per partition. Only the sum is collected to the driver."""

    def emit_nonzero_entries(batches: Batches) -> Batches:
        vector = np.ravel(compute_vector(batches))
        indices = np.flatnonzero(vector)
        yield pa.record_batch(
            {"place": indices, "value": vector[indices].astype(float)}
        )

    partial_sums = map_batches(df, emit_nonzero_entries, "place long, value double")
    totals = partial_sums.groupBy("place").agg(F.sum("value").alias("value")).toArrow()
    result = np.zeros(length)
    result[totals["place"].to_numpy()] = totals["value"].to_numpy()
    return result


def values(batches: Batches, *columns: str) -> Iterator[tuple]:
    """Yield the given columns of each row as a tuple of Python values."""
    for batch in _slice_batches(batches):
        yield from zip(*(batch[column].to_pylist() for column in columns))


def split_batches_by_bytes(batches: Batches, target_bytes: int) -> Batches:
    """Split each batch evenly by row count into slices averaging at most ``target_bytes``."""
    for batch in batches:
        n_rows = math.ceil(len(batch) / (batch.nbytes // target_bytes + 1))
        yield from _slice_batches([batch], max(n_rows, 1))


def _slice_batches(batches: Iterable, n_rows: int = _SLICE_ROWS) -> Iterator:
    for batch in batches:
        for start in range(0, len(batch), n_rows):
            yield batch.slice(start, n_rows)
