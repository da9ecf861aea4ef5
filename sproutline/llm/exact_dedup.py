"""Exact deduplication by most-significant-digit (MSD) radix partitioning.

All documents start in one bucket. Each pass splits every unresolved bucket by the next byte range,
its *digit*. A document is resolved once it is alone in its bucket or the bucket's texts are fully
consumed. Documents in the same final bucket match byte for byte, so equality never relies on a hash.

The first digit is short but separates most documents. Later digits grow quickly, so long duplicates
need few passes. Buckets are counted with partial aggregation and large ones are salted, so no single
task receives a large duplicate group. Every pass is materialized, so losing an executor only
requires recomputing part of one pass.
"""

import functools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    length,
    lit,
    monotonically_increasing_id,
    replace,
    spark_partition_id,
    struct,
    substring,
    when,
)

from sproutline.llm.documents import (
    null_to_empty,
    id_sort_key_nulls_last,
    unpack_row,
    pack_row,
)
from sproutline.operators.joins import join_with_salting
from sproutline.scratch import materialize, materialize_with_count, drop_scratch_tables

ASCII_WHITESPACE = " \t\n\x0b\x0c\r"

_FIRST_DIGIT_BYTES = 64
_DIGIT_GROWTH = 32
_MAX_DIGIT_BYTES = 2**21


def normalize_text(
    text: Column | str = "text", ignore: str = ASCII_WHITESPACE
) -> Column:
    """Normalize text for comparison by removing the characters in ``ignore``."""
    return functools.reduce(
        lambda acc, char: replace(acc, lit(char)), ignore, null_to_empty(text)
    )


def mark_duplicates(docs: DataFrame, ignore: str = ASCII_WHITESPACE) -> DataFrame:
    """Add ``keep_id``, ``group_size`` and ``kept`` to every document.

    Texts are duplicates if they are identical after removing the characters in ``ignore``, so null,
    empty and blank texts form one group. Exactly one row is kept per group: the one with the most
    code points in its original text, with ties broken by smallest id, nulls last. Fully identical
    rows all count towards ``group_size``, and only one of them is kept.
    """
    return unpack_row(
        _partition_by_text(docs, ignore), ["keep_id", "group_size", "kept"]
    )


def drop_duplicates(docs: DataFrame, ignore: str = ASCII_WHITESPACE) -> DataFrame:
    """Return the rows that :func:`mark_duplicates` keeps, with all their columns unchanged."""
    return _partition_by_text(docs, ignore).filter("kept").select("row.*")


def _partition_by_text(docs: DataFrame, ignore: str) -> DataFrame:
    text_bytes = normalize_text("row.text", ignore).cast("binary")
    unresolved = docs.select(pack_row(), expr("0L as bucket"), expr("0L as serial"))
    n_unresolved = docs.count()
    offset = 0
    width = _FIRST_DIGIT_BYTES
    resolved_dfs = []
    while n_unresolved or not resolved_dfs:
        with_digit = unresolved.withColumn(
            "digit", substring(text_bytes, offset + 1, width)
        )
        bucketed, n_unresolved = _split_buckets(
            with_digit, n_unresolved, width, is_first=offset == 0
        )
        resolved_dfs.append(bucketed.filter("settled"))
        unresolved = bucketed.filter("not settled").select("row", "bucket", "serial")
        offset = offset + width
        width = min(width * _DIGIT_GROWTH, _MAX_DIGIT_BYTES)
    return functools.reduce(DataFrame.unionByName, resolved_dfs)


def _split_buckets(
    df: DataFrame, n_rows: int, width: int, is_first: bool
) -> tuple[DataFrame, int]:
    """Split each ``bucket`` by ``digit``. Returns the materialized rows and the unresolved count.

    The first pass also assigns each row a unique ``serial`` to distinguish identical rows. The row
    to keep cannot be chosen without it, so even the shortest duplicates need a second pass.
    """
    doc_id = col("row.doc_id")
    precedence = struct(
        -length(null_to_empty("row.text")), *id_sort_key_nulls_last(doc_id), "serial"
    )
    multi_row_buckets = materialize(
        df.select("bucket", "digit", precedence.alias("precedence"))
        .groupBy("bucket", "digit")
        .agg(count("*").alias("n"), F.min("precedence").alias("keeper"))
        .filter("n > 1")
        .withColumn("child", monotonically_increasing_id()),
        "buckets",
    )
    salt_cols = [doc_id, spark_partition_id()]
    joined = join_with_salting(
        df, multi_row_buckets, ["bucket", "digit"], salt_cols, "left", n_rows
    )
    is_unique = col("child").isNull()
    is_exhausted = lit(not is_first) & (length("digit") < width)
    bucketed = joined.select(
        "row",
        col("child").alias("bucket"),
        (monotonically_increasing_id() if is_first else col("serial")).alias("serial"),
        (is_unique | is_exhausted).alias("settled"),
        when(is_unique, doc_id).otherwise(col("keeper.doc_id")).alias("keep_id"),
        coalesce("n", lit(1)).alias("group_size"),
        (is_unique | (col("serial") == col("keeper.serial"))).alias("kept"),
    )
    result = materialize_with_count(bucketed, "radix", where="not settled")
    drop_scratch_tables(multi_row_buckets)
    return result
