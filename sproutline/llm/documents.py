"""Shared helpers for document operators."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8, struct

# Token ids are packed into a single binary value as little-endian unsigned 32-bit integers.
TOKEN_ID_DTYPE = np.dtype("<u4")


def null_to_empty(text: Column | str = "text") -> Column:
    """Replace null text with the empty string."""
    return coalesce(text, lit(""))


def decodable(text: Column | str = "text") -> Column:
    """Make text safe to decode in Python: null becomes empty and invalid UTF-8 becomes U+FFFD."""
    return make_valid_utf8(null_to_empty(text))


def pack_row() -> Column:
    """Pack all columns into a ``row`` struct to avoid name collisions with intermediate columns."""
    return struct("*").alias("row")


def unpack_row(df: DataFrame, result_cols: Sequence[str]) -> DataFrame:
    """Undo :func:`pack_row` and append the result columns, replacing any with the same name."""
    names = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in result_cols
    ]
    return df.select(*(col("row")[name].alias(name) for name in names), *result_cols)


def id_sort_key_nulls_last(doc_id: Column) -> list[Column]:
    """Return struct fields that sort rows by id, with nulls last."""
    return [doc_id.isNull().alias("has_no_id"), doc_id.alias("doc_id")]
