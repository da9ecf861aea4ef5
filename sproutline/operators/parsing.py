"""Parse raw text lines into events.

A valid event is a line containing exactly one complete JSON object. Spark's JSON file reader is
more permissive: it reads the first value on a line and ignores the rest, expands an array into
multiple rows, and keeps the fields before a syntax error. Files are therefore read as text and
parsed here.
"""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    concat,
    from_json,
    get,
    isnotnull,
    isnull,
    json_array_length,
    lit,
    size,
    when,
)
from pyspark.sql.types import ArrayType, DataType, StringType, StructType

from sproutline.functions import json_text
from sproutline.functions.events import REPOSITORY, is_creation
from sproutline.operators.events import with_column_evaluated_once, with_event_time
from sproutline.sources import schemas

_END_MARKER = "_end_of_line"


def parse_lines(lines: DataFrame, schema: str = schemas.COUNTING_SCHEMA) -> DataFrame:
    """Add an ``event`` struct column, which is null if the line is not a valid event.

    Fields outside the schema are ignored. String fields accept any JSON value as text. For other
    fields, a type mismatch yields null without affecting the rest of the event.
    """
    return _parse_struct(lines, col("line"), schema)


def parse_marked_fields(lines: DataFrame) -> DataFrame:
    """Add ``event`` as a map of keys to value text, with a marker prefixed to every JSON string."""
    return _parse(lines, json_text.mark_strings("line"), "map<string, string>")


def parse_events(lines: DataFrame, schema: str = schemas.COUNTING_SCHEMA) -> DataFrame:
    """Return the lines that are valid events, with the schema's fields added as columns."""
    return (
        parse_lines(lines, schema)
        .filter("event is not null")
        .select(*lines.columns, "event.*")
    )


def line_creations(
    lines: DataFrame, schema: str = schemas.COUNTING_SCHEMA
) -> DataFrame:
    """Parse repository creation events from raw lines and add their event times.

    Most lines never have "repository" as a value, so a text prefilter drops them before parsing.
    """
    candidates = lines.filter(json_text.may_contain_word(col("line"), REPOSITORY))
    return with_event_time(parse_events(candidates, schema).filter(is_creation()))


def counting_fields() -> list[Column]:
    """Return the four leaf fields of a parsed ``event`` that the counting jobs use."""
    return [
        col("event.created_at"),
        col("event.type"),
        col("event.payload.object").alias("payload_object"),
        col("event.payload.ref_type").alias("payload_ref_type"),
    ]


def parse_counting_fields(lines: DataFrame) -> DataFrame:
    """Parse the counting fields of each non-blank line. Malformed lines yield all nulls."""
    return parse_lines(lines.filter(~json_text.is_blank("line"))).select(
        *counting_fields()
    )


def classify_lines(lines: DataFrame) -> DataFrame:
    """Parse lines with the full event schema and assign each a ``status``.

    The status is ``dated``, ``undated``, ``malformed`` or ``blank``. The event's fields become
    columns, followed by ``n_commits``, ``created_time`` and ``event_date``. Unlike in
    :func:`parse_lines`, an object or array in a string field is parsed as null.
    """
    string_keys = set(
        _iter_string_field_names(StructType.fromDDL(schemas.RAW_EVENT_SCHEMA))
    )
    masked_text = json_text.mask_nested_keys(col("line"), string_keys)
    parsed = _parse_struct(lines, masked_text, schemas.RAW_EVENT_SCHEMA).select(
        *lines.columns,
        "event.*",
        _commit_count().alias("n_commits"),
        isnotnull("event").alias("is_event"),
    )
    status = (
        when(isnotnull("created_time"), "dated")
        .when(col("is_event"), "undated")
        .when(json_text.is_blank("line"), "blank")
        .otherwise("malformed")
    )
    return with_event_time(parsed).withColumn("status", status).drop("is_event")


def _parse_struct(lines: DataFrame, text: Column, schema: str) -> DataFrame:
    parsed = _parse(
        lines,
        json_text.preserve_number_literals(text),
        f"struct<{schema}, {_END_MARKER} string>",
    )
    return parsed.withColumn("event", col("event").dropFields(_END_MARKER))


def _parse(lines: DataFrame, text: Column, object_type: str) -> DataFrame:
    """Parse each line by wrapping it in a JSON array, followed by an end marker.

    The marker is the second element only if the line contains exactly one complete value. However,
    the parser recovers from errors inside the fields it reads, including syntax errors. The few
    lines with any error are therefore reparsed with an empty schema to validate only their syntax.
    """
    wrapped = concat(lit('{"values":['), text, lit(f',{{"{_END_MARKER}":1}}]}}'))
    options = {**json_text.STRICT_JSON, "columnNameOfCorruptRecord": "error"}

    def parse_as(element_type: str) -> Column:
        return from_json(
            wrapped, f"values array<{element_type}>, error string", options
        )

    values = col("_parsed.values")
    has_end_marker = (size(values) == 2) & get(values, 1)[_END_MARKER].isNotNull()
    has_valid_syntax = parse_as("struct<>").error.isNull()
    is_valid = when(isnull("_parsed.error"), True).otherwise(has_valid_syntax)
    event = when(has_end_marker, when(is_valid, get(values, 0)))
    parsed = with_column_evaluated_once(lines, "_parsed", parse_as(object_type))
    return parsed.select(*lines.columns, event.alias("event"))


def _iter_string_field_names(data_type: DataType) -> Iterator[str]:
    """Recursively yield the names of all string fields."""
    if isinstance(data_type, ArrayType):
        yield from _iter_string_field_names(data_type.elementType)
    elif isinstance(data_type, StructType):
        for field in data_type:
            if isinstance(field.dataType, StringType):
                yield field.name
            yield from _iter_string_field_names(field.dataType)


def _commit_count() -> Column:
    """Return the length of ``payload.commits``, even if its elements are not commit objects."""
    raw_length = json_array_length(
        json_text.get_marked_value("line", ["payload", "commits"])
    )
    may_have_commits = isnotnull("event.payload") & col("line").contains('"commits"')
    return coalesce(
        array_size("event.payload.commits"), when(may_have_commits, raw_length)
    )
