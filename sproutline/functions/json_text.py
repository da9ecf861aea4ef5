"""Helpers to inspect and preprocess raw JSON where ``from_json`` alone is not enough."""

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import get_json_object, regexp_replace, substring, when

from sproutline.functions.names import trim_line

# Disable the non-standard JSON extensions that Spark accepts by default.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

STRING_MARKER = "s"
_STRING_LITERAL = r'"([^"\\]*+(?:\\.[^"\\]*+)*+"?)'
_STRING = r'"(?:[^"\\]++|\\.)*+"'
# Numeric literals that Spark would reformat: decimals, exponent notation and negative zero.
_NON_CANONICAL_NUMBER = r"(?:-?\d++[.eE][\d.eE+-]*+|-0)(?=\s*+[,}])"


def is_blank(line: Column | str) -> Column:
    """Check whether a line is empty or contains only spaces and tabs."""
    return trim_line(line) == ""


def may_contain_word(line: Column, word: str) -> Column:
    """Build a cheap prefilter that matches every line with a JSON string equal to ``word``.

    ``word`` must contain only the letters a to z, so it appears either literally or with a Unicode
    escape such as ``\\u0061``. False positives are possible.
    """
    if not (word.isascii() and word.isalpha() and word.islower()):
        raise ValueError(f"Expected lower-case ASCII letters, got {word!r}")
    return line.rlike(rf'"{word}"') | line.contains("\\u00")


def preserve_number_literals(json: Column) -> Column:
    """Preserve numeric literals parsed into string fields, so ``1.50`` does not become ``1.5``.

    Each affected member is followed by a duplicate with the value quoted. String fields use the
    duplicate, while fields of any other type reject it and keep the original number.
    """
    value_pattern = rf"\s*+:\s*+({_NON_CANONICAL_NUMBER})"
    member_pattern = (
        rf'\G(?:[^"]++|{_STRING}(?!{value_pattern}))*+({_STRING}){value_pattern}'
    )
    rewritten_json = regexp_replace(json, member_pattern, '$0,$2:"$3"')
    return when(json.rlike(rf":\s*+{_NON_CANONICAL_NUMBER}"), rewritten_json).otherwise(
        json
    )


def mask_nested_keys(json: Column, keys: Iterable[str]) -> Column:
    """Rename ``keys`` that have object or array values so that they no longer match the schema.

    Spark would otherwise read such a value into a string field as its JSON text.
    """
    key_pattern = "|".join(map(re.escape, sorted(keys)))
    return regexp_replace(json, rf'"(?=\s*+:\s*+[\[{{])(?<="(?:{key_pattern})")', '_"')


def mark_strings(json: Column | str) -> Column:
    """Prefix every JSON string, including keys, with :data:`STRING_MARKER`.

    Spark reads any JSON value into a string column as text, making ``1`` and ``"1"``
    indistinguishable. After marking, the first character identifies the value's type.
    """
    return regexp_replace(json, _STRING_LITERAL, f'"{STRING_MARKER}$1')


def infer_marked_type(value: Column) -> Column:
    """Infer the JSON type of a value read as a string from :func:`mark_strings` output."""
    first_char = substring(value, 1, 1)
    return (
        when(value.isNull(), "null")
        .when(first_char == STRING_MARKER, "string")
        .when(first_char == "{", "object")
        .when(first_char == "[", "array")
        .when(first_char.isin("t", "f"), "boolean")
        .otherwise("number")
    )


def get_marked_value(json: Column | str, path: list[str]) -> Column:
    """Extract the value at a key path as text, with string markers applied."""
    return get_json_object(
        mark_strings(json), "$" + "".join(f".{STRING_MARKER}{k}" for k in path)
    )
