"""Predicates over event records. Equality checks are case- and whitespace-sensitive."""

import functools
import operator
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import col, when

# Current and legacy type names for creation events.
CREATE_TYPES = ("CreateEvent", "Event")
# Payload keys holding the kind of object created, in the legacy and current API versions.
KIND_KEYS = ("object", "ref_type")
# Kinds of object that an event can create.
REPOSITORY = "repository"
CREATED_KINDS = (REPOSITORY, "branch", "tag")

PUSH = "PushEvent"
FORK = "ForkEvent"
ISSUES = "IssuesEvent"
WATCH = "WatchEvent"


def has_type(*types: str) -> Column:
    """Check whether the event has one of the given types."""
    return col("type").isin(*types)


def payload_has_kind(kind: str = REPOSITORY, keys: Sequence[str] = KIND_KEYS) -> Column:
    """Check whether at least one of the payload fields in ``keys`` equals ``kind``."""
    return functools.reduce(
        operator.or_, (col(f"payload.{key}") == kind for key in keys)
    )


def is_creation(kind: str = REPOSITORY, keys: Sequence[str] = KIND_KEYS) -> Column:
    """Check whether the event creates a ``kind``. Pass one key to match a single API version."""
    return has_type(*CREATE_TYPES) & payload_has_kind(kind, keys)


def matched_key(kind: str = REPOSITORY) -> Column:
    """Return which payload key matches ``kind``: ``object``, ``ref_type``, ``both`` or null."""
    old_match, new_match = (payload_has_kind(kind, [key]) for key in KIND_KEYS)
    return (
        when(old_match & new_match, "both")
        .when(old_match, "object")
        .when(new_match, "ref_type")
    )


def is_bot_login(login: Column) -> Column:
    """Check whether a login has a conventional bot account suffix."""
    return login.rlike(r"(?i)(\[bot\]|[-_]bot)\z")
