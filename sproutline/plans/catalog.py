"""All queries by name, for the command line and for checking them against their SQL."""

import importlib
import importlib.util
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from sproutline.plans import (
    creators,
    estimates,
    events,
    files,
    growth,
    ingest,
    models,
    repositories,
    series,
    steps,
    streams,
)

Query = Callable[..., DataFrame]

MODULES = (
    growth,
    series,
    ingest,
    files,
    events,
    creators,
    repositories,
    streams,
    estimates,
    models,
    steps,
)


def all_queries() -> dict[str, Query]:
    """Every public function of the query modules."""
    return {
        name: member
        for module in MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def options(query: Query) -> list[inspect.Parameter]:
    """A query's parameters after the session and the dataset. Each has a type and a default."""
    return list(inspect.signature(query).parameters.values())[2:]


def equivalent_sql(query: Query) -> str | None:
    """DuckDB SQL over the dataset's tables for what a query returns by default, if there is any."""
    module_name = f"{query.__module__}_sql"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(
        importlib.import_module(module_name), f"{query.__name__.upper()}_SQL", None
    )
