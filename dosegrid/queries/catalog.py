"""Registry for looking up the predefined queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from dosegrid.queries import (
    categories,
    charts,
    cleaning,
    estimates,
    features,
    groups,
    ingestion,
    merging,
    missingness,
    modelling,
    profiling,
    selection,
    signal,
    streams,
)

Query = Callable[..., DataFrame]

TOPICS = (
    ingestion,
    selection,
    cleaning,
    merging,
    profiling,
    missingness,
    categories,
    groups,
    signal,
    charts,
    features,
    estimates,
    modelling,
    streams,
)


def all_queries() -> dict[str, Query]:
    """Return the public functions of all topic modules, keyed by name, in definition order."""
    return {
        name: member
        for module in TOPICS
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def sql_definition(query: Query) -> str | None:
    """Return the reference SQL for a query, or None if it has no SQL equivalent."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)
