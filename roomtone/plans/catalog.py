"""Lookup of predefined queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from roomtone.plans import (
    activity,
    charts,
    conversations,
    delivery,
    ingestion,
    keywords,
    learning,
    live,
    maintenance,
    moderation,
    mood,
    network,
    scoring,
    word_list,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    ingestion,
    scoring,
    word_list,
    charts,
    activity,
    keywords,
    mood,
    live,
    maintenance,
    delivery,
    conversations,
    network,
    moderation,
    learning,
)


def all_queries() -> dict[str, Query]:
    """Return all predefined queries, keyed by function name."""
    return {
        name: member
        for module in _MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_query_sql(query: Query) -> str | None:
    """Return a query's reference SQL, or None if it has none."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)
