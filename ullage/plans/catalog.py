"""Registry of built-in queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ullage.plans import (
    backfill,
    fuel,
    learning,
    levels,
    live,
    requests,
    sensors,
    signals,
    store,
    topic,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: function
    for module in (
        requests,
        levels,
        backfill,
        topic,
        store,
        fuel,
        sensors,
        signals,
        live,
        learning,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}


def get_query_description(name: str) -> str:
    """Return the query's docstring as a single line."""
    return " ".join(inspect.getdoc(QUERIES[name]).split())


def get_query_sql(name: str) -> str | None:
    """Return the query's reference SQL, or None if it has no SQL equivalent."""
    return getattr(inspect.getmodule(QUERIES[name]), f"{name.upper()}_SQL", None)
