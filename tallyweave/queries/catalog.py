"""Registry of the predefined queries, keyed by name."""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tallyweave.queries import (
    graph_steps,
    graphs,
    matrices,
    matrix_steps,
    rating_logs,
    rating_steps,
    ratings,
)

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    rating_logs,
    ratings,
    rating_steps,
    matrices,
    matrix_steps,
    graphs,
    graph_steps,
)

QUERIES: dict[str, Query] = {
    name: query
    for module in _QUERY_MODULES
    for name, query in vars(module).items()
    if inspect.isfunction(query)
    and query.__module__ == module.__name__
    and name[0] != "_"
}


def get_reference_sql(name: str) -> str | None:
    """Return the query's DuckDB reference SQL, or None for approximate and model-based queries."""
    sql_module = importlib.import_module(f"{QUERIES[name].__module__}_sql")
    return getattr(sql_module, name.upper(), None)
