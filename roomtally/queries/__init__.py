"""Predefined queries. Each takes a SparkSession and a directory of Parquet tables.

The input directory is never modified. Queries that need to write tables use a temporary warehouse
on the cluster's shared storage and read their results back from it.

Where a query can be expressed in plain SQL, a constant named after the function holds the DuckDB
equivalent. It is a row-level reference implementation that the tests compare the query against.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]


def get_all_queries() -> dict[str, Query]:
    """Return all queries in this package, keyed by name."""
    module_names = (
        f"{__name__}.{module.name}" for module in pkgutil.iter_modules(__path__)
    )
    return {
        name: function
        for module in map(importlib.import_module, module_names)
        if module.__name__ != f"{__name__}.inputs"
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    }


def get_query_sql(query: Query) -> str | None:
    """Return the reference SQL for a query, or None if it has none."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)
