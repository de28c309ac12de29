"""Predefined queries over a data directory, each a function of ``(spark, data_dir)``.

A query applies operators to the directory's tables, or runs a job on them using scratch space for
its files. Where the result can be expressed in SQL, the query is followed by the equivalent DuckDB
statement, in a constant named after the query with the suffix ``_SQL``. The tests check each query
against its SQL statement.
"""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return all queries in this package, keyed by name."""
    modules = (
        import_module(f"{__name__}.{module.name}")
        for module in pkgutil.iter_modules(__path__)
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    }
