"""Predefined queries that take ``(spark, data_dir)`` and run on a directory of input tables.

Each query applies library functions to the tables and returns a DataFrame. Input tables are never modified:
queries that load or update tables write to a new warehouse inside the shared directory.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from gondola.queries import catalog, loads, models, pages, stores, streams


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of the query modules, keyed by name."""
    return {
        name: function
        for module in (loads, pages, catalog, stores, streams, models)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def sql_statements() -> dict[str, str]:
    """Return the equivalent DuckDB SQL statements, keyed by query name."""
    files = resources.files(__name__).joinpath("sql").iterdir()
    return {
        file.name.removesuffix(".sql"): file.read_text("utf-8")
        for file in sorted(files, key=lambda f: f.name)
    }
