"""Predefined queries. Each takes a SparkSession and the folder containing the tables, and returns a DataFrame.

Load and streaming queries write to a working copy in the shared folder and do not modify the source tables.

Each constant ending in ``_SQL`` is the DuckDB reference SQL for the query above it, referring to tables
by name. For estimates and models it covers only the exact part of the result. The library never runs this
SQL; the tests use it to compute each query's expected result.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def get_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all predefined queries in this package, keyed by name."""
    modules = [
        importlib.import_module(module.name)
        for module in pkgutil.iter_modules(__path__, f"{__name__}.")
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and "folder" in inspect.signature(function).parameters
    }
