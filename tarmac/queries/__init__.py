"""Named queries over a data folder.

Each query is a function that takes ``(spark, data_dir)`` and returns a DataFrame. Queries that run a job
write to a new temporary folder and return the output read back from it. Where a query can be expressed
in SQL, an adjacent ``*_SQL`` constant holds the DuckDB equivalent, and the tests compare their results.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return every query in this package, keyed by function name."""
    modules = (
        importlib.import_module(f"{__name__}.{module.name}")
        for module in pkgutil.iter_modules(__path__)
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and "data_dir" in inspect.signature(function).parameters
    }
