"""Predefined queries: functions that take a SparkSession and a data directory and return a DataFrame.

The directory holds ``<table>.parquet`` for the tables named in :mod:`itemflow.plans.inputs` and is never modified.
Queries that run a write job use working copies in the shared checkpoint directory, then read back and return
the job's output. Where a query can be expressed in SQL, a DuckDB equivalent is defined next to it as
``<NAME>_SQL``, which the tests use as a reference implementation.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

_SUPPORT_MODULES = ("inputs", "sql_terms")


def ready_made_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of this package's query modules, keyed by name."""
    module_names = (
        info.name
        for info in pkgutil.iter_modules(__path__)
        if info.name not in _SUPPORT_MODULES
    )
    modules = (importlib.import_module(f"{__name__}.{name}") for name in module_names)
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
