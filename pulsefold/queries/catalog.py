"""Discovery of the built-in queries by name."""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from pulsefold import queries

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return this package's public functions that take `(spark, data_dir)`, keyed by name."""
    registry = {}
    for module_info in pkgutil.iter_modules(queries.__path__):
        module = import_module(f"{queries.__name__}.{module_info.name}")
        for name, func in inspect.getmembers(module, inspect.isfunction):
            is_candidate = func.__module__ == module.__name__ and not name.startswith(
                "_"
            )
            if is_candidate and list(inspect.signature(func).parameters)[:2] == [
                "spark",
                "data_dir",
            ]:
                registry[name] = func
    return registry
