"""Discovery of the named queries in ``curbflow.plans``."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from curbflow import plans


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in ``plans`` that take a ``data_dir``, keyed by name."""
    queries = {}
    for module_info in pkgutil.iter_modules(plans.__path__):
        module = importlib.import_module(f"{plans.__name__}.{module_info.name}")
        for name, function in inspect.getmembers(module, inspect.isfunction):
            is_exported = (
                function.__module__ == module.__name__ and not name.startswith("_")
            )
            if is_exported and "data_dir" in inspect.signature(function).parameters:
                queries[name] = function
    return queries
