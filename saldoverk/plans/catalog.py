"""Discover the predefined queries by name."""

import inspect
from collections.abc import Callable
from importlib import import_module
from pkgutil import walk_packages

from pyspark.sql import DataFrame, SparkSession

from saldoverk import plans

Query = Callable[[SparkSession, str], DataFrame]


def _is_query(member: object) -> bool:
    return inspect.isfunction(member) and list(inspect.signature(member).parameters)[
        :2
    ] == ["spark", "folder"]


def discover_queries() -> dict[str, Query]:
    """Return every function in this package whose first parameters are `(spark, folder)`, keyed by name."""
    modules = [
        import_module(module_info.name)
        for module_info in walk_packages(plans.__path__, f"{plans.__name__}.")
    ]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if _is_query(function) and function.__module__ == module.__name__
    }
