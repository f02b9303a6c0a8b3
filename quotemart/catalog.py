"""Catalog of built-in queries, keyed by name. Each takes ``(spark, data_dir)`` and returns a DataFrame."""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_PACKAGES = (
    "sources",
    "plans",
    "quality",
    "reports",
    "analytics",
    "streaming",
    "sketches",
    "models",
)


def discover_queries() -> dict[str, Query]:
    """Return the public functions defined in each package's ``queries`` module, keyed by name."""
    modules = [
        importlib.import_module(f"quotemart.{package}.queries")
        for package in _QUERY_PACKAGES
    ]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
