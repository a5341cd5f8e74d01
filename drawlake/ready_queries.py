"""Discovery of the built-in queries. Each takes a SparkSession and a directory of extracts and returns a DataFrame."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_PACKAGES = (
    "functions",
    "operators",
    "sources",
    "plans",
    "streaming",
    "reports",
    "models",
)


def discover_queries() -> dict[str, Query]:
    """Return the public functions taking `(spark, data_dir)` in each package's `queries` module, keyed by name."""
    modules = [import_module(f"drawlake.{package}.queries") for package in _PACKAGES]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }
