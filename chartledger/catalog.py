"""Registry of named queries that run against a data directory."""

from collections.abc import Callable
from importlib import import_module
from inspect import getmembers, isfunction
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return the public functions of each package's ``queries`` module, keyed by name."""
    packages = sorted(
        path.parent.name for path in Path(__file__).parent.glob("*/queries.py")
    )
    modules = [
        import_module(f"{__package__}.{package}.queries") for package in packages
    ]
    return {
        name: function
        for module in modules
        for name, function in getmembers(module, isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
