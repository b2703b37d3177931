"""Registry of named queries that run on a data directory."""

from __future__ import annotations

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

PACKAGES = (
    "sources",
    "operators",
    "plans",
    "reports",
    "quality",
    "analyses",
    "streaming",
)


def named_queries() -> dict[str, Query]:
    """Return the public functions of each package's ``queries`` module, keyed by name."""
    modules = (
        importlib.import_module(f"footfall.{package}.queries") for package in PACKAGES
    )
    return {
        name: query
        for module in modules
        for name, query in vars(module).items()
        if inspect.isfunction(query)
        and query.__module__ == module.__name__
        and name[0] != "_"
    }


def describe_queries() -> str:
    """Format one line per query with its name and docstring."""
    return "\n".join(
        f"{name:28}{query.__doc__}" for name, query in named_queries().items()
    )
