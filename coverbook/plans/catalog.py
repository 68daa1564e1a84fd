"""Look up the built-in queries and their SQL by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from coverbook.plans import (
    administration,
    claims,
    liability,
    modelling,
    planning,
    premium,
    profitability,
    risk,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

_TOPIC_MODULES = (
    profitability,
    premium,
    claims,
    liability,
    planning,
    administration,
    risk,
    modelling,
    streams,
)


def named_queries() -> dict[str, Query]:
    """Return all built-in queries keyed by name, in topic order."""
    return {
        name: member
        for module in _TOPIC_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def query_sql() -> dict[str, str]:
    """Return DuckDB SQL over the input tables for each query with an exact SQL equivalent."""
    files = (resources.files(__package__) / "sql").iterdir()
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for file in sorted(files, key=lambda file: file.name)
    }
