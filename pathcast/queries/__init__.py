"""Predefined queries over a snapshot: a folder with one ``<table>.parquet`` per service table.

Every query takes ``(spark, data_dir)`` and returns a DataFrame. The snapshot is read-only;
a query that writes uses its own warehouse under the session's shared folder.

Each ``*_sql`` module holds the DuckDB reference SQL used to test the matching query module.
"""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

TOPICS = (
    "ingest",
    "registry",
    "series",
    "forecasting",
    "backfill",
    "reports",
    "accuracy",
    "audit",
    "models",
    "estimates",
    "streams",
)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all queries (the public functions of the topic modules), keyed by name."""
    modules = (import_module(f"{__name__}.{topic}") for topic in TOPICS)
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
