"""Predefined queries over a directory of tables. Each takes a SparkSession and the data directory.

Queries use the default years, thresholds and limits; call the operators and plans directly to override them. The data
directory is never modified. A query that runs a job writes to a scratch warehouse and returns the job's output.
"""

from collections.abc import Callable
from importlib import import_module
from inspect import getmembers, isfunction

from pyspark.sql import DataFrame, SparkSession

TOPICS = (
    "files",
    "reports",
    "staging",
    "facts",
    "revenue",
    "kpis",
    "dashboard",
    "quality",
    "snapshots",
    "analysis",
    "streams",
)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in the topic modules, keyed by name."""
    modules = [import_module(f"{__name__}.{topic}") for topic in TOPICS]
    return {
        name: function
        for module in modules
        for name, function in getmembers(module, isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
