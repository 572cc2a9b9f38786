"""Predefined queries and jobs over a directory of telecom billing tables.

Each function takes a SparkSession and the directory path and returns a DataFrame. Jobs run on a working copy in
scratch space, so the input is never modified. They also serve as usage examples and dry runs.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from coldshelf.queries import archiving, catalog, files, restoring, streams, timing


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all public query functions, keyed by name."""
    return {
        name: function
        for module in (archiving, catalog, files, restoring, streams, timing)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
