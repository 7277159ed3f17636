"""Entry points that run each job and report on a venue's archive as ``function(spark, archive)``.

Jobs that produce output write it to a new scratch directory and return the stored result. Each module
has a matching ``*_sql`` module with DuckDB reference queries that the tests compare against.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from dwellflow.queries import (
    customers,
    files,
    floor,
    footfall,
    health,
    replays,
    sightings,
)

Query = Callable[[SparkSession, str], DataFrame]


def archive_queries() -> dict[str, Query]:
    """Return all query functions in this package, keyed by name."""
    return {
        name: function
        for module in (
            replays,
            files,
            floor,
            customers,
            sightings,
            footfall,
            health,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
