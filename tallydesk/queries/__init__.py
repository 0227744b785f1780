"""Predefined queries and jobs over a data directory, each a function `(spark, data_dir) -> DataFrame`.

A data directory holds the input tables as `<name>.parquet`; `sources.schemas` lists them. Queries that write
output use a new scratch directory and return the result read back from it.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tallydesk.queries import analyses, dashboard, jobs, learning, live, models, quality


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all predefined queries, keyed by name."""
    return {
        name: function
        for module in (models, dashboard, quality, analyses, learning, jobs, live)
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
