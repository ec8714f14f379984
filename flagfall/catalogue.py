"""Registry of named queries that run on a directory of source tables."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from flagfall.learning import queries as learning
from flagfall.plans import queries as plans
from flagfall.quality import queries as quality
from flagfall.reports import queries as reports

Query = Callable[[SparkSession, str], DataFrame]


def collect_queries(*modules: ModuleType) -> dict[str, Query]:
    """Return the public functions defined in the given modules, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


QUERIES = collect_queries(plans, quality, reports, learning)

# Reports can also run on catalog tables.
REPORTS = collect_queries(reports)
