"""Discover the named queries available to the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tickloom.plans import (
    analytics,
    coins,
    feed,
    history,
    market,
    models,
    schedule,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERY_MODULES = (feed, streams, analytics, schedule, history, coins, market, models)


def discover_queries() -> dict[str, Query]:
    """Return all public functions defined in ``QUERY_MODULES``, keyed by name."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
