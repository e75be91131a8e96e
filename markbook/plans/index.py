"""Look up the predefined queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from markbook.plans import (
    holdings,
    live,
    nav,
    performance,
    quotes,
    registry,
    statistics,
    valuation,
)

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: member
        for module in (
            quotes,
            valuation,
            nav,
            statistics,
            registry,
            live,
            holdings,
            performance,
        )
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
