"""Discovery of the built-in queries."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tapmart.queries import (
    analytics,
    calendars,
    dashboard,
    group_checks,
    maintenance,
    raw,
    reconciliation,
    row_checks,
    sequence_checks,
    streams,
    transforms,
    warehouse,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    raw,
    warehouse,
    dashboard,
    transforms,
    calendars,
    row_checks,
    group_checks,
    sequence_checks,
    reconciliation,
    maintenance,
    streams,
    analytics,
)


def discover_queries() -> dict[str, Query]:
    """Return the public ``(spark, data_dir, ...)`` functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }
