"""Registry of all predefined queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillhouse.queries import (
    cleaning,
    customers,
    estimates,
    files,
    kpis,
    predictions,
    refresh,
    revenue,
    serving,
    streams,
    updates,
)

_MODULES = (
    files,
    cleaning,
    kpis,
    refresh,
    updates,
    serving,
    revenue,
    customers,
    streams,
    estimates,
    predictions,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: member
    for module in _MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
}
