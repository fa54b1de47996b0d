"""Predefined queries. Each takes a SparkSession and a raw input folder and returns a DataFrame.

The ``sql`` folder contains reference definitions in DuckDB SQL; see :mod:`.definitions`.
"""

import inspect
from collections.abc import Callable
from datetime import date
from importlib import import_module

from pyspark.sql import DataFrame

from tillcast.config import ForecastConfig

# Config for the October 2026 planning cycle. Pass a different config for another as-of date.
DEFAULT_CONFIG = ForecastConfig(as_of=date(2026, 10, 10))

TOPICS = (
    "inputs",
    "days",
    "prices",
    "planning",
    "quality",
    "history",
    "backtests",
    "models",
    "jobs",
)


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in all topic modules, keyed by name."""
    modules = [import_module(f"{__name__}.{topic}") for topic in TOPICS]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }
