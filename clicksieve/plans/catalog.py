"""Catalog of built-in queries by name, collected from this package's public functions."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from clicksieve.plans import (
    behaviour,
    detection,
    estimates,
    feed,
    ingest,
    learning,
    lookup,
    registry,
    reports,
    streams,
    tuning,
    windows,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    detection,
    ingest,
    feed,
    windows,
    registry,
    lookup,
    streams,
    reports,
    tuning,
    behaviour,
    estimates,
    learning,
)

QUERIES: dict[str, Query] = {
    name: member
    for module in _MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and inspect.getmodule(member) is module
    and name[0] != "_"
}


def accepts_settings(query: Query) -> bool:
    """Return whether a query accepts `settings` to override limits, windows or TTLs."""
    return "settings" in inspect.signature(query).parameters
