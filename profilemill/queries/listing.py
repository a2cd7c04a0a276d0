"""Registry of named queries for the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from profilemill.queries import (
    consistency,
    consumer,
    estimates,
    history,
    identity,
    monitoring,
    privacy,
    producer,
    quality,
    reports,
    steps,
)

_MODULES = (
    producer,
    consumer,
    quality,
    reports,
    history,
    consistency,
    privacy,
    monitoring,
    identity,
    estimates,
    steps,
)


def named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
