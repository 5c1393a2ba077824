"""Registry of the built-in queries."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from feedworks.plans import (
    deliveries,
    history,
    learning,
    loading,
    logs,
    matching,
    protection,
    quality,
    standardization,
    statistics,
    storage,
)

_TOPIC_MODULES = (
    deliveries,
    loading,
    logs,
    standardization,
    protection,
    matching,
    history,
    quality,
    statistics,
    storage,
    learning,
)


def get_builtin_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return every public function defined in the topic modules, keyed by name."""
    return {
        name: function
        for module in _TOPIC_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
