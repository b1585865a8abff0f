"""Look up queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from earnmark.queries import (
    audits,
    finance,
    insights,
    loading,
    models,
    scrapers,
    streams,
    upkeep,
)


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of the query modules, keyed by name."""
    return {
        name: function
        for module in (
            loading,
            models,
            upkeep,
            audits,
            scrapers,
            finance,
            insights,
            streams,
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
