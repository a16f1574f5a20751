"""Registry of named queries, used by the CLI and the tests."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from truestars.plans import (
    behaviour,
    cleaning,
    content,
    dashboard,
    estimates,
    listings,
    models,
    network,
    reshaping,
    scores,
)

_QUERY_MODULES = (
    scores,
    cleaning,
    listings,
    reshaping,
    dashboard,
    content,
    behaviour,
    network,
    estimates,
    models,
)


def named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return every public function defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
