"""Look up the predefined queries by name."""

from inspect import getmembers, isfunction

from eigenlens.queries import (
    features,
    images,
    learning,
    planes,
    reduction,
    runs,
    streams,
)
from eigenlens.queries.inputs import Query


def all_queries() -> dict[str, Query]:
    """Return the public functions of the query modules, keyed by name. Each is described by its docstring."""
    return {
        name: function
        for module in (images, features, reduction, runs, planes, learning, streams)
        for name, function in getmembers(module, isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
