"""Look up built-in queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tablewarden.queries import (
    checks,
    definitions,
    governance,
    learned,
    monitoring,
    profiles,
    repairs,
    reports,
    runs,
    streams,
)

_QUERY_MODULES = (
    runs,
    definitions,
    reports,
    checks,
    repairs,
    profiles,
    monitoring,
    governance,
    streams,
    learned,
)


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and name[0] != "_"
    }
