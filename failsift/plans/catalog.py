"""Registry of the built-in queries."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from failsift.plans import (
    audits,
    builds,
    errors,
    estimates,
    exports,
    reports,
    stores,
    streams,
    suites,
    trends,
    verdicts,
    wording,
)

_QUERY_MODULES = (
    reports,
    exports,
    audits,
    suites,
    trends,
    builds,
    errors,
    verdicts,
    wording,
    estimates,
    stores,
    streams,
)


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: member
        for module in _QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }
