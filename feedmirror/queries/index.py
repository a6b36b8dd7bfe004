"""Registry for looking up queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from feedmirror.queries import (
    audits,
    changes,
    estimates,
    feed,
    history,
    loads,
    models,
    payments,
    persons,
    privacy,
    storage,
    streams,
)

_MODULES = (
    loads,
    changes,
    feed,
    storage,
    privacy,
    history,
    audits,
    payments,
    persons,
    estimates,
    models,
    streams,
)


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of all query modules, keyed by name."""
    return {
        name: member
        for module in _MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
