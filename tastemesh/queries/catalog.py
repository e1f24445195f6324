"""Discovery of the built-in queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tastemesh.queries import (
    evaluation,
    factorization,
    maintenance,
    neighborhood,
    preparation,
    similarity,
    streams,
)

QUERY_MODULES = (
    preparation,
    similarity,
    neighborhood,
    factorization,
    evaluation,
    maintenance,
    streams,
)


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return every public function defined in a query module, keyed by name."""
    return {
        name: member
        for module in QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }
