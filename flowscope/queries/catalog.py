"""Registry of analyses by name, used by the CLI and the tests."""

import inspect
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from flowscope.queries import (
    archive,
    breakdowns,
    feed,
    graph,
    models,
    monitors,
    sampling,
    sketches,
    streams,
    timeline,
    totals,
    windows,
)

Analysis = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    archive,
    feed,
    totals,
    monitors,
    windows,
    sampling,
    streams,
    breakdowns,
    timeline,
    sketches,
    graph,
    models,
)

ANALYSES: dict[str, Analysis] = {
    name: member
    for module in _MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and name[0] != "_"
}


def get_reference_sql(name: str) -> str | None:
    """Return the DuckDB reference query for an analysis, or None if it has none."""
    return getattr(sys.modules[ANALYSES[name].__module__], f"{name.upper()}_SQL", None)
