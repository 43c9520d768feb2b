"""Registry mapping job names to the public functions of the modules in this package."""

import inspect
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame

from tillstream.plans import (
    consumers,
    feed,
    ingest,
    lookups,
    products,
    publishing,
    regions,
    sellers,
    store,
    totals,
    volumes,
)

_MODULES = (
    ingest,
    totals,
    lookups,
    volumes,
    sellers,
    store,
    publishing,
    feed,
    regions,
    products,
    consumers,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in _MODULES
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}


def get_reference_sql(name: str) -> str | None:
    """Return a job's DuckDB reference query, or ``None`` if it has no SQL equivalent."""
    return getattr(sys.modules[JOBS[name].__module__], f"{name.upper()}_SQL", None)
