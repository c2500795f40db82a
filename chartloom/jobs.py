"""Registry of all jobs, keyed by name."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from chartloom.plans import (
    archive,
    catalog,
    downloads,
    enrichment,
    files,
    network,
    prediction,
    search,
    shares,
    trends,
    warehouse,
    weekly,
)
from chartloom.streaming import charts, lookups, plays


def discover_jobs(*modules: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Find the public functions in `modules` whose first parameters are `spark` and `data_dir`."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and not name.startswith("_")
        and list(inspect.signature(member).parameters)[:2] == ["spark", "data_dir"]
    }


JOBS = discover_jobs(
    weekly,
    downloads,
    archive,
    enrichment,
    files,
    warehouse,
    catalog,
    search,
    trends,
    shares,
    network,
    prediction,
    charts,
    plays,
    lookups,
)
