"""Registry for looking up plans by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from feedtrace.plans import (
    articles,
    catalog,
    feeds,
    lineage,
    models,
    quality,
    runs,
    sync,
    warehouse,
)

PLAN_MODULES = (
    feeds,
    articles,
    quality,
    sync,
    models,
    warehouse,
    catalog,
    runs,
    lineage,
)


def discover_plans() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the plan modules, keyed by name."""
    return {
        name: plan
        for module in PLAN_MODULES
        for name, plan in vars(module).items()
        if inspect.isfunction(plan)
        and plan.__module__ == module.__name__
        and not name.startswith("_")
    }
