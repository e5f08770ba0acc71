"""Registry for looking up plans by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from orderwake.plans import (
    estimates,
    history,
    ingestion,
    lifecycle,
    maintenance,
    messages,
    metrics,
    operations,
    state,
    streams,
)

Plan = Callable[[SparkSession, str], DataFrame]

PLAN_MODULES = (
    ingestion,
    streams,
    messages,
    state,
    history,
    metrics,
    lifecycle,
    maintenance,
    operations,
    estimates,
)


def get_all_plans() -> dict[str, Plan]:
    """Return the public functions defined in the plan modules, keyed by name."""
    return {
        name: function
        for module in PLAN_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
