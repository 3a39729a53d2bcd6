"""Plan lookup by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from stakeline.plans import (
    comparison,
    feed,
    learning,
    loading,
    performance,
    quality,
    streams,
    upkeep,
    valuation,
)

Plan = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    comparison,
    loading,
    upkeep,
    quality,
    feed,
    performance,
    valuation,
    streams,
    learning,
)


def get_all_plans() -> dict[str, Plan]:
    """Return all public functions defined in the plan modules, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
