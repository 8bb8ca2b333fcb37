"""Registry of plan functions, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from reissue.plans import (
    audits,
    estimating,
    loading,
    pulls,
    replacing,
    reports,
    staged,
    steps,
    streams,
    upkeep,
)

PLANS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (
        pulls,
        loading,
        replacing,
        steps,
        staged,
        upkeep,
        audits,
        reports,
        streams,
        estimating,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
