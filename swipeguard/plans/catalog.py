"""Registry of all jobs, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from swipeguard.plans import (
    backtests,
    behaviour,
    integrity,
    learning,
    messages,
    monitoring,
    networks,
    reports,
    scoring,
    services,
    storage,
    submissions,
    summaries,
)

JOB_MODULES = (
    services,
    scoring,
    storage,
    submissions,
    messages,
    reports,
    integrity,
    backtests,
    summaries,
    behaviour,
    networks,
    monitoring,
    learning,
)


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the job modules' public functions with signature ``(spark, data_dir, ...)``, keyed by name."""
    return {
        name: function
        for module in JOB_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }
