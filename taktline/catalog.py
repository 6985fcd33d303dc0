"""Registry of named queries and jobs, used by the CLI and schedulers."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from taktline.plans import (
    costing,
    dashboard,
    deliveries,
    line,
    normalized,
    planning,
    quality,
    risk,
    warehouse,
)
from taktline.streaming import backfill

_MODULES = (
    warehouse,
    normalized,
    deliveries,
    planning,
    line,
    costing,
    quality,
    risk,
    dashboard,
    backfill,
)


def get_plans_by_name() -> dict[str, Callable[..., DataFrame]]:
    """Return all functions whose first parameters are ``spark`` and ``source``, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and list(inspect.signature(function).parameters)[:2] == ["spark", "source"]
    }
