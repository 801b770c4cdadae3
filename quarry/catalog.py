"""Every named query of the library, by name, for the command line and for discovery."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from quarry.plans import quality, report, shop, social, travel
from quarry.streaming import jobs

_MODULES = (shop, travel, social, quality, report, jobs)


def queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Public functions of the plan and streaming modules whose first two parameters are (spark, root)."""
    found = {}
    for module in _MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "root"]:
                found[name] = fn
    return found
