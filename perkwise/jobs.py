"""Discovery of runnable jobs."""

from __future__ import annotations

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

from perkwise import plans, streaming


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the job packages' public functions that take `(spark, source, ...)`, keyed by name."""
    jobs = {}
    for package in (plans, streaming):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            for name, func in inspect.getmembers(
                import_module(module_info.name), inspect.isfunction
            ):
                leading_params = list(inspect.signature(func).parameters)[:2]
                if leading_params == ["spark", "source"] and not name.startswith("_"):
                    jobs[name] = func
    return jobs
