"""Runnable jobs. Each takes ``(spark, tables_dir)`` and returns the result DataFrame."""

from __future__ import annotations

import importlib
from collections.abc import Callable

JOB_MODULES = ["graph_jobs", "review_jobs", "ingest_jobs", "version_jobs", "activity_jobs",
               "stream_jobs"]


def find_job(name: str) -> Callable:
    """The ``(spark, tables_dir)`` job called ``name``."""
    for module_name in JOB_MODULES:
        module = importlib.import_module(f"amity.plans.{module_name}")
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == module.__name__:
            return fn
    raise KeyError(name)
