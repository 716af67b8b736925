"""Job registry. A job takes ``(spark, data_dir)`` and options, and returns a DataFrame."""

from __future__ import annotations

import importlib
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

_JOB_PACKAGES = ("seaquilt.plans", "seaquilt.streaming")
_JOBS: dict[str, Job] = {}


def job(function: Job) -> Job:
    """Register a function as a job under its own name."""
    _JOBS[function.__name__] = function
    return function


def get_job_registry() -> dict[str, Job]:
    """Import all job modules and return the registered jobs, keyed and sorted by name."""
    for package in _JOB_PACKAGES:
        for module in pkgutil.iter_modules(importlib.import_module(package).__path__):
            importlib.import_module(f"{package}.{module.name}")
    return dict(sorted(_JOBS.items()))
