"""Job discovery. A job is a public function in a job module whose first parameters are ``spark, data_dir``."""

from __future__ import annotations

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

JOB_MODULES = (
    "plans.downloads",
    "plans.commodities",
    "plans.reports",
    "plans.flows",
    "plans.covariates",
    "plans.networks",
    "plans.gravity",
    "plans.indicators",
    "plans.refresh",
    "plans.study",
    "plans.study_refresh",
    "streaming.downloads",
    "streaming.reports",
)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs keyed by name, in the order that a study runs them."""
    jobs = {}
    for module in (
        importlib.import_module(f"{__package__}.{name}") for name in JOB_MODULES
    ):
        for name, member in vars(module).items():
            is_public_function = (
                inspect.isfunction(member)
                and member.__module__ == module.__name__
                and not name.startswith("_")
            )
            if is_public_function and list(inspect.signature(member).parameters)[
                :2
            ] == ["spark", "data_dir"]:
                jobs[name] = member
    return jobs
