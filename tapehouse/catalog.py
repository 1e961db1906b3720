"""Catalog of the library's jobs, discovered by their ``(spark, data_dir, ...)`` signature."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable, Iterator
from types import ModuleType
from typing import Any

from pyspark.sql import DataFrame

from tapehouse.streaming.runner import LiveJob

JOB_PACKAGES = ("plans", "quality", "analytics", "accounts", "streaming", "models")

Job = Callable[..., DataFrame]


def _iter_modules() -> Iterator[ModuleType]:
    for name in JOB_PACKAGES:
        package = importlib.import_module(f"tapehouse.{name}")
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            yield importlib.import_module(module.name)


def _iter_definitions() -> Iterator[tuple[str, Any]]:
    for module in _iter_modules():
        for name, member in vars(module).items():
            if getattr(member, "__module__", None) == module.__name__:
                yield name, member


def discover_jobs() -> dict[str, Job]:
    return {
        name: member
        for name, member in _iter_definitions()
        if inspect.isfunction(member)
        and list(inspect.signature(member).parameters)[:2] == ["spark", "data_dir"]
    }


def discover_live_jobs() -> dict[str, type[LiveJob]]:
    """Return the streaming job classes, keyed by the name of the table they maintain."""
    return {
        member.name: member
        for _, member in _iter_definitions()
        if inspect.isclass(member) and LiveJob in member.__bases__
    }


def summary(job: Job) -> str:
    """Return the first line of the job's docstring."""
    return inspect.getdoc(job).splitlines()[0]


def writes_output(job: Job) -> bool:
    """Return whether the job writes its own tables or files."""
    return "out_dir" in inspect.signature(job).parameters
