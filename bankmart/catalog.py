"""Job registry. Each job takes a SparkSession and a data directory and returns a DataFrame."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

AREAS = ("plans", "warehouse", "reports", "quality", "fraud", "streaming", "models")


def get_area_jobs(area: str) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of an area's `jobs` module, in definition order."""
    module = import_module(f"bankmart.{area}.jobs")
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_all_jobs() -> dict[str, Callable[..., DataFrame]]:
    return {name: job for area in AREAS for name, job in get_area_jobs(area).items()}
