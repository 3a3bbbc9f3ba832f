"""Registry of query entry points, keyed by name."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

_PACKAGES = (
    "plans.workflow",
    "plans.crawl",
    "plans.timing",
    "plans.archive",
    "plans.fetches",
    "plans.cleaning",
    "plans.feeds",
    "plans.quality",
    "plans.analysis",
    "plans.models",
    "streaming",
)


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return every ``queries`` module's public functions by name. Each takes a session and an input table directory."""
    modules = (import_module(f"lapledger.{package}.queries") for package in _PACKAGES)
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
