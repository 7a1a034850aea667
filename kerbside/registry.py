"""Look up queries by name. A query is a public function taking ``(spark, data_dir)`` in a package's ``queries`` module."""

from __future__ import annotations

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

PACKAGES = (
    "ingest",
    "models",
    "plans",
    "quality",
    "reliability",
    "network",
    "commutes",
    "learning",
    "streaming",
)


def get_package_queries(package: str) -> dict[str, Callable[..., DataFrame]]:
    module = importlib.import_module(f"kerbside.{package}.queries")
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_all_queries() -> dict[str, Callable[..., DataFrame]]:
    return {
        name: query
        for package in PACKAGES
        for name, query in get_package_queries(package).items()
    }
