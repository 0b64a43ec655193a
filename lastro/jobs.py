"""Registry of the library's jobs, keyed by name.

A job is a public function ``(spark, data_dir, ...) -> DataFrame``. ``data_dir`` is a lakehouse root
or a directory of input tables, and all remaining parameters have defaults.
"""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from functools import cache

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

_PACKAGES = (
    "bronze",
    "silver",
    "gold",
    "plans",
    "streaming",
    "quality",
    "analytics",
    "models",
)


def _is_job(member: object) -> bool:
    if not inspect.isfunction(member) or member.__name__.startswith("_"):
        return False
    signature = inspect.signature(member)
    required_params = [
        name
        for name, parameter in signature.parameters.items()
        if parameter.default is parameter.empty
    ]
    return (
        required_params == ["spark", "data_dir"]
        and signature.return_annotation == "DataFrame"
    )


@cache
def all_jobs() -> dict[str, Job]:
    packages = [importlib.import_module(f"lastro.{name}") for name in _PACKAGES]
    modules = [
        importlib.import_module(f"{package.__name__}.{module.name}")
        for package in packages
        for module in pkgutil.iter_modules(package.__path__)
    ]
    return {
        name: job
        for module in modules
        for name, job in inspect.getmembers(module, _is_job)
    }
