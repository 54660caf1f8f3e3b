"""Job discovery. A job is a public function in ``plans`` or ``streaming`` that takes ``(spark, data_dir)``."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from moraine import plans, streaming


def find_jobs() -> dict[str, Callable[..., DataFrame]]:
    modules = [
        importlib.import_module(f"{package.__name__}.{module.name}")
        for package in (plans, streaming)
        for module in pkgutil.iter_modules(package.__path__)
    ]
    return {
        name: member
        for module in modules
        for name, member in inspect.getmembers(module, _is_job)
    }


def _is_job(member: object) -> bool:
    if not inspect.isfunction(member) or member.__name__.startswith("_"):
        return False
    parameters = inspect.signature(member).parameters.values()
    return [
        parameter.name
        for parameter in parameters
        if parameter.default is parameter.empty
    ] == ["spark", "data_dir"]
