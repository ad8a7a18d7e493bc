"""Batch job discovery. A job is a function with the signature `(spark, data_dir, ...)`."""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

from clickstrata import models, plans, reports, streaming


def get_batch_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all batch jobs keyed by name, in package order."""
    modules = [
        import_module(module.name)
        for package in (plans, streaming, reports, models)
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}.")
    ]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }
