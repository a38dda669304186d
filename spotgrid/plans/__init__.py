"""Predefined jobs: each reads the input tables under ``data_dir`` and returns a DataFrame.

A job that also writes tables takes an ``output_dir``. Pass the same directory again to resume an
interrupted run; if omitted, the job uses a new directory under ``spark.checkpoint.dir``.

The ``sql`` directory holds a DuckDB reference query for each job, which the tests compare against.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame


def get_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public jobs that require only ``spark`` and ``data_dir``, keyed by name."""
    jobs = {}
    for module_info in pkgutil.iter_modules(__path__, f"{__name__}."):
        module = importlib.import_module(module_info.name)
        for name, function in inspect.getmembers(module, inspect.isfunction):
            parameters = inspect.signature(function).parameters.values()
            required_params = [
                param.name for param in parameters if param.default is param.empty
            ]
            if required_params == ["spark", "data_dir"] and not name.startswith("_"):
                jobs[name] = function
    return jobs
