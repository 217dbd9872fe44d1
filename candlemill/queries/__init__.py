"""Built-in jobs that run on a dataset directory. Each is a function taking ``(spark, data_dir)``.

Jobs that write output also take ``out_dir``, a new directory for their tables and reports. If it is omitted,
they write to temporary storage that lasts for the application's lifetime. The input dataset is never modified.

Each ``*_SQL`` constant is an unoptimized DuckDB reference query for the job defined above it.
The tests compare each job's output with the result of its reference query.
"""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

_HELPER_MODULES = ("common", "sql")


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all built-in jobs, keyed by name."""
    module_names = [
        module_info.name
        for module_info in pkgutil.iter_modules(__path__)
        if module_info.name not in _HELPER_MODULES
    ]
    return {
        name: function
        for module in (
            importlib.import_module(f"{__name__}.{name}") for name in module_names
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
