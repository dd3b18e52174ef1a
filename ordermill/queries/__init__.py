"""Entry points for running each job on a directory of the shop's Parquet tables.

Each function takes ``(spark, data_dir)`` and returns a DataFrame. Jobs write any output to a new
directory under ``spark.checkpoint.dir`` and never modify ``data_dir``. Where a result can be
expressed in plain SQL, an equivalent DuckDB query follows the function as a ``*_SQL`` constant, and
the tests compare the two.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return the public functions defined in this package's modules, keyed by name."""
    module_infos = pkgutil.iter_modules(__path__, prefix=f"{__name__}.")
    return {
        name: member
        for module in (importlib.import_module(info.name) for info in module_infos)
        for name, member in inspect.getmembers(module, inspect.isfunction)
        if member.__module__ == module.__name__ and not name.startswith("_")
    }
