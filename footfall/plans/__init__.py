"""Predefined dataset queries. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Queries never modify the dataset. Those that write tables use a new directory under
``spark.checkpoint.dir`` and return the data read back from it. To choose the output location, call
the underlying job directly or use the command line.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from footfall.plans import analysis, audits, ingestion, staging, streams, warehousing

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (ingestion, staging, warehousing, audits, analysis, streams)


def named_queries() -> dict[str, Query]:
    """Return all queries in this package, keyed by function name."""
    return {
        name: member
        for module in _MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }
