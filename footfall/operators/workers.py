"""Set up Spark's Python workers to run this library's functions."""

import os
from pathlib import Path

from pyspark.sql import SparkSession

from footfall.operators.lineage import is_local


def add_library_to_worker_path() -> None:
    """Add this library to the ``PYTHONPATH`` of a local session's Python workers.

    On a cluster, install the library or distribute it with ``--py-files`` instead.
    """
    spark = SparkSession.active()
    worker_env = spark.sparkContext.environment
    library_root = str(Path(__file__).resolve().parents[2])
    existing_paths = [
        path for path in worker_env.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    if is_local(spark) and library_root not in existing_paths:
        worker_env["PYTHONPATH"] = os.pathsep.join([library_root, *existing_paths])
