"""Avoid recomputation by checkpointing results to shared storage, which survives executor loss."""

import os
import re
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_SETTING = "spark.checkpoint.dir"
LOCAL_CHECKPOINT_VARIABLE = "FOOTFALL_LOCAL_CHECKPOINT_DIR"


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return bool(re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master))


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors.

    It may be unset only in local mode, where it defaults to ``FOOTFALL_LOCAL_CHECKPOINT_DIR`` from
    the environment, or else to a subdirectory of the SQL warehouse.
    """
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise ValueError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    default_dir = f"{spark.conf.get('spark.sql.warehouse.dir')}/checkpoints"
    return os.environ.get(LOCAL_CHECKPOINT_VARIABLE, default_dir)


def new_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the shared checkpoint directory."""
    return (
        f"{get_shared_folder(spark).rstrip('/')}/footfall/{prefix}-{uuid.uuid4().hex}"
    )


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly write a reliable checkpoint so that ``df`` can be reused without recomputation."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_shared_folder(df.sparkSession))
    return df.checkpoint()


def snapshot(df: DataFrame) -> DataFrame:
    """Write ``df`` to Parquet and read it back. Use instead of :func:`materialize` for loop state.

    A checkpoint inherits its plan's size estimate. Each self-join squares that estimate, and after
    about twenty iterations the big-integer arithmetic stalls query planning. Reading from Parquet
    resets the estimate to the actual size.
    """
    path = new_scratch_folder(df.sparkSession, "snapshot")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_column_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column via a generator so that predicate pushdown doesn't duplicate it."""
    return df.withColumn(name, F.explode(F.array(expr)))
