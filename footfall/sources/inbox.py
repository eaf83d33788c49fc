"""Streaming file source that reads Parquet files from an inbox directory."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from footfall.operators.lineage import new_scratch_folder


def read_inbox_stream(
    spark: SparkSession, path: str, schema: StructType, max_files: int | None = None
) -> DataFrame:
    """Stream the inbox with the given schema, reading at most ``max_files`` per micro-batch."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


def replay_table(
    df: DataFrame,
    start_query: Callable[[DataFrame], StreamingQuery],
    n_deliveries: int = 3,
) -> None:
    """Replay a stored table through a streaming job to seed or test the job.

    Rows are hashed into ``n_deliveries`` chunks, regardless of event time, and written to a new
    inbox. ``start_query`` is called after each chunk and must return a query that terminates once
    the inbox is drained, so that the job resumes from its checkpoint every time.
    """
    spark = df.sparkSession
    inbox_path = new_scratch_folder(spark, "inbox")
    hash_bucket = F.pmod(F.xxhash64(*df.columns), F.lit(n_deliveries))
    for bucket_id in range(n_deliveries):
        df.filter(hash_bucket == bucket_id).write.parquet(inbox_path, mode="append")
        start_query(read_inbox_stream(spark, inbox_path, df.schema)).awaitTermination()
