"""Read and write delimiter-terminated binary records using Spark's text data source.

The text format passes bytes through unchanged. Using it provides Spark's job commit protocol,
which makes task retries safe, on every file system that Spark supports.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.storage import files


def write_records(
    records: DataFrame, folder: str, delimiter: str, suffix: str
) -> list[str]:
    """Write one binary column to a new folder, one file per partition. Return the file names."""
    spark = records.sparkSession
    [column] = records.columns
    lines = records.select(F.col(column).cast("string"))
    lines.write.text(folder, compression="none", lineSep=delimiter)
    file_names = []
    for file_name in files.list_dir(spark, folder):
        if file_name.startswith("part-"):
            file_names.append(file_name.removesuffix(".txt") + suffix)
            files.rename(spark, f"{folder}/{file_name}", f"{folder}/{file_names[-1]}")
    return file_names


def read_records(
    spark: SparkSession, paths: Sequence[str], delimiter: str
) -> DataFrame:
    """Read delimited records as ``(file, record)`` in file order, decompressing gzip on the fly."""
    lines = spark.read.text(list(paths), lineSep=delimiter)
    return lines.select(
        F.col("_metadata.file_path").alias("file"),
        F.col("value").cast("binary").alias("record"),
    )
