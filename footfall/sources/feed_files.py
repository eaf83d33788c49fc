"""Read files of JSON envelopes as a feed: ``(line_id, received_at, payload)``.

Lines are numbered from 1 in file path order, and the file's modification time is used as their
arrival time. Payloads stay as raw text so that malformed ones can be quarantined unchanged.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from footfall import schemas
from footfall.functions.envelopes import parse_envelope_texts
from footfall.operators.joins import lookup_join
from footfall.operators.lineage import materialize
from footfall.operators.numbering import number_rows
from footfall.storage.table import conform_to_schema


def _select_payload_with_position(text_files: DataFrame) -> DataFrame:
    return text_files.select(
        F.col("value").alias("payload"),
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.col("_metadata.file_modification_time").alias("received_at"),
    )


def read_json_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read files with one envelope per line, split across tasks without shuffling the lines."""
    lines = materialize(
        _select_payload_with_position(spark.read.text(path)).withColumn(
            "place", F.monotonically_increasing_id()
        )
    )
    # Compute one offset per input split to convert task-local positions into global line numbers.
    running_count = F.sum(F.count("*")).over(Window.orderBy("file", "block"))
    offsets = lines.groupBy("file", "block").agg(
        (running_count - F.max("place")).alias("shift")
    )
    joined = lookup_join(lines, materialize(offsets), ["file", "block"])
    return conform_to_schema(
        joined.withColumn("line_id", F.col("place") + F.col("shift")), schemas.FEED
    )


def read_json_arrays(spark: SparkSession, path: str) -> DataFrame:
    """Read files that each contain one JSON array of envelopes.

    An array is not splittable, so each file is read by one task; prefer JSON Lines for large ones.
    A file that is not a JSON array becomes a single line.
    """
    documents = _select_payload_with_position(spark.read.text(path, wholetext=True))
    items = F.coalesce(parse_envelope_texts(F.col("payload")), F.array("payload"))
    lines = documents.select(
        "file", "received_at", F.posexplode(items).alias("place", "payload")
    )
    return conform_to_schema(
        number_rows(lines, ["file", "place"], "line_id"), schemas.FEED
    )


def read_feed(spark: SparkSession, path: str, layout: str = "parquet") -> DataFrame:
    """Read a feed stored as a ``parquet`` table, as JSON ``lines`` or as JSON ``array`` files."""
    if layout == "lines":
        return read_json_lines(spark, path)
    if layout == "array":
        return read_json_arrays(spark, path)
    if layout == "parquet":
        return spark.read.schema(schemas.FEED).parquet(path)
    raise ValueError(
        f"unknown feed layout {layout!r}; expected parquet, lines or array"
    )
