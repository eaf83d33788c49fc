"""Dense-rank timestamps and flag each event's first row for deduplication in a single shuffle."""

from collections.abc import Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from footfall.operators.lineage import materialize, snapshot
from footfall.operators.skew import (
    SALT_BUCKETS_COLUMN,
    SALT_BUCKETS_PER_TASK,
    find_hot_keys_from_sample,
    sample_rows,
    get_shuffle_partitions,
    repartition_by_row_count,
    compute_task_count,
    get_rows_per_task,
)
from footfall.operators.timeline import (
    compute_time_boundaries,
    time_position,
    with_time_chunk,
)

_CHUNK = "_chunk"
_PIECE = "_piece"
_RANK = "_rank"


def _chunked(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Repartition into similarly sized time chunks. A hot timestamp gets its own salted chunk."""
    sample = materialize(sample_rows(df.select("time")))
    hot_keys = find_hot_keys_from_sample(sample, ["time"])
    spark, n_rows = df.sparkSession, hot_keys.n_rows
    n_tasks = (
        compute_task_count(spark, n_rows)
        if n_rows > get_rows_per_task(spark)
        else get_shuffle_partitions(spark)
    )
    boundaries = compute_time_boundaries(sample, SALT_BUCKETS_PER_TASK * n_tasks)
    if hot_keys:
        for (position,) in (
            hot_keys.hot_rows(sample).select(time_position()).distinct().collect()
        ):
            boundaries += [position, position + 1]
    chunked = with_time_chunk(hot_keys.with_pieces(df), boundaries, _CHUNK)
    is_exact_double = F.abs(time_position()) < 2**53
    salt = F.when(
        is_exact_double, F.pmod(F.hash(*key_cols), F.col(SALT_BUCKETS_COLUMN))
    ).otherwise(0)
    return repartition_by_row_count(
        chunked.withColumn(_PIECE, salt).drop(SALT_BUCKETS_COLUMN),
        n_rows,
        _CHUNK,
        _PIECE,
    )


def rank_in_time(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Add five ranking columns in one shuffle, storing rows clustered by the first key column.

    ``time_number`` is the 1-based dense rank of ``time``, and ``opens_time`` flags one row per
    timestamp. ``is_first`` flags the first row by ``order_by`` for each timestamp and ``key_cols``.
    ``repeats_time`` and ``repeats_key`` mark duplicates of those two flags, so callers can validate
    the uniqueness of both without another shuffle.
    """
    time_partition_cols = [_CHUNK, _PIECE, "time"]
    key_partition_cols = [_CHUNK, _PIECE, "time", *key_cols]
    time_window = Window.partitionBy(*time_partition_cols).orderBy(*key_cols, *order_by)
    key_window = Window.partitionBy(*key_partition_cols).orderBy(*order_by)

    def is_duplicate_flag(flag_col: str, window: WindowSpec) -> Column:
        running_window = window.rowsBetween(Window.unboundedPreceding, 0)
        return F.col(flag_col) & (F.count_if(flag_col).over(running_window) > 1)

    ranked = snapshot(
        _chunked(df, key_cols)
        .sortWithinPartitions(*key_partition_cols, *order_by)
        .withColumn("is_first", F.row_number().over(key_window) == 1)
        .withColumn("repeats_key", is_duplicate_flag("is_first", key_window))
        .withColumn("opens_time", F.row_number().over(time_window) == 1)
        .withColumn("repeats_time", is_duplicate_flag("opens_time", time_window))
        .withColumn(
            _RANK,
            F.dense_rank().over(Window.partitionBy(_CHUNK, _PIECE).orderBy("time")),
        )
        .sortWithinPartitions(*key_cols[:1], "time")
    )

    # Collect only a few rows per shuffle partition: each chunk's timestamp count and lowest salt.
    chunk_stats = (
        ranked.groupBy(_CHUNK)
        .agg(F.max(_RANK), F.min(_PIECE))
        .toArrow()
        .sort_by(_CHUNK)
    )
    *offsets, _ = accumulate(chunk_stats[1].to_pylist(), initial=0)
    chunk_offsets = pa.table(
        {
            _CHUNK: chunk_stats[0],
            "_before": pa.array(offsets, "int64"),
            "_lead": chunk_stats[2],
        }
    )
    return (
        ranked.join(F.broadcast(df.sparkSession.createDataFrame(chunk_offsets)), _CHUNK)
        .withColumn("time_number", F.col("_before") + F.col(_RANK))
        .withColumn(
            "opens_time", F.col("opens_time") & (F.col(_PIECE) == F.col("_lead"))
        )
        .drop(_CHUNK, _PIECE, _RANK, "_before", "_lead")
    )
