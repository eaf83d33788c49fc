"""Reduce shuffle size by clustering similar rows and not shuffling rows that cannot match a join.

A visitor's events repeat its id, user, device and country, so they compress much better when
adjacent, both in shuffles and in Parquet. Row order never affects correctness.
"""

import math
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.operators.joins import fits_broadcast, salted_join
from footfall.operators.lineage import materialize
from footfall.operators.skew import (
    SALT_COLUMN,
    find_hot_keys,
    sample_rows,
    compute_task_count,
    get_rows_per_task,
)

# Maximum Bloom filter size in 64-bit words, regardless of the number of keys.
_BLOOM_FILTER_WORDS = 1 << 20

_WORD = "_word"
_BITS = "_bits"
_POSITION = "_position"
_RANGE = "_range"


def sort_in_runs(df: DataFrame, column: str) -> DataFrame:
    """Sort each partition in task-sized runs, since sorting a whole input split would spill."""
    rows_per_run = get_rows_per_task(df.sparkSession)

    def sort_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= rows_per_run:
                yield from pa.Table.from_batches(buffer).sort_by(column).to_batches(
                    10_000
                )
                buffer = []
        if buffer:
            yield from pa.Table.from_batches(buffer).sort_by(column).to_batches(10_000)

    return df.mapInArrow(sort_batches, df.schema)


def bloom_filter_join(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Run an ``inner``, ``left_semi`` or ``left_anti`` join on a stored table with few matches.

    If ``lookup_df`` is too large to broadcast, a single-hash Bloom filter of its keys is broadcast
    instead. Only rows that pass the filter are shuffled for the exact join.
    """
    if df.select(*on).dtypes != lookup_df.select(*on).dtypes:
        raise TypeError(
            f"the columns {list(on)} must have the same types on both sides"
        )
    if fits_broadcast(lookup_df):
        return df.join(F.broadcast(lookup_df), list(on), how)

    key_hash = F.xxhash64(*on)
    word_index = F.pmod(F.shiftright(key_hash, 6), F.lit(_BLOOM_FILTER_WORDS))
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), key_hash.bitwiseAND(63).cast("int")
    )
    bloom_filter = materialize(
        lookup_df.groupBy(word_index.alias(_WORD)).agg(F.bit_or(bit_mask).alias(_BITS))
    )
    probed = df.join(F.broadcast(bloom_filter), word_index == F.col(_WORD), "left")
    may_match = F.zeroifnull(_BITS).bitwiseAND(bit_mask) != 0
    candidates, unmatched = (
        probed.filter(condition).select(df.columns)
        for condition in (may_match, ~may_match)
    )
    joined = salted_join(candidates, lookup_df, find_hot_keys(candidates, on), how)
    return joined.unionByName(unmatched) if how == "left_anti" else joined


def range_partitioned_join(
    df: DataFrame, lookup_df: DataFrame, join_key: str, like: DataFrame
) -> DataFrame:
    """Left join on a numeric key, co-locating rows with nearby keys and preserving their order.

    ``like`` is a stored table with the keys of ``df``, whose quantiles set the partition bounds.
    """
    if fits_broadcast(lookup_df):
        return df.join(F.broadcast(lookup_df), join_key, "left")
    hot_keys = find_hot_keys(like, [join_key])
    numeric_key = F.zeroifnull(join_key).cast("double")
    n_tasks = compute_task_count(
        df.sparkSession, max(hot_keys.n_rows, lookup_df.count())
    )
    sampled_keys = sample_rows(
        like.select(numeric_key).union(lookup_df.select(numeric_key))
    ).toDF(_POSITION)
    boundaries = sampled_keys.approxQuantile(
        _POSITION, [n / n_tasks for n in range(n_tasks)], 0.1 / n_tasks
    )
    splits = [-math.inf, *sorted(set(boundaries[1:] or [0.0])), math.inf]
    bucketizer = Bucketizer(splits=splits, inputCol=_POSITION, outputCol=_RANGE)

    def partition_by_range(salted_df: DataFrame) -> DataFrame:
        bucketed = bucketizer.transform(salted_df.withColumn(_POSITION, numeric_key))
        partition_id = F.zeroifnull(
            (F.col(_RANGE).cast("int") + F.col(SALT_COLUMN)) % n_tasks
        ).alias(_RANGE)
        return bucketed.select(*salted_df.columns, partition_id).repartitionById(
            n_tasks, _RANGE
        )

    build_side = partition_by_range(hot_keys.repeated(lookup_df)).hint("shuffle_hash")
    return (
        partition_by_range(hot_keys.scattered(df))
        .join(build_side, [join_key, SALT_COLUMN, _RANGE], "left")
        .drop(SALT_COLUMN, _RANGE)
    )
