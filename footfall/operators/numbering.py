"""Consecutive row numbers and exact quantiles without moving a table or group to one partition."""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.operators.lineage import materialize

# monotonically_increasing_id puts the row index in this many low bits and the partition id above.
_ROW_BITS = 33


def number_rows(
    df: DataFrame,
    order_by: Sequence[Column | str],
    output_col: str = "id",
    start: int = 1,
) -> DataFrame:
    """Add consecutive row numbers as ``output_col``, counting from ``start`` in the given order.

    Rows are globally sorted and checkpointed, then each partition's row indexes are offset by the
    total size of the preceding partitions. Numbering is deterministic if the order has no ties.
    """
    sorted_df = materialize(
        df.orderBy(*order_by).withColumn(output_col, F.monotonically_increasing_id())
    )
    partition_id = F.shiftright(output_col, _ROW_BITS).cast("int")
    partition_sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    preceding_sizes = (
        partition_sizes.get(index, 0)
        for index in range(max(partition_sizes, default=0))
    )
    offsets = F.from_json(
        F.lit(str(list(accumulate(preceding_sizes, initial=start)))), "array<bigint>"
    )
    return sorted_df.withColumn(
        output_col, F.get(offsets, partition_id) + F.col(output_col) % (1 << _ROW_BITS)
    )


def exact_quantiles(
    df: DataFrame, group_col: str, value_col: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Return one row per group with a column for each named quantile, using linear interpolation.

    Spark's ``percentile`` holds an entire group in memory. This instead ranks all rows with one
    distributed sort and selects only the two rows around each quantile.
    """
    values = (
        df.select(group_col, value_col)
        .toDF("group", "value")
        .filter("value IS NOT NULL")
    )
    ranked = number_rows(values, ["group", "value"], "rank")
    group_stats = ranked.groupBy("group").agg(
        F.min("rank").alias("first"), F.count("*").alias("size")
    )

    stack_args = []
    for name, quantile in quantiles.items():
        position = (F.col("size") - 1) * quantile
        fraction = position - F.floor(position)
        for offset, weight in (
            (F.floor(position), 1 - fraction),
            (F.ceil(position), fraction),
        ):
            stack_args += [F.lit(name), F.col("first") + offset, weight]

    target_ranks = F.stack(F.lit(2 * len(quantiles)), *stack_args).alias(
        "name", "rank", "share"
    )
    return (
        ranked.join(group_stats.select(target_ranks), "rank")
        .groupBy(F.col("group").alias(group_col))
        .pivot("name", list(quantiles))
        .agg(F.sum(F.col("value") * F.col("share")))
    )
