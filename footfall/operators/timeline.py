"""Skew-aware window functions, partitioned by key and ordered by time.

A standard window sends all rows of a key to one task, so it is only used for non-hot keys. Hot keys
are split into chunks at time quantiles, which gives traffic bursts narrower chunks. Each chunk is
windowed independently, and a table with one row per chunk carries state across chunk boundaries.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import datetime
from typing import Self

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from footfall.functions.moments import moment, seconds_between
from footfall.operators.lineage import materialize
from footfall.operators.skew import (
    find_hot_keys_from_sample,
    sample_rows,
    repartition_by_row_count,
)

_CHUNK_COLUMN = "_chunk"
_CARRIED_COLUMN = "_carried"
_POSITION_COLUMN = "_position"


def time_position() -> Column:
    """Convert ``time`` to microseconds since 2000-01-01 as a double, lossless from 1715 to 2284."""
    seconds = seconds_between(moment(datetime(2000, 1, 1)), F.col("time"))
    return F.zeroifnull(seconds * 1_000_000).cast("double")


def compute_time_boundaries(sample_df: DataFrame, n_chunks: int) -> list[float]:
    """Return the :func:`time_position` quantiles that split a sample into similarly sized chunks."""
    percentiles = F.expr(
        f"array({', '.join(f'{n + 1}D / {n_chunks}' for n in range(n_chunks))})"
    )
    [(boundaries,)] = sample_df.agg(
        F.percentile_approx(time_position(), percentiles, 10 * n_chunks)
    ).collect()
    return (boundaries or [])[:-1]


def with_time_chunk(
    df: DataFrame, boundaries: Sequence[float], output_column: str
) -> DataFrame:
    """Add each row's chunk index: the number of boundaries at or before its time."""
    splits = [-math.inf, *sorted(set(boundaries or [0.0])), math.inf]
    bucketizer = Bucketizer(
        splits=splits, inputCol=_POSITION_COLUMN, outputCol=output_column
    )
    bucketed_df = bucketizer.transform(df.withColumn(_POSITION_COLUMN, time_position()))
    return bucketed_df.select(*df.columns, F.col(output_column).cast("int"))


@dataclass(frozen=True)
class Timeline:
    """Rows with a ``time`` column, split by hot and non-hot keys until :meth:`rows` unions them.

    Rows with the same key and time always share a chunk, so deduplicate before applying a window.
    """

    key: str
    ordinary: DataFrame
    hot: DataFrame | None = None
    hot_sample: DataFrame | None = None
    n_chunks: int = 1
    n_hot_rows: float = 0

    @classmethod
    def of(cls, df: DataFrame, key: str, *, distinct: bool = False) -> Self:
        """Build a timeline by separating hot and non-hot keys. Pass only the required columns.

        The sample and hot rows are materialized, so any number of windows needs at most three scans.
        ``distinct`` deduplicates rows while keeping tasks small, regardless of key skew.
        """
        sample_df = materialize(sample_rows(df))
        hot_keys = find_hot_keys_from_sample(sample_df, [key])
        non_hot_df, hot_df = hot_keys.split(df, distinct)
        if not hot_keys:
            return cls(key, non_hot_df)
        size_estimates = sum(hot_keys.pieces.values()), hot_keys.n_hot_rows
        return cls(
            key,
            non_hot_df,
            materialize(hot_df),
            hot_keys.hot_rows(sample_df),
            *size_estimates,
        )

    def rows(self) -> DataFrame:
        """Return the union of the non-hot and hot rows."""
        return (
            self.ordinary if self.hot is None else self.ordinary.unionByName(self.hot)
        )

    def transform(self, transform_fn: Callable[[DataFrame], DataFrame]) -> Self:
        """Apply a transformation that treats keys independently. Non-hot keys need no extra shuffle.

        The sample is transformed too, so that chunk boundaries reflect any changed timestamps.
        """
        if self.hot is None:
            return replace(self, ordinary=transform_fn(self.ordinary))
        return replace(
            self,
            ordinary=transform_fn(self.ordinary),
            hot=transform_fn(self.hot),
            hot_sample=transform_fn(self.hot_sample),
        )

    def with_next(self, output_column: str, ties: Sequence[str] = ()) -> Self:
        """Add the struct ``(time, *ties)`` of the key's next row, or null for its last row."""
        sort_key = F.struct("time", *ties)
        carryover = F.lead(F.min(sort_key)).over(self._chunks())
        return self._with_window(
            output_column, F.lead(sort_key).over, ties, carryover, F.coalesce
        )

    def with_running_sum(
        self, output_column: str, value: Column, ties: Sequence[Column | str] = ()
    ) -> Self:
        """Add a per-key running sum of the non-null ``value``. Tied rows are ordered arbitrarily."""

        def running_sum(window: WindowSpec) -> Column:
            return F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, 0))

        carryover = F.sum(F.sum(value)).over(self._earlier_chunks())
        return self._with_window(
            output_column,
            running_sum,
            ties,
            carryover,
            lambda chunk_sum, offset: chunk_sum + F.zeroifnull(offset),
        )

    def with_running_max(self, output_column: str, value: Column) -> Self:
        """Add the per-key maximum of ``value`` over rows at or before the current row's time."""
        carryover = F.max(F.max(value)).over(self._earlier_chunks())
        return self._with_window(
            output_column, F.max(value).over, (), carryover, F.greatest
        )

    def _chunks(self) -> WindowSpec:
        return Window.partitionBy(F.col(_CHUNK_COLUMN)[self.key]).orderBy(_CHUNK_COLUMN)

    def _earlier_chunks(self) -> WindowSpec:
        return self._chunks().rowsBetween(Window.unboundedPreceding, -1)

    def _chunked(self) -> DataFrame:
        """Return the hot rows with a chunk ID: a non-null struct of key and chunk index."""
        bucketed_df = with_time_chunk(
            self.hot,
            compute_time_boundaries(self.hot_sample, self.n_chunks),
            _CHUNK_COLUMN,
        )
        return bucketed_df.withColumn(_CHUNK_COLUMN, F.struct(self.key, _CHUNK_COLUMN))

    def _with_window(
        self,
        output_column: str,
        window_fn: Callable[[WindowSpec], Column],
        ties: Sequence[Column | str],
        carryover: Column,
        combine_fn: Callable[[Column, Column], Column],
    ) -> Self:
        ordered_window = Window.orderBy("time", *ties)
        per_key_expr = window_fn(ordered_window.partitionBy(self.key))
        windowed = self.transform(lambda df: df.withColumn(output_column, per_key_expr))
        if self.hot is None:
            return windowed

        chunked_df = self._chunked()
        carryover_df = chunked_df.groupBy(_CHUNK_COLUMN).agg(
            carryover.alias(_CARRIED_COLUMN)
        )
        hot_df = (
            repartition_by_row_count(chunked_df, self.n_hot_rows, _CHUNK_COLUMN)
            .withColumn(
                output_column, window_fn(ordered_window.partitionBy(_CHUNK_COLUMN))
            )
            .join(carryover_df, _CHUNK_COLUMN, "left")
            .select(
                *self.hot.columns,
                combine_fn(F.col(output_column), F.col(_CARRIED_COLUMN)).alias(
                    output_column
                ),
            )
        )
        return replace(windowed, hot=hot_df)
