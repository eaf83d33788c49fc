"""Detect and mitigate data skew from hot keys that have too many rows for one shuffle task."""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SAMPLE_FRACTION = 0.01

# Keys below this row count are not worth salting, regardless of their share of the data.
MIN_HOT_ROWS = 2_000

# Size each salt bucket at about a quarter of a task so that hash partitioning balances the load.
SALT_BUCKETS_PER_TASK = 4

TASK_ROWS_SETTING = "spark.footfall.rowsPerTask"
DEFAULT_TASK_ROWS = 250_000

SALT_BUCKETS_COLUMN = "_pieces"
SALT_COLUMN = "_salt"
_KEY_HASH_COLUMN = "_key_hash"


@dataclass(frozen=True)
class HotKeys:
    """A table's hot key hashes and their salt bucket counts, in descending order of row count.

    A key is hot when it exceeds half a task's rows, so there are at most two per task, few enough
    to broadcast. The hot keys and estimated row counts only affect partitioning: an inaccurate
    estimate never changes the result.
    """

    columns: tuple[str, ...]
    pieces: dict[int, int]
    n_rows: float = 0
    n_hot_rows: float = 0

    def __bool__(self) -> bool:
        return bool(self.pieces)

    def with_pieces(self, df: DataFrame) -> DataFrame:
        """Add ``SALT_BUCKETS_COLUMN`` with each key's salt bucket count (1 for non-hot keys)."""
        if not self:
            return df.withColumn(SALT_BUCKETS_COLUMN, F.lit(1))
        return self._joined(df, "left").withColumn(
            SALT_BUCKETS_COLUMN, F.coalesce(SALT_BUCKETS_COLUMN, F.lit(1))
        )

    def hot_rows(self, df: DataFrame) -> DataFrame:
        """Return the rows with a hot key."""
        return self._joined(df, "left_semi") if self else df.limit(0)

    def ordinary_rows(self, df: DataFrame) -> DataFrame:
        """Return the rows with a non-hot key."""
        return self._joined(df, "left_anti") if self else df

    def split(
        self, df: DataFrame, distinct: bool = False
    ) -> tuple[DataFrame, DataFrame]:
        """Split into non-hot rows, repartitioned by key, and hot rows, never shuffled by key alone.

        If ``distinct`` is set, deduplicate both outputs.
        """
        n_non_hot_rows = self.n_rows - self.n_hot_rows
        hot_df = self.hot_rows(df)
        non_hot_df = repartition_by_row_count(
            self.ordinary_rows(df), n_non_hot_rows, *self.columns
        )
        if distinct:
            return non_hot_df.distinct(), deduplicate_rows(hot_df, self.n_hot_rows)
        return non_hot_df, hot_df

    def scattered(self, df: DataFrame, by: Column | None = None) -> DataFrame:
        """Add ``SALT_COLUMN`` with each row's salt. Rows of a key with equal ``by`` share a salt."""
        salt_expr = (
            salt(df, F.col(SALT_BUCKETS_COLUMN))
            if by is None
            else F.pmod(F.hash(by), F.col(SALT_BUCKETS_COLUMN))
        )
        return (
            self.with_pieces(df)
            .withColumn(SALT_COLUMN, salt_expr)
            .drop(SALT_BUCKETS_COLUMN)
        )

    def repeated(self, df: DataFrame) -> DataFrame:
        """Replicate each row once per ``SALT_COLUMN`` value of its key."""
        exploded_salts = F.explode(F.sequence(F.lit(0), F.col(SALT_BUCKETS_COLUMN) - 1))
        return (
            self.with_pieces(df)
            .withColumn(SALT_COLUMN, exploded_salts)
            .drop(SALT_BUCKETS_COLUMN)
        )

    def _joined(self, df: DataFrame, how: str) -> DataFrame:
        hot_key_data = {
            _KEY_HASH_COLUMN: list(self.pieces),
            SALT_BUCKETS_COLUMN: pa.array(self.pieces.values(), pa.int32()),
        }
        hot_keys_df = F.broadcast(
            df.sparkSession.createDataFrame(pa.table(hot_key_data))
        )
        return df.join(
            hot_keys_df, F.xxhash64(*self.columns) == F.col(_KEY_HASH_COLUMN), how
        ).drop(_KEY_HASH_COLUMN)


def salt(df: DataFrame, n_buckets: Column | int) -> Column:
    """Return a salt in ``[0, n_buckets)`` that distributes rows evenly.

    The salt hashes the row and its partition ID, so exact duplicates are spread out too. Unlike a
    random salt, it assigns each row to the same bucket when a task is retried.
    """
    # Spark cannot hash map or variant columns.
    hash_columns = [
        F.col(name).cast("string") if "map<" in dtype or "variant" in dtype else name
        for name, dtype in df.dtypes
    ]
    return F.pmod(F.hash(F.spark_partition_id(), *hash_columns), F.lit(n_buckets))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions, before any AQE coalescing."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def get_rows_per_task(spark: SparkSession) -> int:
    """Return the target number of rows per sort or aggregation task."""
    return int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))


def compute_task_count(spark: SparkSession, n_rows: float) -> int:
    """Return a task count that uses every core and keeps tasks within :func:`get_rows_per_task`."""
    return max(
        math.ceil(n_rows / get_rows_per_task(spark)),
        spark.sparkContext.defaultParallelism,
    )


def repartition_by_row_count(
    df: DataFrame, n_rows: float, *key_columns: Column | str
) -> DataFrame:
    """Repartition by key, scaling the partition count with the estimated ``n_rows``.

    Spark sizes tasks by compressed bytes, but sorting or grouping events takes over ten times as
    much memory.
    """
    if n_rows <= get_rows_per_task(df.sparkSession):
        return df.repartition(*key_columns)
    return df.repartition(compute_task_count(df.sparkSession, n_rows), *key_columns)


def deduplicate_rows(df: DataFrame, n_rows: float) -> DataFrame:
    """Drop duplicate rows, scaling the partition count with the estimated ``n_rows``.

    Each input partition is deduplicated first, so that a heavily duplicated row does not overload
    a single task.
    """
    if n_rows <= get_rows_per_task(df.sparkSession):
        return df.distinct()
    salted_df = df.withColumn(SALT_COLUMN, F.spark_partition_id())
    partially_deduped_df = (
        repartition_by_row_count(salted_df, n_rows, *salted_df.columns)
        .distinct()
        .drop(SALT_COLUMN)
    )
    return repartition_by_row_count(
        partially_deduped_df, n_rows, *df.columns
    ).distinct()


def sample_rows(df: DataFrame) -> DataFrame:
    """Return a fixed-seed sample for estimating the key distribution."""
    return df.sample(fraction=SAMPLE_FRACTION, seed=0)


def find_hot_keys(
    df: DataFrame, key_columns: Sequence[str], weight: str | None = None
) -> HotKeys:
    """Find hot keys by sampling, or from a ``weight`` column of per-key row counts."""
    if weight:
        return _collect_hot_keys(df, key_columns, F.col(weight))
    return find_hot_keys_from_sample(sample_rows(df), key_columns)


def find_hot_keys_from_sample(
    sample_df: DataFrame, key_columns: Sequence[str]
) -> HotKeys:
    """Estimate a table's hot keys from a sample produced by :func:`sample_rows`."""
    return _collect_hot_keys(sample_df, key_columns, F.lit(1 / SAMPLE_FRACTION))


def _collect_hot_keys(
    df: DataFrame, key_columns: Sequence[str], weight: Column
) -> HotKeys:
    weights_df = df.select(F.xxhash64(*key_columns).alias("hash"), weight.alias("load"))
    n_partitions = get_shuffle_partitions(df.sparkSession)
    sorted_counts_df = (
        weights_df.rollup("hash")
        .agg(F.sum("load").alias("load"))
        .orderBy(F.desc("load"))
    )
    counts_by_hash = dict(sorted_counts_df.limit(2 * n_partitions + 1).collect())
    n_rows = counts_by_hash.pop(None, 0)
    rows_per_task = min(n_rows / n_partitions, get_rows_per_task(df.sparkSession))
    hot_threshold = max(rows_per_task / 2, MIN_HOT_ROWS)
    n_remaining_rows = n_rows - sum(counts_by_hash.values())
    if min([n_remaining_rows, *counts_by_hash.values()]) >= hot_threshold:
        # A large table uses more tasks than shuffle partitions, so the limit may have missed hot keys.
        is_hot = F.isnotnull("hash") & (F.col("load") >= hot_threshold)
        counts_by_hash = dict(sorted_counts_df.filter(is_hot).collect())
    salt_buckets = {
        key_hash: math.ceil(SALT_BUCKETS_PER_TASK * row_count / rows_per_task)
        for key_hash, row_count in counts_by_hash.items()
        if row_count >= hot_threshold
    }
    return HotKeys(
        tuple(key_columns),
        salt_buckets,
        n_rows,
        sum(map(counts_by_hash.get, salt_buckets)),
    )


def aggregate_by_key(
    df: DataFrame,
    key_columns: str | Sequence[str],
    aggregate_fn: Callable[[DataFrame], DataFrame],
    *,
    distinct: bool = False,
) -> DataFrame:
    """Apply a chain of aggregations that each group by at least ``key_columns``.

    For non-hot keys, the whole chain shares one shuffle by key. Hot keys need one shuffle per
    aggregation, each preceded by map-side partial aggregation. That does not help deduplication,
    so pass ``distinct`` instead of deduplicating in ``aggregate_fn``.
    """
    hot_keys = find_hot_keys(
        df, [key_columns] if isinstance(key_columns, str) else key_columns
    )
    non_hot_df, hot_df = hot_keys.split(df, distinct)
    return (
        aggregate_fn(non_hot_df).unionByName(aggregate_fn(hot_df))
        if hot_keys
        else aggregate_fn(non_hot_df)
    )


def aggregate(
    df: DataFrame, key_columns: Sequence[str], n_keys: int, *agg_exprs: Column
) -> DataFrame:
    """Aggregate by a key with up to approximately ``n_keys`` distinct values.

    If the cardinality is too high for one task, rows are shuffled first: map-side aggregation would
    hold nearly a whole input partition in memory without reducing the shuffle.
    """

    def apply_aggregations(input_df: DataFrame) -> DataFrame:
        return input_df.groupBy(*key_columns).agg(*agg_exprs)

    return (
        aggregate_by_key(df, key_columns, apply_aggregations)
        if n_keys > get_rows_per_task(df.sparkSession)
        else apply_aggregations(df)
    )
