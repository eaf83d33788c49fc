"""Parquet table that enforces a declared schema on read and write."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from footfall.operators.joins import lookup_join
from footfall.operators.lineage import materialize
from footfall.operators.locality import bloom_filter_join
from footfall.operators.skew import salt
from footfall.storage import files

_PARTITION_COL = "part"
_KEY_COL = "_key"
_SPLIT_COL = "_piece"

# Writes rebalance each partition into this many splits, avoiding both a file per input task and
# a single task per partition. Spark coalesces small splits and subdivides large ones.
_SPLITS_PER_PARTITION = 8

_TIME_PARTITION_EXPRS = {
    "month": "left(string(date({0})), 7)",
    "day": "string(date({0}))",
    "hour": "concat(string(date({0})), 'T', lpad(hour({0}), 2, '0'))",
}


def build_time_partition_expr(column: str, grain: str = "day") -> str:
    """Build a SQL expression that partitions by the month, day or hour of a timestamp column."""
    if grain not in _TIME_PARTITION_EXPRS:
        raise ValueError(
            f"unknown grain {grain!r}; expected one of {list(_TIME_PARTITION_EXPRS)}"
        )
    return _TIME_PARTITION_EXPRS[grain].format(column)


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the schema's columns by name and cast them to their declared types."""
    return df.select(schema.names).to(schema)


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    return spark.range(1).select().to(schema).limit(0)


@dataclass(frozen=True)
class Table:
    """Parquet table stored in ``path/part=<value>``, partitioned by SQL expression ``partition``.

    A table that was never written reads as empty. Concurrent writers are not supported.
    ``together`` is an optional clustering column: rows with the same value are co-located in
    shuffles and files to improve compression.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partition: str | None = None
    together: str | None = None

    def parts(self) -> dict[str, str]:
        """Return a mapping from each existing partition value to its directory."""
        prefix = f"{_PARTITION_COL}="
        return {
            unquote(name.removeprefix(prefix)): f"{self.path}/{name}"
            for name in files.list_dir(self.spark, self.path)
            if name.startswith(prefix)
        }

    def parts_of(self, df: DataFrame) -> set[str]:
        """Return the distinct partition values of the rows in ``df``."""
        return {
            partition for (partition,) in df.select(self._part()).distinct().collect()
        }

    def belongs_in(self, partitions: Collection[str]) -> Column:
        """Return a predicate that matches rows in the given partitions."""
        return self._part().isin(sorted(partitions))

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the whole table, or only the given partitions without listing files in others."""
        if partitions is None:
            paths = [self.path] if files.exists(self.spark, self.path) else []
        else:
            paths = [
                path
                for partition, path in self.parts().items()
                if partition in partitions
            ]
        if not paths:
            return create_empty_df(self.spark, self.schema)
        return (
            self.spark.read.schema(self.schema)
            .parquet(*paths)
            .select(self.schema.names)
        )

    def truncate(self) -> None:
        """Remove all rows, keeping the schema in storage."""
        self._write_empty(self.path)

    def gathered(self, df: DataFrame, *, scatter: bool = True) -> DataFrame:
        """Rebalance rows so that each task holds few table partitions and writes few files.

        If the ``together`` column is not skewed, set ``scatter=False`` to skip salting and keep
        each value in a single split.
        """
        if not self.partition:
            return df
        split_id = salt(
            df.select(self.together) if self.together else df, _SPLITS_PER_PARTITION
        )
        if self.together and not scatter:
            split_id = F.pmod(F.hash(self.together), F.lit(_SPLITS_PER_PARTITION))
        split_df = df.withColumns({_PARTITION_COL: self._part(), _SPLIT_COL: split_id})
        return split_df.hint("rebalance", _PARTITION_COL, _SPLIT_COL).drop(
            _PARTITION_COL, _SPLIT_COL
        )

    def overwrite(self, df: DataFrame, *, gather: bool = True) -> None:
        """Overwrite the whole table. ``df`` must not read from this table."""
        writer = self._writer(self.gathered(df) if gather else df)
        writer.save(self.path, mode="overwrite", partitionOverwriteMode="static")

    def append(self, df: DataFrame, *, gather: bool = True) -> None:
        """Append rows, matching columns by name."""
        df = conform_to_schema(df, self.schema)
        self._writer(self.gathered(df) if gather else df).save(self.path, mode="append")

    def rewrite(self, df: DataFrame, partitions: Collection[str] | None = None) -> None:
        """Overwrite some or all partitions with rows read from them or from :meth:`gathered`.

        Spark commits the new files only after every task has finished, so an earlier failure leaves
        the table unchanged. Dynamic partition overwrite skips partitions that receive no rows, so
        those are truncated afterwards.
        """
        old_files = set(self.read(partitions).inputFiles())
        self._writer(df).save(
            self.path, mode="overwrite", partitionOverwriteMode="dynamic"
        )
        stale_files = old_files.intersection(self.read(partitions).inputFiles())
        stale_dirs = {unquote(file).split("/")[-2] for file in stale_files}
        for path in self.parts().values() if stale_files else ():
            if path.rpartition("/")[2] in stale_dirs:
                self._write_empty(path)

    def append_missing(self, df: DataFrame, key_cols: Sequence[str]) -> None:
        """Append rows whose key is not already in the table, using null-safe key comparison.

        ``df`` must have unique keys and is evaluated more than once. The key must determine the
        partition.
        """
        incoming_df = df.withColumn(_KEY_COL, F.struct(*key_cols))
        existing_keys = self.read(self.parts_of(df)).select(
            F.struct(*key_cols).alias(_KEY_COL)
        )
        matched_keys = lookup_join(
            existing_keys, incoming_df.select(_KEY_COL), [_KEY_COL], "left_semi"
        )
        self.append(incoming_df.join(matched_keys, _KEY_COL, "left_anti"))

    def replace(
        self, df: DataFrame, key_cols: Sequence[str], deleted: DataFrame | None = None
    ) -> None:
        """Upsert ``df``, removing all existing rows whose key appears in ``df`` or ``deleted``.

        Only partitions containing a matching key are rewritten; other rows are appended.
        ``df`` is evaluated more than once, and the key must determine the partition.
        """
        changed_keys = df.select(*key_cols)
        if deleted is not None:
            changed_keys = changed_keys.union(deleted.select(*key_cols))
        distinct_keys = materialize(changed_keys.distinct())
        target_partitions = self.parts_of(distinct_keys)
        join_keys = distinct_keys.select(F.struct(*key_cols).alias(_KEY_COL))

        def filter_existing(partitions: Collection[str], how: str) -> DataFrame:
            keyed_df = self.read(partitions).withColumn(_KEY_COL, F.struct(*key_cols))
            return bloom_filter_join(keyed_df, join_keys, [_KEY_COL], how).select(
                self.schema.names
            )

        existing_partitions = target_partitions.intersection(self.parts())
        affected_partitions = (
            self.parts_of(filter_existing(existing_partitions, "left_semi"))
            if existing_partitions
            else set()
        )
        incoming_df = conform_to_schema(df, self.schema)
        is_affected = self.belongs_in(affected_partitions)
        # Append first so that a row moving between partitions is never missing from both.
        if target_partitions - affected_partitions:
            self.append(incoming_df.filter(~is_affected))
        if affected_partitions:
            unchanged_df = filter_existing(affected_partitions, "left_anti")
            self.rewrite(
                unchanged_df.unionByName(
                    self.gathered(incoming_df.filter(is_affected))
                ),
                affected_partitions,
            )

    def _part(self) -> Column:
        return F.expr(self.partition) if self.partition else F.lit("all")

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        output_df = conform_to_schema(df, self.schema).withColumn(
            _PARTITION_COL, self._part()
        )
        if self.together:
            output_df = output_df.sortWithinPartitions(_PARTITION_COL, self.together)
        return output_df.write.format("parquet").partitionBy(_PARTITION_COL)

    def _write_empty(self, path: str) -> None:
        create_empty_df(self.spark, self.schema).write.parquet(path, mode="overwrite")
