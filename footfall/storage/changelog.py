"""Merge-on-read keyed table that a stream updates by writing only changed rows."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from footfall.operators.joins import lookup_join
from footfall.schemas import BOOLEAN, LONG, build_schema
from footfall.storage import files
from footfall.storage.table import conform_to_schema, create_empty_df

_EPOCH_COL = "_epoch"
_IS_LIVE_COL = "_live"


@dataclass(frozen=True)
class ChangeLog:
    """Change log with a Parquet directory per epoch range; reads return the latest row per key.

    Commits are idempotent: a retried epoch (micro-batch) rewrites the same directory from the same
    earlier ones, so a restart neither loses nor duplicates rows. Every ``fan_in`` directories at
    one level are compacted into one, so write amplification is logarithmic. Superseded directories
    are not read again and may be expired by the storage system. Files are sorted by the
    ``sorted_by`` column, if set.
    """

    spark: SparkSession
    path: str
    schema: StructType
    key: Sequence[str]
    fan_in: int = 16
    sorted_by: str | None = None

    def read(
        self,
        before: int | None = None,
        matching: DataFrame | None = None,
        where: Column | None = None,
    ) -> DataFrame:
        """Return the current snapshot, or the snapshot preceding epoch ``before``.

        ``matching`` holds distinct values of some key columns and is semi-joined to the log before
        the shuffle. The ``where`` predicate is pushed down to the scan; if it is true for one
        version of a row, it must be true for all later versions.
        """
        log_df = self._scan(self._folders(before))
        if where is not None:
            log_df = log_df.filter(where)
        if matching is not None:
            log_df = lookup_join(log_df, matching, matching.columns, "left_semi")
        return self._latest(log_df).filter(_IS_LIVE_COL).select(self.schema.names)

    def commit(
        self, epoch: int, upserts: DataFrame, deletes: DataFrame | None = None
    ) -> None:
        """Write an epoch's upserts and deletes, compacting earlier epochs when due."""
        log_df = conform_to_schema(upserts, self.schema).withColumn(
            _IS_LIVE_COL, F.lit(True)
        )
        if deletes is not None:
            log_df = log_df.unionByName(
                conform_to_schema(deletes, self.schema).withColumn(
                    _IS_LIVE_COL, F.lit(False)
                )
            )
        log_df = log_df.withColumn(_EPOCH_COL, F.lit(epoch).cast(LONG))

        n_epochs = 1
        while (epoch + 1) % (n_epochs * self.fan_in) == 0:
            n_epochs *= self.fan_in
        first_epoch = epoch + 1 - n_epochs
        if first_epoch < epoch:
            log_df = self._latest(
                log_df.unionByName(self._scan(self._folders(epoch, since=first_epoch)))
            )
            # Keep tombstones as long as an earlier directory may still contain the deleted row.
            log_df = log_df if first_epoch else log_df.filter(_IS_LIVE_COL)
        if self.sorted_by:
            sort_fn = (
                log_df.orderBy if first_epoch < epoch else log_df.sortWithinPartitions
            )
            log_df = sort_fn(self.sorted_by)
        log_df.write.parquet(
            f"{self.path}/{epoch:012d}.from.{first_epoch}", mode="overwrite"
        )

    def _folders(self, before: int | None, since: int = 0) -> list[str]:
        """List the committed directories that cover epochs ``[since, before)`` without overlap."""
        paths = []
        for name in reversed(files.list_dir(self.spark, self.path)):
            last, _, first = name.partition(".from.")
            if (
                not first
                or int(last) < since
                or (before is not None and int(last) >= before)
            ):
                continue
            if files.exists(self.spark, f"{self.path}/{name}/_SUCCESS"):
                paths.append(f"{self.path}/{name}")
                before = int(first)
        return paths

    def _scan(self, paths: Sequence[str]) -> DataFrame:
        schema = build_schema(self.schema, **{_EPOCH_COL: LONG, _IS_LIVE_COL: BOOLEAN})
        if not paths:
            return create_empty_df(self.spark, schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def _latest(self, log_df: DataFrame) -> DataFrame:
        value_cols = [name for name in self.schema.names if name not in self.key]
        latest_df = log_df.groupBy(*self.key).agg(
            F.max(F.struct(_EPOCH_COL, _IS_LIVE_COL, *value_cols)).alias("row")
        )
        return latest_df.select(*self.key, "row.*")
