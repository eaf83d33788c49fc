"""The star schema: one fact table and four dimensions."""

import json
from collections.abc import Mapping
from dataclasses import asdict, dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall import schemas
from footfall.errors import IncompleteLoadError
from footfall.operators.concurrency import map_concurrently
from footfall.operators.joins import lookup_join
from footfall.operators.locality import range_partitioned_join
from footfall.operators.spines import get_column_bounds
from footfall.schemas import (
    DEVICE_DIM,
    DIMENSIONS,
    FACT_TABLE,
    LOCATION_DIM,
    TIME_DIM,
    USER_DIM,
    Dimension,
)
from footfall.storage import files
from footfall.storage.table import Table, build_time_partition_expr

_LOADING = "loading"
_READY = "ready"


@dataclass(frozen=True)
class StarSchema:
    """Fact and dimension DataFrames. Each dimension only needs ``id`` and its natural key."""

    facts: DataFrame
    dimensions: Mapping[Dimension, DataFrame]

    def members(self, dimension: Dimension) -> DataFrame:
        """Select a dimension's id, aliased to the fact table's foreign key, and its natural key."""
        surrogate_key = F.col("id").alias(dimension.fact_key)
        return self.dimensions[dimension].select(surrogate_key, *dimension.natural_key)

    def attach(self, df: DataFrame, dim_df: DataFrame, how: str = "left") -> DataFrame:
        """Join facts, or rows derived from them, to ``dim_df`` on its first column."""
        return lookup_join(df, dim_df, dim_df.columns[:1], how, like=self.facts)

    def resolved(self) -> DataFrame:
        """Join every fact to its dimensions' natural keys, which are null where there is no match.

        Joins that may need a shuffle run first, while the rows are still narrow.
        """
        with_user_df = self.attach(self.facts, self.members(USER_DIM))
        with_time_df = range_partitioned_join(
            with_user_df, self.members(TIME_DIM), TIME_DIM.fact_key, like=self.facts
        )
        resolved_df = reduce(
            self.attach, map(self.members, (DEVICE_DIM, LOCATION_DIM)), with_time_df
        )
        foreign_keys = [dim.fact_key for dim in reversed(DIMENSIONS)]
        natural_keys = (name for dim in DIMENSIONS for name in dim.natural_key)
        return resolved_df.select(
            *foreign_keys, *self.facts.drop(*foreign_keys).columns, *natural_keys
        )


@dataclass(frozen=True)
class Layout:
    """Partitioning of the fact table and time dimension, which both grow with event volume.

    Facts are range-partitioned on ``event_date_key`` with ``date_keys`` values per partition, and
    the time dimension by ``month``, ``day`` or ``hour``. This determines how much data an update
    rewrites.
    """

    date_keys: int = 1 << 24
    time_grain: str = "month"


@dataclass(frozen=True)
class Warehouse:
    """A star schema stored under one root directory."""

    spark: SparkSession
    root: str

    @property
    def layout(self) -> Layout:
        """The partition layout last saved by :meth:`reset`, or the default."""
        return Layout(
            **json.loads(files.read_text(self.spark, f"{self.root}/_layout") or "{}")
        )

    @property
    def facts(self) -> Table:
        """The fact table."""
        partition_expr = f"string({TIME_DIM.fact_key} DIV {self.layout.date_keys})"
        return Table(
            self.spark,
            f"{self.root}/{FACT_TABLE}",
            schemas.FACTS_SCHEMA,
            partition_expr,
        )

    @property
    def quarantine(self) -> Table:
        """Cleaned events rejected by the latest full load for having a duplicate fact key."""
        return Table(self.spark, f"{self.root}/rejected_events", schemas.CLEAN_EVENTS)

    @property
    def wide(self) -> Table:
        """The denormalized fact table, as last published."""
        return Table(self.spark, f"{self.root}/wide_facts", schemas.WIDE_FACTS_SCHEMA)

    def dimension(self, dimension: Dimension) -> Table:
        """Return the table for the given dimension."""
        partition_expr = (
            build_time_partition_expr("time", self.layout.time_grain)
            if dimension == TIME_DIM
            else None
        )
        return Table(
            self.spark,
            f"{self.root}/{dimension.table}",
            dimension.schema,
            partition_expr,
        )

    def tables(self) -> dict[str, Table]:
        """Return the fact and dimension tables, keyed by name."""
        dimensions = {
            dimension.table: self.dimension(dimension) for dimension in DIMENSIONS
        }
        return {FACT_TABLE: self.facts, **dimensions}

    def read(self) -> StarSchema:
        """Read the current tables without checking the load state."""
        dimensions = {
            dimension: self.dimension(dimension).read() for dimension in DIMENSIONS
        }
        return StarSchema(self.facts.read(), dimensions)

    def read_complete(self, *, may_be_new: bool = False) -> StarSchema:
        """Read the tables, raising if a full load is in progress or was interrupted.

        A missing warehouse also raises, unless ``may_be_new`` is set.
        """
        is_available = may_be_new or files.exists(self.spark, self.facts.path)
        if self._state() == _LOADING or not is_available:
            raise IncompleteLoadError(
                f"the warehouse at {self.root} is not fully loaded"
            )
        return self.read()

    def reset(self, *, loading: bool = False, layout: Layout | None = None) -> None:
        """Recreate the fact and dimension tables as empty, leaving other tables unchanged.

        If ``loading`` is set, the warehouse stays marked incomplete until :meth:`finish_load`.
        """
        self._set_state(_LOADING)
        map_concurrently(self.spark, list(self.tables().values()), Table.truncate)
        if layout:
            files.write_text(
                self.spark, f"{self.root}/_layout", json.dumps(asdict(layout))
            )
        if not loading:
            self.finish_load()

    def finish_load(self) -> None:
        """Mark the load as complete, meaning the fact and dimension tables are consistent."""
        self._set_state(_READY)

    def last_key_used(self, dimension: Dimension) -> int:
        """Return the highest surrogate key used in the dimension or the fact table.

        Fact keys are included so that a new member never reuses the key of orphaned facts.
        The result is saved as a high-water mark hint. Parquet statistics skip all data below it, so
        an incremental load scans only newer data instead of the full history.
        """
        ids_df = self.dimension(dimension).read().select("id")
        keys_df = ids_df.union(self.facts.read().select(dimension.fact_key))

        hint_path = f"{self.root}/_last_keys/{dimension.table}"
        hint = files.read_text(self.spark, hint_path)
        for predicate in [f"id > {hint}", f"id = {hint}"] * hint.isdigit() + ["true"]:
            if (
                max_key := get_column_bounds(keys_df.filter(predicate), "id")[1]
            ) is not None:
                break
        files.write_text(self.spark, hint_path, str(max_key or 0))
        return max_key or 0

    def create_views(self) -> None:
        """Register the fact and dimension tables as temporary views for ``spark.sql``."""
        for name, table in self.tables().items():
            table.read().createOrReplaceTempView(name)

    def describe(self) -> DataFrame:
        """Return each stored column's position, type, required flag and table row count."""
        descriptions = map_concurrently(
            self.spark, list(self.tables()), self._describe_table
        )
        return reduce(DataFrame.unionByName, descriptions.values())

    def _describe_table(self, name: str) -> DataFrame:
        df = self.spark.read.parquet(self.tables()[name].path, recursiveFileLookup=True)
        column_metadata = (
            F.struct(
                F.lit(name).alias("table_name"),
                F.lit(column).alias("column_name"),
                F.lit(position).alias("column_number"),
                F.lit(data_type).alias("data_type"),
                F.lit(column not in schemas.OPTIONAL_KEYS).alias("is_required"),
            )
            for position, (column, data_type) in enumerate(df.dtypes, start=1)
        )
        row_count_df = df.agg(F.count("*").alias("n_rows"))
        return row_count_df.select(F.inline(F.array(*column_metadata)), "n_rows")

    def _state(self) -> str:
        return files.read_text(self.spark, f"{self.root}/_state")

    def _set_state(self, state: str) -> None:
        files.write_text(self.spark, f"{self.root}/_state", state)
