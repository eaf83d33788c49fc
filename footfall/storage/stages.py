"""Landing and staging tables between the source and the warehouse."""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall import schemas
from footfall.functions.periods import ALL_TIME, Period
from footfall.operators.locality import sort_in_runs
from footfall.storage.table import Table, build_time_partition_expr, conform_to_schema

STAGES = ("raw", "preprocess")

# Length of the batch id prefix used as the partition value for each grain.
BATCH_GRAINS = {"day": 8, "hour": 11, "batch": 31}

# Start date of a batch, taken from its id, e.g. 20220117.
BATCH_DAY_EXPR = f"rpad(batch_id, {BATCH_GRAINS['day']}, '_')"


def _ensure_endpoint_id(batches_df: DataFrame) -> DataFrame:
    """Add a null ``endpoint_id`` if it is missing, as batches from non-API sources may omit it."""
    if "endpoint_id" in batches_df.columns:
        return batches_df
    return batches_df.withColumn("endpoint_id", F.lit(None).cast(schemas.LONG))


def _truncate_tables(*tables: Table) -> None:
    """Truncate non-empty tables whose contents become stale when their stage is replaced."""
    for table in tables:
        if table.parts():
            table.truncate()


@dataclass(frozen=True)
class Landing:
    """The source events table and its quarantine table of rejected feed lines."""

    spark: SparkSession
    root: str

    @property
    def events(self) -> Table:
        """One row per ``(event, time, unique_visitor_id)``, partitioned by day."""
        return Table(
            self.spark,
            f"{self.root}/raw_events",
            schemas.EVENTS,
            build_time_partition_expr("time"),
        )

    @property
    def quarantine(self) -> Table:
        """Feed lines rejected by the latest load or merge."""
        return Table(self.spark, f"{self.root}/rejected_lines", schemas.REJECTED_LINES)

    def days_of(self, period: Period) -> DataFrame:
        """Read events from the daily partitions that overlap the period."""
        first_day = period.start.date().isoformat()
        last_day = period.end.date().isoformat()
        return self.events.read(
            {day for day in self.events.parts() if first_day <= day <= last_day}
        )


@dataclass(frozen=True)
class StageStore:
    """Staging tables: the raw stage (fetched batches) and the preprocess stage (cleaned events).

    Refetching a batch rewrites its raw stage partition, so pick the finest ``grain``
    that still fills a few files: ``day``, ``hour``, or ``batch`` for the largest sites.
    """

    spark: SparkSession
    root: str
    grain: str = "day"

    def __post_init__(self) -> None:
        if self.grain not in BATCH_GRAINS:
            raise ValueError(
                f"unknown grain {self.grain!r}; expected one of {list(BATCH_GRAINS)}"
            )

    @property
    def raw(self) -> Table:
        """Batches keyed by ``(endpoint_id, batch_id)``."""
        partition_expr = f"rpad(batch_id, {BATCH_GRAINS[self.grain]}, '_')"
        return Table(
            self.spark,
            f"{self.root}/raw",
            schemas.RAW_STAGE,
            partition_expr,
            schemas.VISITOR,
        )

    @property
    def preprocess(self) -> Table:
        """Cleaned events, partitioned by day."""
        path = f"{self.root}/preprocess"
        return Table(
            self.spark,
            path,
            schemas.CLEAN_EVENTS,
            build_time_partition_expr("time"),
            schemas.VISITOR,
        )

    @property
    def tallies(self) -> Table:
        """Per-visitor counts for each batch day, as of that day's last cleaning run."""
        path = f"{self.root}/visitor_tallies"
        return Table(
            self.spark, path, schemas.VISITOR_COUNTS, "batch_day", schemas.VISITOR
        )

    @property
    def planned_slices(self) -> Table:
        """All time slices evaluated by polling, with the fetch reason, if any."""
        path = f"{self.root}/planned_slices"
        return Table(
            self.spark,
            path,
            schemas.PLANNED_SLICES,
            build_time_partition_expr("slice_start", "month"),
        )

    @property
    def polled_slices(self) -> Table:
        """Planned slices that have been fetched, including empty ones."""
        path = f"{self.root}/polled_slices"
        return Table(
            self.spark,
            path,
            schemas.POLLED_SLICES_SCHEMA,
            build_time_partition_expr("slice_start", "month"),
        )

    @property
    def fetch_gaps(self) -> Table:
        """Time ranges with no successful fetch in the latest API refresh."""
        return Table(self.spark, f"{self.root}/fetch_gaps", schemas.FETCH_GAPS)

    @property
    def fetch_problems(self) -> Table:
        """Fetches that failed or contained invalid envelopes."""
        path = f"{self.root}/fetch_problems"
        return Table(
            self.spark,
            path,
            schemas.FETCH_ERRORS,
            build_time_partition_expr("fetched_at"),
        )

    def raw_of_days(self, batch_days: Collection[str]) -> DataFrame:
        """Read the batches that start on the given days, pruning all other partitions."""
        prefix_len = BATCH_GRAINS["day"]
        return self.raw.read(
            {
                partition
                for partition in self.raw.parts()
                if partition[:prefix_len] in batch_days
            }
        )

    def batch_days(self, period: Period) -> set[str]:
        """Return the batch start days in the period, from the raw stage or the visitor counts."""
        days = {
            partition[: BATCH_GRAINS["day"]]
            for partition in [*self.raw.parts(), *self.tallies.parts()]
        }
        first_day, last_day = (
            str(bound.date()).replace("-", "") for bound in (period.start, period.end)
        )
        return (
            days
            if period == ALL_TIME
            else {day for day in days if first_day <= day <= last_day}
        )

    def stage(self, name: str) -> Table:
        """Return the stage table with the given name (case-insensitive)."""
        if name.lower() not in STAGES:
            raise ValueError(f"unknown stage {name!r}; expected one of {STAGES}")
        return self.raw if name.lower() == "raw" else self.preprocess

    def truncate(self, name: str) -> None:
        """Truncate a stage and its metadata tables, leaving the other stage unchanged."""
        is_raw = self.stage(name) == self.raw
        _truncate_tables(
            *((self.polled_slices, self.planned_slices) if is_raw else (self.tallies,))
        )
        self.stage(name).truncate()

    def replace_raw(self, batches_df: DataFrame) -> None:
        """Overwrite the raw stage with the given batches and clear the polling state."""
        _truncate_tables(self.polled_slices, self.planned_slices)
        staged_df = conform_to_schema(
            _ensure_endpoint_id(batches_df), schemas.RAW_STAGE
        )
        self.raw.overwrite(sort_in_runs(staged_df, schemas.VISITOR))

    def write_batches(self, batches_df: DataFrame) -> None:
        """Upsert complete batches into the raw stage, replacing any batch with the same key."""
        if any(
            len(partition) != BATCH_GRAINS[self.grain] for partition in self.raw.parts()
        ):
            raise ValueError(
                f"the raw stage at {self.root} is not partitioned by {self.grain}"
            )
        self.raw.replace(_ensure_endpoint_id(batches_df), schemas.BATCH_KEY)
