"""Streaming jobs that load the raw stage, the landing events table and the star schema."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.etl import extract, landing, star
from footfall.etl.countries import country_aliases, with_country
from footfall.functions.devices import has_device
from footfall.functions.users import user_id
from footfall.operators.concurrency import run_concurrently
from footfall.operators.lineage import materialize
from footfall.schemas import (
    BATCH_KEY,
    CLEAN_EVENTS,
    EVENTS,
    FETCH_LEDGER,
    REJECTED_LINES,
)
from footfall.storage.stages import BATCH_DAY_EXPR, StageStore
from footfall.storage.table import Table, build_time_partition_expr
from footfall.storage.warehouse import Warehouse
from footfall.streaming.job import StreamJob

QUARANTINE_LINE_IDS = 1 << 24


@dataclass(frozen=True)
class IngestResponses(StreamJob):
    """Upserts the latest non-empty fetch of each batch into the raw stage.

    A ledger records fetch metadata, without the events, so that a stale fetch arriving out of
    order is skipped. The default ``grain`` partitions the stage by batch, so a new slice reads no
    stored events and a refetch rewrites only its own partition.
    """

    grain: str = "batch"

    @property
    def store(self) -> StageStore:
        """The staging tables under ``root``, also readable by the batch jobs."""
        return StageStore(self.spark, self.root, self.grain)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return extract.parse_responses(stream_df)

    def apply(self, batch_df: DataFrame, epoch: int) -> None:
        fetches_df = materialize(batch_df)
        run_concurrently(
            self.spark,
            lambda: self._stage(materialize(extract.latest_fetches(fetches_df))),
            lambda: extract.record_problems(fetches_df, self.store),
        )

    def _stage(self, incoming_df: DataFrame) -> None:
        ledger = Table(self.spark, f"{self.root}/fetches", FETCH_LEDGER, BATCH_DAY_EXPR)
        ledger.append(incoming_df)
        latest_ids_df = (
            ledger.read(ledger.parts_of(incoming_df))
            .groupBy(*BATCH_KEY)
            .agg(F.max(extract.fetch_order()).fetch_id.alias("fetch_id"))
        )
        latest_fetches_df = materialize(
            incoming_df.join(latest_ids_df, [*BATCH_KEY, "fetch_id"], "left_semi")
        )
        self.store.write_batches(extract.explode_fetch_events(latest_fetches_df))

    def result(self) -> DataFrame:
        return self.store.raw.read()


@dataclass(frozen=True)
class DeduplicateFeed(StreamJob):
    """Appends each distinct event of a feed once, and quarantines each invalid line once.

    Duplicates can arrive arbitrarily late, so ``dropDuplicates`` would need unbounded state. The
    table already holds every event, so each micro-batch is deduplicated against its target
    partitions instead.
    """

    grain: str = "hour"

    @property
    def events(self) -> Table:
        """Deduplicated events, partitioned by the ``day`` or ``hour`` of the event time."""
        return Table(
            self.spark,
            f"{self.root}/events",
            EVENTS,
            build_time_partition_expr("time", self.grain),
        )

    @property
    def quarantine(self) -> Table:
        """Invalid feed lines, range-partitioned by ``line_id``."""
        partition_expr = f"string(line_id DIV {QUARANTINE_LINE_IDS})"
        return Table(
            self.spark, f"{self.root}/rejected_lines", REJECTED_LINES, partition_expr
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return landing.parse_feed(stream_df)

    def apply(self, batch_df: DataFrame, epoch: int) -> None:
        valid_df, invalid_df = landing.split_by_validity(batch_df)
        self.events.append_missing(
            materialize(valid_df.select(EVENTS.names).distinct()), EVENTS.names
        )
        self.quarantine.append_missing(invalid_df, ["line_id"])

    def result(self) -> DataFrame:
        return self.events.read()


@dataclass(frozen=True)
class LoadStar(StreamJob):
    """Incrementally loads events into the warehouse at ``root``, with stable surrogate keys.

    Each event is cleaned independently. Backfilling user ids would modify existing facts, so it is
    left to :func:`footfall.etl.repairs.fill_anonymous_facts`.
    """

    countries: DataFrame

    @property
    def warehouse(self) -> Warehouse:
        """The star schema under ``root``."""
        return Warehouse(self.spark, self.root)

    def apply(self, batch_df: DataFrame, epoch: int) -> None:
        device_cols = {
            name: F.when(has_device(), F.col(name)) for name in ("browser", "os")
        }
        events_df = batch_df.withColumns({"ha_user_id": user_id(), **device_cols})
        cleaned_df = with_country(
            extract.to_staging_format(events_df), country_aliases(self.countries)
        )
        star.append_events(cleaned_df, self.countries, self.warehouse)

    def result(self) -> DataFrame:
        return self.warehouse.read().resolved().select(CLEAN_EVENTS.names)
