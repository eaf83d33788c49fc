"""Poll a source incrementally in time slices, resuming where previous polls stopped.

Slices are first added to a stored plan, and marked complete only once their batch is in the raw
stage. A slice therefore stays due if its fetch failed or its poll was interrupted. A successfully
fetched slice is never requested again, even if it was empty.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta
from time import sleep
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.errors import IncompleteFetchError
from footfall.etl import extract, slices
from footfall.functions.moments import microsecond, minutes, moment
from footfall.functions.periods import (
    ALL_TIME,
    SLICE,
    SLICE_MINUTES,
    Period,
    batch_bounds,
    batch_id,
    slice_end,
    slice_start,
    format_timeperiod,
)
from footfall.operators.joins import lookup_join
from footfall.operators.lineage import materialize
from footfall.operators.spines import get_column_bounds
from footfall.schemas import BATCH_KEY, LONG, PLANNED_SLICES
from footfall.sources import events_api
from footfall.storage.stages import StageStore

# Why a slice is due: GAP if the stage already holds later batches, otherwise NEW.
GAP, NEW = "gap", "new"


def _now() -> datetime:
    return datetime.now(UTC).replace(tzinfo=None)


def _latest_slice_boundary() -> datetime:
    return Period(now := _now(), now).in_whole_slices().start


def require_no_gaps(gaps: DataFrame) -> None:
    """Raise :class:`IncompleteFetchError` if any time range lacks a successful fetch."""
    n_gaps, first_gap = gaps.agg(F.count("*"), F.min("timeperiod")).first()
    if n_gaps:
        raise IncompleteFetchError(
            f"{n_gaps} stretches have had no good fetch, first {first_gap}"
        )


class Source(Protocol):
    """A data source that can be polled in time slices."""

    def endpoints(self, spark: SparkSession) -> DataFrame:
        """Return one row for each ``endpoint_id`` to poll."""

    def fetch(self, due: DataFrame, store: StageStore) -> DataFrame:
        """Fetch and stage the due slices; return the batch keys of those that succeeded."""


@dataclass(frozen=True)
class TableSource:
    """A landing table source, re-read on each poll. Its batches have a null ``endpoint_id``."""

    read_events: Callable[[], DataFrame]

    def endpoints(self, spark: SparkSession) -> DataFrame:
        return spark.sql("SELECT bigint(NULL) AS endpoint_id")

    def fetch(self, due: DataFrame, store: StageStore) -> DataFrame:
        first, last = get_column_bounds(due, "slice_start")
        period = Period(first, last + SLICE)
        events = self.read_events().filter(period.holds(F.col("time")))
        batches = slices.slice_events(events, period)
        store.write_batches(
            lookup_join(batches, due.select("batch_id"), ["batch_id"], "left_semi")
        )
        return due


@dataclass(frozen=True)
class ApiSource:
    """An events API source. Failed and truncated fetches are retried and then logged."""

    urls: Sequence[str]
    transport: events_api.Transport = events_api.http_get
    pause_seconds: float = 1.0

    def endpoints(self, spark: SparkSession) -> DataFrame:
        return events_api.build_endpoint_table(spark, self.urls)

    def fetch(self, due: DataFrame, store: StageStore) -> DataFrame:
        start = F.col("slice_start")
        requests = lookup_join(
            due, self.endpoints(store.spark), ["endpoint_id"], "inner"
        )
        requests = requests.withColumn(
            "timeperiod", format_timeperiod(start, slice_end(start))
        )
        responses = events_api.fetch_responses(
            requests, self.transport, pause_seconds=self.pause_seconds
        )
        return extract.stage_responses(responses, store).filter("failure IS NULL")


def _joined(
    left_df: DataFrame, right_df: DataFrame, how: str, key: Sequence[str] = BATCH_KEY
) -> DataFrame:
    """Join two slice tables on a null-safe key, so that null endpoint ids match."""
    left, right = (df.withColumn("_key", F.struct(*key)) for df in (left_df, right_df))
    return left.join(right.drop(*key), "_key", how).drop("_key")


def _explode_slices(ranges: DataFrame, first: Column, last: Column) -> DataFrame:
    """Explode each endpoint's range into the slices starting from ``first`` through ``last``."""
    max_offset = ((last - first).cast(LONG) / SLICE.seconds).cast(LONG)
    offsets = ranges.filter(first <= last).select(
        "endpoint_id",
        first.alias("first"),
        F.explode(F.sequence(F.lit(0), max_offset)).alias("step"),
    )
    start = F.col("first") + minutes(SLICE_MINUTES) * F.col("step")
    batch_id_column = batch_id(start, slice_end(start)).alias("batch_id")
    return offsets.select("endpoint_id", start.alias("slice_start"), batch_id_column)


@dataclass(frozen=True)
class Poller:
    """Incrementally ingests a source into the raw stage."""

    store: StageStore
    source: Source

    def open_period(self, period: Period = ALL_TIME) -> Period:
        """Return the period to poll, capped at the latest slice boundary.

        The start defaults to the last planned slice or, without a plan, the stage's last day.
        """
        start = period.start
        if start == datetime.min:
            start = get_column_bounds(self.store.planned_slices.read(), "slice_start")[
                1
            ]
        if start is None:
            days = sorted(filter(str.isdecimal, self.store.batch_days(ALL_TIME)))
            start = datetime.strptime(days[-1], "%Y%m%d") if days else datetime.min
        return Period(start, min(period.end, _latest_slice_boundary()))

    def plan(self, period: Period) -> None:
        """Add a period's slices to the plan, skipping those already planned.

        A slice is due unless a single stored batch fully covers it. The first plan checks the
        whole stage; later plans only check batches from the day before their first slice onward.
        """
        period = period.in_whole_slices()
        table = self.store.planned_slices
        endpoints = self.source.endpoints(self.store.spark)
        requested = _explode_slices(
            endpoints, moment(period.start), moment(period.end - SLICE)
        )
        unplanned = materialize(_joined(requested, table.read(), "left_anti"))
        first, last = get_column_bounds(unplanned, "slice_start")
        if first is None:
            return

        scan_period = Period(first - timedelta(days=1)) if table.parts() else ALL_TIME
        stored = self.store.raw_of_days(self.store.batch_days(scan_period))
        batches = stored.select(*BATCH_KEY).distinct()
        ranges = batches.select("endpoint_id", batch_bounds(F.col("batch_id")))
        ranges = materialize(ranges.dropna(subset=["start_time", "end_time"]))
        covered = _explode_slices(
            ranges,
            F.greatest(
                slice_start(slice_end(F.col("start_time")) - microsecond()),
                moment(first),
            ),
            F.least(
                slice_start(F.col("end_time")) - minutes(SLICE_MINUTES), moment(last)
            ),
        )
        is_gap = F.col("slice_start") < moment(get_column_bounds(ranges, "end_time")[1])
        reason = F.when(F.isnull("count"), F.when(is_gap, GAP).otherwise(NEW))
        with_coverage = _joined(unplanned, covered.groupBy(*BATCH_KEY).count(), "left")
        table.append(with_coverage.withColumn("reason", reason))

    def plan_gaps(self, gaps: DataFrame) -> None:
        """Plan the slices that overlap the ``(endpoint_id, gap_start, gap_end)`` ranges."""
        first = slice_start(F.col("gap_start"))
        last = slice_start(F.col("gap_end") - microsecond())
        gap_slices = (
            _explode_slices(gaps, first, last)
            .distinct()
            .withColumn("reason", F.lit(GAP))
        )
        self.store.planned_slices.append_missing(
            materialize(gap_slices), [*BATCH_KEY, "slice_start"]
        )

    def due(self) -> DataFrame:
        """Return the source's planned slices that have yet to be fetched."""
        planned = self.store.planned_slices.read().filter("reason IS NOT NULL")
        endpoints = self.source.endpoints(self.store.spark)
        source_slices = _joined(planned, endpoints, "left_semi", ["endpoint_id"])
        return _joined(source_slices, self.store.polled_slices.read(), "left_anti")

    def poll(self, before: datetime = datetime.max) -> None:
        """Fetch the due slices starting earlier than ``before``, and record those that succeed."""
        due = materialize(self.due().filter(F.col("slice_start") < moment(before)))
        if due.isEmpty():
            return
        fetched = self.source.fetch(due, self.store)
        raw = self.store.raw
        row_counts = raw.read(raw.parts_of(due)).groupBy(*BATCH_KEY).count()
        completed = _joined(
            _joined(due, fetched.select(*BATCH_KEY), "left_semi"), row_counts, "left"
        )
        n_rows = F.zeroifnull("count").alias("n_rows")
        self.store.polled_slices.append(completed.select(*PLANNED_SLICES.names, n_rows))

    def catch_up(self, period: Period) -> None:
        """Plan a period and poll all due slices. Fail if any slice is still due afterwards."""
        self.plan(period)
        self.poll()
        n_due, first_batch_id = self.due().agg(F.count("*"), F.min("batch_id")).first()
        if n_due:
            raise IncompleteFetchError(
                f"{n_due} slices are still due, first {first_batch_id}"
            )

    def follow(self, start: datetime) -> None:
        """Poll indefinitely from ``start``, fetching each slice as soon as it ends in UTC."""
        while True:
            boundary = _latest_slice_boundary()
            self.plan(Period(start, boundary))
            self.poll()
            start = max(start, boundary)
            sleep(max((boundary + SLICE - _now()).total_seconds(), 0))
