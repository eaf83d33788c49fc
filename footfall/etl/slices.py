"""Split the landing table into five-minute polling slices."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.etl.extract import to_staging_format
from footfall.functions.moments import minutes, moment
from footfall.functions.periods import (
    ALL_TIME,
    SLICE_MINUTES,
    Period,
    batch_id,
    slice_end,
    slice_start,
    format_timeperiod,
)
from footfall.operators.spines import get_column_bounds, time_spine
from footfall.schemas import BATCHED_EVENTS, VISITOR
from footfall.storage.stages import StageStore


def event_day_bounds(events: DataFrame) -> tuple[datetime | None, datetime | None]:
    """Return the start of the first day with events and the end of the last."""
    min_time, max_time = get_column_bounds(events, "time")
    if min_time is None:
        return None, None
    return datetime.combine(min_time, datetime.min.time()), datetime.combine(
        max_time, datetime.max.time()
    )


def slice_events(events: DataFrame, period: Period = ALL_TIME) -> DataFrame:
    """Return the raw-stage rows that polling every slice overlapping ``period`` would produce.

    Fetch bounds are inclusive, so an event on a slice boundary appears in two batches. If the
    period has no start, polling begins at midnight on the day of the first event.
    """
    poll_start = period.start
    if poll_start == datetime.min:
        poll_start = event_day_bounds(events)[0] or poll_start

    event_slice = F.col("own_slice")
    start = F.col("start")
    batch_starts = F.when(
        F.col("time") == event_slice,
        F.array(event_slice - minutes(SLICE_MINUTES), event_slice),
    )
    batches = (
        events.withColumn("own_slice", slice_start(F.col("time")))
        .withColumn("start", F.explode(batch_starts.otherwise(F.array(event_slice))))
        .filter((slice_end(start) > moment(poll_start)) & (start < moment(period.end)))
        .withColumn("batch_id", batch_id(start, slice_end(start)))
    )
    return to_staging_format(batches.select(BATCHED_EVENTS.names))


def backfill(events: DataFrame, store: StageStore, period: Period = ALL_TIME) -> None:
    """Truncate the raw stage and reload it from the landing table."""
    store.replace_raw(slice_events(events, period))


def slice_schedule(events: DataFrame) -> DataFrame:
    """Return the request period, batch id and traffic of every slice in the events' date range.

    Empty slices are included. ``nevents`` excludes the slice's end, so it is additive across
    slices; ``n_fetched`` includes it.
    """
    start = F.col("slice_start")
    traffic = (
        events.withColumn("slice_start", slice_start(F.col("time")))
        .groupBy("slice_start")
        .agg(
            F.count("*").alias("nevents"),
            F.count_distinct(VISITOR).alias("n_visitors"),
            F.count_if(F.col("time") == start).alias("n_on_start"),
        )
    )
    partial_counts = traffic.select(
        F.stack(
            F.lit(2),
            *(start, "nevents", "n_visitors", "nevents"),
            *(start - minutes(SLICE_MINUTES), F.lit(None), F.lit(None), "n_on_start"),
        ).alias("slice_start", "nevents", "n_visitors", "n_fetched")
    )
    count_columns = partial_counts.columns[1:]
    return (
        time_spine(
            events.sparkSession, *event_day_bounds(events), SLICE_MINUTES, "slice_start"
        )
        .join(partial_counts, "slice_start", "left")
        .groupBy("slice_start")
        .agg(*(F.zeroifnull(F.sum(name)).alias(name) for name in count_columns))
        .select(
            start,
            slice_end(start).alias("slice_end"),
            format_timeperiod(start, slice_end(start)).alias("timeperiod"),
            batch_id(start, slice_end(start)).alias("batch_id"),
            *count_columns,
        )
    )
