"""Visitor journeys: sessionization, event transitions, the booking funnel and peak event rates."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.moments import (
    floor_minutes,
    hour_start,
    microsecond,
    minutes,
    seconds_between,
)
from footfall.functions.users import is_authenticated
from footfall.operators.joins import lookup_join
from footfall.operators.lineage import materialize
from footfall.operators.skew import aggregate_by_key
from footfall.operators.timeline import Timeline
from footfall.schemas import EVENT_KEY, VISITOR

# A session ends after a period of inactivity longer than this.
SESSION_GAP_MINUTES = 30
PEAK_MINUTES = 5
BOOKING_STEPS = ("search", "listing_view", "start_booking", "confirm_booking")


def assign_session_numbers(intervals: DataFrame) -> DataFrame:
    """Add ``session_number`` to activity intervals defined by ``start_time`` and ``end_time``.

    Intervals may overlap. Callers pass a few per visitor and half hour, never individual events,
    so the size of a window partition is bounded by the time range.
    """
    window = Window.partitionBy(VISITOR).orderBy("start_time", "end_time")
    active_until = F.max("end_time").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_same_session = F.col("start_time") <= active_until + minutes(SESSION_GAP_MINUTES)
    flagged = intervals.withColumn("opens", F.when(is_same_session, 0).otherwise(1))
    return flagged.withColumn("session_number", F.sum("opens").over(window)).drop(
        "opens"
    )


def _aggregate_sessions(events: DataFrame) -> DataFrame:
    """Sessionize events, pre-aggregating to half-hour buckets since no session gap fits in one."""
    sort_key = F.struct("time", "event")
    intervals = (
        events.groupBy(
            VISITOR, floor_minutes(F.col("time"), SESSION_GAP_MINUTES).alias("slot")
        )
        .agg(
            F.min(sort_key).alias("entry"),
            F.max(sort_key).alias("exit"),
            F.count("*").alias("n"),
        )
        .withColumns(
            {"start_time": F.col("entry.time"), "end_time": F.col("exit.time")}
        )
    )
    return (
        assign_session_numbers(intervals)
        .groupBy(VISITOR, "session_number")
        .agg(
            F.min("start_time").alias("start_time"),
            F.max("end_time").alias("end_time"),
            F.sum("n").alias("nevents"),
            F.min("entry").event.alias("entry_event"),
            F.max("exit").event.alias("exit_event"),
        )
    )


def build_sessions(raw_df: DataFrame) -> DataFrame:
    """Return one row per session, with its entry and exit events."""
    return aggregate_by_key(
        raw_df.select(*EVENT_KEY), VISITOR, _aggregate_sessions, distinct=True
    )


def with_next_event(raw_df: DataFrame) -> DataFrame:
    """Return each event with the ``next_event`` in its session and the ``gap_seconds`` to it.

    Both are null for the last event of a session.
    """
    timeline = Timeline.of(raw_df.select(*EVENT_KEY), VISITOR, distinct=True)
    event_pairs = timeline.with_next("next", ties=["event"]).rows()
    in_session = F.col("next.time") <= F.col("time") + minutes(SESSION_GAP_MINUTES)
    return event_pairs.select(
        *EVENT_KEY,
        F.when(in_session, F.col("next.event")).alias("next_event"),
        F.when(in_session, seconds_between(F.col("time"), F.col("next.time"))).alias(
            "gap_seconds"
        ),
    )


def count_event_pairs(raw_df: DataFrame) -> DataFrame:
    """Aggregate :func:`with_next_event` by ``(event, next_event)``, including session exits.

    ``nevents`` is the total count of the pair's first event.
    """
    pair_counts = materialize(
        with_next_event(raw_df)
        .groupBy("event", "next_event")
        .agg(
            F.count("*").alias("n_transitions"),
            (F.sum("gap_seconds").cast("double") / F.count("*")).alias(
                "mean_gap_seconds"
            ),
        )
    )
    totals = pair_counts.groupBy("event").agg(F.sum("n_transitions").alias("nevents"))
    probability = F.col("n_transitions") / F.col("nevents")
    return lookup_join(pair_counts, totals, ["event"]).withColumn(
        "probability", probability
    )


def transitions(raw_df: DataFrame) -> DataFrame:
    """Return the count, probability and mean time gap of each event transition within sessions."""
    within_sessions = count_event_pairs(raw_df).filter("next_event IS NOT NULL")
    return within_sessions.select(
        "event", "next_event", "n_transitions", "probability", "mean_gap_seconds"
    )


def funnel(cleaned_df: DataFrame, steps: Sequence[str] = BOOKING_STEPS) -> DataFrame:
    """Count the people who complete each of the ``steps`` strictly after the previous one.

    A person is identified by user id across browsers if authenticated, otherwise by visitor id.
    """
    person_id = F.when(
        is_authenticated(), F.concat(F.lit("u"), "ha_user_id")
    ).otherwise(F.concat(F.lit("v"), VISITOR))
    funnel_events = cleaned_df.filter(F.col("event").isin(*steps))
    person_events = materialize(
        funnel_events.select(person_id.alias("person"), "event", "time")
    )

    step_dfs: list[DataFrame] = []
    for step_number, event_name in enumerate(steps, start=1):
        step_events = person_events.filter(F.col("event") == event_name)
        if step_dfs:
            previous = step_dfs[-1].drop("step")
            step_events = lookup_join(
                step_events, previous, ["person"], "inner"
            ).filter("time > reached_at")
        first_reached = step_events.groupBy("person").agg(
            F.min("time").alias("reached_at")
        )
        step_dfs.append(
            materialize(first_reached).withColumn("step", F.lit(step_number))
        )

    # Step 0 always has a count of zero, so the first step's conversion rate is null.
    counts = [
        F.count_if(F.col("step") == step_number)
        for step_number in range(len(steps) + 1)
    ]
    step_structs = (
        F.struct(
            F.lit(step_number).alias("step"),
            F.lit(event_name).alias("event"),
            counts[step_number].alias("n_persons"),
            F.try_divide(counts[step_number], counts[step_number - 1]).alias(
                "conversion"
            ),
        )
        for step_number, event_name in enumerate(steps, start=1)
    )
    all_steps = reduce(DataFrame.unionByName, step_dfs)
    return all_steps.agg(F.array(*step_structs).alias("rows")).select(F.inline("rows"))


def _window_deltas(events: DataFrame) -> DataFrame:
    earliest_start = F.col("time") - minutes(PEAK_MINUTES) + microsecond()
    deltas = F.stack(F.lit(2), earliest_start, F.lit(1), "time", F.lit(-1)).alias(
        "time", "step"
    )
    return events.select(VISITOR, deltas)


def _aggregate_peaks(swept: DataFrame) -> DataFrame:
    # For the first event at a timestamp, n_ahead counts its ties and the next five minutes' events.
    peak = F.min(F.struct((-1 - F.col("n_ahead")).alias("negated"), "time"))
    hourly_stats = (
        swept.filter("step < 0")
        .groupBy(VISITOR, hour_start(F.col("time")).alias("hour"))
        .agg(F.count("*").alias("nevents"), peak.alias("busiest"))
    )
    return hourly_stats.groupBy(VISITOR).agg(
        F.sum("nevents").alias("nevents"),
        F.count("*").alias("n_active_hours"),
        (-F.min("busiest").negated).alias("peak_events"),
        F.min("busiest").time.alias("peak_start"),
    )


def peak_rates(raw_df: DataFrame) -> DataFrame:
    """Find each visitor's busiest five-minute window.

    Spark recomputes a sliding frame for every row, which is quadratic for bot traffic. Instead,
    each event increments a running sum at the start of the earliest window that contains it and
    decrements the sum at its own timestamp.
    """
    return (
        Timeline.of(raw_df.select(*EVENT_KEY), VISITOR, distinct=True)
        .transform(_window_deltas)
        .with_running_sum("n_ahead", F.col("step"), ties=[F.desc("step")])
        .transform(_aggregate_peaks)
        .rows()
    )
