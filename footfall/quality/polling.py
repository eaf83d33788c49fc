"""API polling audits: fetch failures, coverage gaps and differences between refetches."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.etl.extract import FAILURES, fetch_order, parse_responses
from footfall.functions.moments import hour_start, moment
from footfall.functions.periods import format_timeperiod
from footfall.operators.lineage import materialize
from footfall.operators.spines import get_column_bounds
from footfall.schemas import EVENT_KEY


def _compute_range_boundaries(fetches: DataFrame) -> DataFrame:
    """Compute the coverage delta and counts of ranges opened and closed per endpoint and time.

    Only successful fetches count towards coverage. Bounds are whole seconds, so the row count per
    endpoint is bounded by the time span, regardless of traffic.
    """
    bounds = F.stack(F.lit(2), "start_time", F.lit(1), "end_time", F.lit(-1)).alias(
        "time", "step"
    )
    return (
        fetches.filter("start_time < end_time")
        .select("endpoint_id", "failure", bounds)
        .groupBy("endpoint_id", "time")
        .agg(
            F.sum(F.when(F.isnull("failure"), F.col("step")).otherwise(0)).alias(
                "cover"
            ),
            F.count_if(F.col("step") > 0).alias("opened"),
            F.count_if(F.col("step") < 0).alias("closed"),
        )
    )


def find_coverage_gaps(fetches: DataFrame) -> DataFrame:
    """Find the intervals of the polled span that no successful fetch covers, per endpoint.

    A sweep line over the range boundaries of the parsed fetches finds where coverage drops to zero
    and where it resumes. The fetches that overlap a gap, all of which failed, are those opened
    before its end and not closed by its start.
    """
    boundaries = materialize(_compute_range_boundaries(fetches))
    min_time, max_time = get_column_bounds(boundaries, "time")

    # Time outside the span has a coverage depth of 1, so a gap can open or close at either end.
    bounds = F.stack(F.lit(2), moment(min_time), F.lit(-1), moment(max_time), F.lit(1))
    span = (
        boundaries.select("endpoint_id")
        .distinct()
        .select("*", bounds.alias("time", "cover"))
    )
    points = (
        boundaries.unionByName(span, allowMissingColumns=True)
        .groupBy("endpoint_id", "time")
        .agg(
            *(
                F.zeroifnull(F.sum(name)).alias(name)
                for name in ("cover", "opened", "closed")
            )
        )
    )

    window = Window.partitionBy("endpoint_id").orderBy("time")
    depth = F.sum("cover").over(window) + 1
    gap_boundaries = points.select(
        "endpoint_id",
        "time",
        (depth == 0).alias("opens_gap"),
        (depth == F.col("cover")).alias("follows_gap"),
        (F.sum("opened").over(window) - F.col("opened")).alias("opened_before"),
        F.sum("closed").over(window).alias("closed_by"),
    ).filter("opens_gap != follows_gap")

    gap_end = F.lead("time").over(window)
    gaps = gap_boundaries.select(
        "endpoint_id",
        F.col("time").alias("gap_start"),
        gap_end.alias("gap_end"),
        format_timeperiod(F.col("time"), gap_end).alias("timeperiod"),
        (F.lead("opened_before").over(window) - F.col("closed_by")).alias("n_failed"),
        "opens_gap",
    )
    return gaps.filter("opens_gap").drop("opens_gap")


def diff_refetches(responses: DataFrame) -> DataFrame:
    """Count events added and removed from each refetched range's first to last successful fetch."""
    group_keys = ["endpoint_id", "timeperiod", "n_fetches"]
    first_and_last = F.array(
        F.min_by("events", fetch_order()), F.max_by("events", fetch_order())
    )
    refetched = (
        parse_responses(responses)
        .filter("failure IS NULL")
        .groupBy("endpoint_id", "timeperiod")
        .agg(F.count("*").alias("n_fetches"), first_and_last.alias("ends"))
        .filter("n_fetches > 1")
    )
    is_event = F.isnotnull("event")
    membership = (
        refetched.select(*group_keys, F.posexplode("ends").alias("side", "events"))
        .select(*group_keys, "side", F.inline_outer("events"))
        .groupBy(*group_keys, *EVENT_KEY)
        .agg(
            F.bool_or(is_event & (F.col("side") == 0)).alias("in_first"),
            F.bool_or(is_event & (F.col("side") == 1)).alias("in_last"),
        )
    )
    in_first = F.col("in_first")
    in_last = F.col("in_last")
    return membership.groupBy(group_keys).agg(
        F.count_if(in_first).alias("n_first"),
        F.count_if(in_last).alias("n_last"),
        F.count_if(in_last & ~in_first).alias("n_added"),
        F.count_if(in_first & ~in_last).alias("n_removed"),
    )


def count_hourly_outcomes(responses: DataFrame) -> DataFrame:
    """Count fetch outcomes and accepted and skipped envelopes per endpoint and polling hour."""
    hour = hour_start(F.col("fetched_at")).alias("hour_start")
    failure = F.col("failure")
    n_events = F.size("events")
    return (
        parse_responses(responses)
        .groupBy("endpoint_id", hour)
        .agg(
            F.count("*").alias("n_fetches"),
            *(F.count_if(failure == kind).alias(f"n_{kind}") for kind in FAILURES),
            F.count_if(failure.isNull() & (n_events == 0)).alias("n_empty"),
            F.sum(n_events).alias("nevents"),
            F.sum("n_skipped").alias("n_skipped"),
        )
    )
