"""Validate the filters of events API requests and count the events they match."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.moments import (
    OPTIONAL_PADDING_PATTERN,
    floor_seconds,
    microsecond,
    moment,
)
from footfall.functions.periods import batch_id, period_bounds
from footfall.functions.text import null_to_blank
from footfall.operators.joins import lookup_join
from footfall.operators.lineage import materialize
from footfall.operators.timeline import Timeline

_ANY_NAME = ""


def validate_requests(requests: DataFrame) -> DataFrame:
    """Add each request's ``outcome`` and, if that is ``valid``, its bounds and batch id."""
    start = F.col("start_time")
    end = F.col("end_time")
    outcome = (
        F.when(null_to_blank("timeperiod") == "", "no_filter")
        .when(F.col("n_bounds") != 2, "bad_separator")
        .when(start.isNull(), "bad_start")
        .when(end.isNull(), "bad_end")
        .otherwise("valid")
    )
    return requests.select(
        "*", period_bounds(F.col("timeperiod"), OPTIONAL_PADDING_PATTERN)
    ).select(
        *requests.columns,
        outcome.alias("outcome"),
        F.when(end.isNotNull(), start).alias("start_time"),
        F.when(start.isNotNull(), end).alias("end_time"),
        batch_id(start, end).alias("batch_id"),
    )


def _count_events_per_instant(events: DataFrame) -> DataFrame:
    """Count events per time bucket, under both their own name and the wildcard name.

    Request bounds are whole seconds, so all timestamps strictly inside one second share a bucket.
    This gives at most two rows per name and second, regardless of event volume.
    """
    bucket = F.least("time", floor_seconds(F.col("time"), 1) + microsecond())
    names = F.array_distinct(F.array("event", F.lit(_ANY_NAME)))
    exploded = events.select(bucket.alias("time"), "event").withColumn(
        "name", F.explode(names)
    )
    return exploded.groupBy("name", "time").agg(F.count("*").alias("n"))


def count_matches(requests: DataFrame, events: DataFrame) -> DataFrame:
    """Return ``(request_id, nevents)`` for every well-formed request.

    To avoid a range join, each count is the difference between the running event count at the end
    of the range and just before its start, so each request costs two lookups.
    """
    start = F.coalesce("start_time", moment(datetime.min)) - microsecond()
    end = F.coalesce("end_time", moment(datetime.max))
    probes = materialize(
        validate_requests(requests)
        .filter(F.col("outcome").isin("valid", "no_filter"))
        .select(
            "request_id",
            F.coalesce("event_name", F.lit(_ANY_NAME)).alias("name"),
            F.stack(F.lit(2), start, F.lit(-1), end, F.lit(1)).alias("time", "sign"),
        )
    )
    probe_counts = probes.groupBy("name", "time").agg(F.count("*").alias("n_probes"))
    points = materialize(
        _count_events_per_instant(events).unionByName(
            probe_counts, allowMissingColumns=True
        )
    )
    timeline = Timeline.of(points, "name").with_running_sum(
        "n_so_far", F.zeroifnull("n"), ties=[F.asc_nulls_first("n_probes")]
    )
    running_counts = materialize(
        timeline.rows().filter("n_probes IS NOT NULL").drop("n")
    )

    difference = F.sum(F.col("sign") * F.col("n_so_far"))
    joined = lookup_join(probes, running_counts, ["name", "time"], weight="n_probes")
    return joined.groupBy("request_id").agg(
        F.greatest(difference, F.lit(0)).alias("nevents")
    )
