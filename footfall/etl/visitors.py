"""Visitor profiles: the device and users associated with each visitor (a single browser).

All aggregates are minimums, maximums or counts. Spark can therefore partially aggregate before the
shuffle, even for high-volume visitors, and the same aggregation works in streaming.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.devices import device_observation
from footfall.functions.users import user_observation, user_id
from footfall.schemas import VISITOR

PROFILE_COLUMNS = ("ha_user_id", "browser", "os")


def aggregate_visitor_stats(
    events: DataFrame, *group_columns: Column | str
) -> DataFrame:
    """Compute ``n_rows``, ``first_time`` and ``last_time`` by visitor and ``group_columns``."""
    return events.groupBy(VISITOR, *group_columns).agg(
        F.count("*").alias("n_rows"),
        F.min("time").alias("first_time"),
        F.max("time").alias("last_time"),
    )


def aggregate_user_stats(events: DataFrame) -> DataFrame:
    """Compute stats by visitor and ``user_id``, which is null for anonymous rows."""
    return aggregate_visitor_stats(events, user_id().alias("user_id"))


def visitor_user_aggregates() -> dict[str, Column]:
    """Return aggregates over a visitor's stats for its first, latest and retained user ids.

    Cleaning fills anonymous events with the first user before selecting the latest user, so an
    anonymous event after the last identified one resolves the visitor to its first user.
    """
    first_user_id = F.min(user_observation("first_time", "user_id")).user_id
    latest_observation = F.max(user_observation("last_time", "user_id"))
    last_anonymous_time = F.max(F.when(F.isnull("user_id"), F.col("last_time")))
    imputed_observation = F.struct(
        last_anonymous_time.alias("time"), first_user_id.alias("user_id")
    )
    return {
        "first_user_id": first_user_id,
        "latest_user_id": latest_observation.user_id,
        "kept_user_id": F.greatest(latest_observation, imputed_observation).user_id,
    }


def visitor_profiles(events: DataFrame) -> DataFrame:
    """Build one profile per visitor from raw events. Duplicate rows only affect ``n_rows``.

    ``min`` over strings forces a sort-based aggregation, so batch input is first hash-aggregated to
    a few rows per visitor. Streaming allows only one aggregation, so each event is instead treated
    as a stats row with a count of one.
    """
    if not events.isStreaming:
        return profiles_from_stats(aggregate_visitor_stats(events, *PROFILE_COLUMNS))
    time = F.col("time")
    return profiles_from_stats(
        events.withColumns(dict(n_rows=F.lit(1), first_time=time, last_time=time))
    )


def profiles_from_stats(stats: DataFrame) -> DataFrame:
    """Build :func:`visitor_profiles` from stats whose grouping keys include ``PROFILE_COLUMNS``."""
    first_device = F.min(device_observation("first_time"))
    by_visitor = stats.withColumn("user_id", user_id()).groupBy(VISITOR)
    return by_visitor.agg(
        F.sum("n_rows").alias("n_rows"),
        F.max("last_time").alias("last_seen"),
        first_device.browser.alias("first_browser"),
        first_device.os.alias("first_os"),
        *(agg_expr.alias(name) for name, agg_expr in visitor_user_aggregates().items()),
        (~F.min("user_id").eqNullSafe(F.max("user_id"))).alias("has_conflict"),
    )
