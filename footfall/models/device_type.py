"""Classify visitors as mobile or desktop from their event mix and time-of-day activity."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.etl.visitors import aggregate_visitor_stats
from footfall.functions.devices import (
    DESKTOP,
    MOBILE,
    UNKNOWN_DEVICE,
    device_observation,
    device_type,
)
from footfall.models.training import event_counts, score_out_of_fold, trait_of
from footfall.operators.skew import repartition_by_row_count
from footfall.schemas import VISITOR

DAY_PART_HOURS = 3


def _build_behaviour_features(raw_events: DataFrame) -> DataFrame:
    """Build per-visitor features: log event count and the share of each event name and day part.

    Shares are square-root transformed to stabilise their variance when there are few events.
    """
    day_part = (F.hour("time") / DAY_PART_HOURS).cast("int").alias("day_part")
    counts = event_counts(raw_events, day_part)
    counts = repartition_by_row_count(counts, counts.count(), VISITOR)
    totals = counts.groupBy(VISITOR).agg(F.sum("count").alias("nevents"))

    feature_name = F.explode(
        F.array(trait_of("event", "event"), trait_of("day_part", "day_part"))
    )
    shares = (
        counts.withColumn("nevents", F.sum("count").over(Window.partitionBy(VISITOR)))
        .withColumn("trait", feature_name)
        .groupBy(VISITOR, "trait")
        .agg(F.sqrt(F.sum("count") / F.max("nevents")).alias("value"))
    )
    return shares.union(totals.select(VISITOR, F.lit("activity"), F.log("nevents")))


def infer_device_types(raw_events: DataFrame) -> DataFrame:
    """Predict each visitor's device type, including ``known_type`` if it reports a valid device."""
    reported_type = device_type("device.browser", "device.os")
    labels = (
        aggregate_visitor_stats(raw_events, "browser", "os")
        .groupBy(VISITOR)
        .agg(F.min(device_observation("first_time")).alias("device"))
        .select(
            VISITOR, F.nullif(reported_type, F.lit(UNKNOWN_DEVICE)).alias("known_type")
        )
        .withColumn("is_mobile", F.col("known_type") == MOBILE)
    )
    scored = score_out_of_fold(
        labels,
        _build_behaviour_features(raw_events),
        "is_mobile",
        "p_mobile",
        penalty=0.001,
    )
    predicted_type = F.when(F.col("p_mobile") >= 0.5, MOBILE).otherwise(DESKTOP)
    return scored.select(
        VISITOR, "known_type", "p_mobile", predicted_type.alias("predicted_type")
    )
