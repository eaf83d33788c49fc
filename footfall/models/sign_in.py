"""Predict whether an anonymous visitor will sign in, based on its first three events."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.moments import seconds_between
from footfall.functions.users import user_id
from footfall.models.training import score_out_of_fold, trait_of
from footfall.operators.lineage import materialize
from footfall.schemas import EVENT_KEY, VISITOR

N_INITIAL_EVENTS = 3


def get_initial_events(raw_events: DataFrame) -> DataFrame:
    """Return each visitor's first events. Spark applies the limit per task before shuffling."""
    events = raw_events.groupBy(*EVENT_KEY).agg(
        F.bool_or(F.isnotnull(user_id())).alias("identified")
    )
    visitor_window = Window.partitionBy(VISITOR).orderBy("time", "event")
    numbered = events.withColumn("place", F.row_number().over(visitor_window))
    gap = seconds_between(F.lag("time").over(visitor_window), F.col("time")).cast(
        "double"
    )
    return numbered.filter(F.col("place") <= N_INITIAL_EVENTS).withColumn("gap", gap)


def predict_sign_in_probabilities(raw_events: DataFrame) -> DataFrame:
    """Return ``signed_in`` and the predicted ``p_sign_in`` for each initially anonymous visitor."""
    initial_events = materialize(get_initial_events(raw_events))
    by_event = initial_events.groupBy(
        VISITOR, trait_of("event", "event").alias("trait")
    )
    mean_log_gaps = initial_events.groupBy(VISITOR).agg(
        F.lit("pace"), F.avg(F.log1p("gap"))
    )
    features = by_event.agg(F.count("*").alias("value")).union(mean_log_gaps)

    identified_visitors = (
        raw_events.filter(F.isnotnull(user_id())).select(VISITOR).distinct()
    )
    labels = (
        initial_events.filter("NOT identified")
        .groupBy(VISITOR)
        .count()
        .filter(F.col("count") == N_INITIAL_EVENTS)
        .join(identified_visitors.withColumn("signed_in", F.lit(True)), VISITOR, "left")
        .select(VISITOR, F.isnotnull("signed_in").alias("signed_in"))
    )
    return score_out_of_fold(labels, features, "signed_in", "p_sign_in", penalty=0.005)
