"""Robot detection: score how likely each visitor is to be automated.

Without labels, a heuristic score combines four signals that are rare in human traffic: many active
hours per day, a high peak event rate, regular gaps between events, and low event entropy. Any of
the first three can flag a visitor on its own; low entropy only adds to the other signals.

When staff have reviewed some visitors, a classifier is trained on their verdicts instead, and also
detects robots that stay below the heuristic thresholds.
"""

from dataclasses import dataclass
from itertools import starmap

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.analytics.journeys import with_next_event
from footfall.functions.moments import hour_start
from footfall.functions.periods import slice_start
from footfall.models.training import score_out_of_fold, trait_of
from footfall.operators.joins import lookup_join
from footfall.operators.lineage import materialize, snapshot
from footfall.operators.skew import aggregate_by_key
from footfall.schemas import VISITOR

ROBOT_SCORE_THRESHOLD = 0.5
PERSON = "person"


@dataclass(frozen=True)
class RobotSignal:
    """A metric scaled linearly from 0 at ``human`` to 1 at ``automated``, clamped to that range.

    Short visits are noisy, so ``weight`` is discounted by sample size: half of it applies when the
    ``evidence`` column equals ``half_at``, and more as that column grows.
    """

    measure: str
    human: float
    automated: float
    evidence: str = "nevents"
    half_at: int = 0
    weight: float = 1.0

    def suspicion(self) -> Column:
        """Return the signal's score from 0 to 1, or 0 if the metric is null."""
        scaled = (F.col(self.measure) - self.human) / (self.automated - self.human)
        strength = F.least(F.greatest(scaled, F.lit(0.0)), F.lit(1.0))
        return (
            self.weight
            * strength
            * F.col(self.evidence)
            / (F.col(self.evidence) + self.half_at)
        )


ROBOT_SIGNALS = (
    RobotSignal(
        "hours_per_active_day",
        human=8,
        automated=18,
        evidence="n_active_hours",
        half_at=24,
    ),
    RobotSignal("peak_slice_events", human=60, automated=300),
    RobotSignal(
        "gap_variation", human=0.4, automated=0.1, evidence="n_gaps", half_at=20
    ),
    RobotSignal("event_entropy", human=2.0, automated=0.5, half_at=100, weight=0.45),
)


def _compute_timing_metrics(events: DataFrame) -> DataFrame:
    gap = F.col("gap_seconds").cast("double")
    return events.groupBy(VISITOR).agg(
        F.count("*").alias("nevents"),
        F.count(gap).alias("n_gaps"),
        F.try_divide(F.stddev_samp(gap), F.avg(gap)).alias("gap_variation"),
        F.avg(F.log1p(gap)).alias("log_gap"),
        F.stddev_samp(F.log1p(gap)).alias("log_gap_spread"),
    )


def _compute_activity_metrics(events: DataFrame) -> DataFrame:
    slice_counts = events.groupBy(
        VISITOR, slice_start(F.col("time")).alias("slice")
    ).count()
    by_hour = slice_counts.groupBy(VISITOR, hour_start(F.col("slice")).alias("hour"))
    hourly_peaks = by_hour.agg(F.max("count").alias("peak"))
    return hourly_peaks.groupBy(VISITOR).agg(
        F.count("*").alias("n_active_hours"),
        (F.count("*") / F.count_distinct(F.col("hour").cast("date"))).alias(
            "hours_per_active_day"
        ),
        F.max("peak").alias("peak_slice_events"),
    )


def _compute_event_entropy(events: DataFrame) -> DataFrame:
    n = F.col("count")
    entropy = F.greatest(F.log2(F.sum(n)) - F.sum(n * F.log2(n)) / F.sum(n), F.lit(0.0))
    event_counts = events.groupBy(VISITOR, "event").count()
    return event_counts.groupBy(VISITOR).agg(entropy.alias("event_entropy"))


def _compute_visitor_metrics(events: DataFrame) -> DataFrame:
    """Compute per-visitor metrics from materialized event transitions.

    Each visitor has many time slices and event names, so tasks are sized by row count.
    """
    activity, entropy = (
        aggregate_by_key(events, VISITOR, agg_func)
        for agg_func in (_compute_activity_metrics, _compute_event_entropy)
    )
    return (
        _compute_timing_metrics(events).join(activity, VISITOR).join(entropy, VISITOR)
    )


def robot_scores(raw_events: DataFrame) -> DataFrame:
    """Return each visitor's four signal metrics, ``robot_score`` from 0 to 1 and ``is_robot``.

    ``gap_variation`` is the coefficient of variation of the gaps between events within sessions,
    and ``event_entropy`` is the Shannon entropy of the visitor's event names in bits.
    """
    metrics = _compute_visitor_metrics(
        snapshot(with_next_event(raw_events).drop("next_event"))
    )

    human_score = F.lit(1.0)
    for signal in ROBOT_SIGNALS:
        human_score *= 1 - signal.suspicion()
    return metrics.select(
        VISITOR,
        "nevents",
        *(signal.measure for signal in ROBOT_SIGNALS),
        (1 - human_score).alias("robot_score"),
        (1 - human_score >= ROBOT_SCORE_THRESHOLD).alias("is_robot"),
    )


def _get_latest_verdicts(reviews: DataFrame) -> DataFrame:
    """Return each visitor's latest non-null verdict, breaking ties by highest ``review_id``."""
    latest_verdict = F.max_by("verdict", F.struct("reviewed_at", "review_id")).alias(
        "verdict"
    )
    return reviews.filter("verdict IS NOT NULL").groupBy(VISITOR).agg(latest_verdict)


def _build_behaviour_features(events: DataFrame, metrics: DataFrame) -> DataFrame:
    """Build features from bucketed metrics and event, hour, gap, repeat and transition shares."""
    gap_bucket = F.coalesce(F.floor(2 * F.log1p("gap_seconds")), F.lit(-1))
    feature_exprs = {
        "event": F.col("event"),
        "hour": F.hour("time"),
        "pause": gap_bucket,
    }
    feature_exprs["repeats"] = F.col("event").eqNullSafe(F.col("next_event"))
    feature_exprs["move"] = F.concat_ws("\n", "event", "next_event")
    feature_counts = (
        events.withColumn(
            "trait", F.explode(F.array(*starmap(trait_of, feature_exprs.items())))
        )
        .groupBy(VISITOR, "trait")
        .count()
    )
    feature_counts = lookup_join(
        materialize(feature_counts), metrics.select(VISITOR, "nevents"), [VISITOR]
    )

    metric_buckets = (
        trait_of(name, F.coalesce(F.floor(3 * F.log(F.col(name) + 0.01)), F.lit(-99)))
        for name in (
            "nevents",
            "log_gap",
            "log_gap_spread",
            *(signal.measure for signal in ROBOT_SIGNALS),
        )
    )
    return feature_counts.selectExpr(
        VISITOR, "trait", "sqrt(count / nevents) AS value"
    ).union(metrics.select(VISITOR, F.explode(F.array(*metric_buckets)), F.lit(1.0)))


def learned_robot_scores(raw_events: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return ``p_robot`` and ``is_robot`` for each visitor, plus its ``verdict`` if reviewed.

    Probabilities are out-of-fold predictions based only on timing and event mix.
    """
    events = materialize(with_next_event(raw_events))
    metrics = materialize(_compute_visitor_metrics(events))
    visitors = metrics.select(VISITOR, "nevents").join(
        _get_latest_verdicts(reviews), VISITOR, "left"
    )
    labels = visitors.withColumn("is_robot", F.col("verdict") != PERSON)
    scored = score_out_of_fold(
        labels, _build_behaviour_features(events, metrics), "is_robot", "p_robot", 1e-4
    )
    return scored.withColumn("is_robot", F.col("p_robot") >= ROBOT_SCORE_THRESHOLD)


def exclude_robots(df: DataFrame, scores: DataFrame) -> DataFrame:
    """Drop the event or fact rows of visitors flagged as robots by heuristic or learned scores."""
    robots = materialize(scores.filter("is_robot").select(VISITOR))
    return lookup_join(df, robots, [VISITOR], "left_anti").select(df.columns)
