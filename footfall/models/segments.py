"""Behavioural segmentation using k-means on each visitor's distribution of event names."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.models.training import event_counts, sparse_vectors
from footfall.operators.concurrency import map_concurrently
from footfall.operators.joins import lookup_join
from footfall.operators.lineage import materialize
from footfall.schemas import VISITOR

# k-means only finds a local optimum, so keep the best of several random initialisations.
N_STARTS = 3


def _build_visitor_profiles(raw_events: DataFrame) -> DataFrame:
    """Return one row per visitor and event name with its ``share`` of the visitor's ``nevents``."""
    counts = event_counts(raw_events)
    totals = materialize(counts.groupBy(VISITOR).agg(F.sum("count").alias("nevents")))
    return lookup_join(counts, totals, [VISITOR]).withColumn(
        "share", F.col("count") / F.col("nevents")
    )


def _assign_segments(profiles: DataFrame, n_segments: int) -> DataFrame:
    """Assign each visitor a ``segment``, numbered in descending order of cluster size."""
    features = materialize(
        profiles.select(VISITOR, "event", "share").toDF(VISITOR, "trait", "value")
    )
    vectors = materialize(sparse_vectors(features, [VISITOR]))
    n_segments = vectors.select("entries").distinct().limit(n_segments).count()
    if n_segments < 2:
        return vectors.select(VISITOR, F.lit(0).alias("segment"))

    def fit_kmeans(seed: int) -> KMeansModel:
        kmeans = KMeans(
            k=n_segments, initSteps=n_segments, tol=1e-3, maxIter=50, seed=seed
        )
        return kmeans.fit(vectors)

    def get_selection_key(model: KMeansModel) -> tuple[int, float]:
        return -sum(map(bool, model.summary.clusterSizes)), model.summary.trainingCost

    best_model = min(
        map_concurrently(vectors.sparkSession, range(N_STARTS), fit_kmeans).values(),
        key=get_selection_key,
    )
    cluster_sizes = best_model.summary.clusterSizes
    clusters_by_size = sorted(
        range(len(cluster_sizes)), key=lambda cluster: -cluster_sizes[cluster]
    )
    segment = (
        F.array_position(F.lit(clusters_by_size), F.col("prediction")).cast("int") - 1
    )
    return materialize(
        best_model.transform(vectors).select(VISITOR, segment.alias("segment"))
    )


def segment_visitors(raw_events: DataFrame, n_segments: int = 4) -> DataFrame:
    """Return each visitor's segment and squared distance from the segment centroid.

    Distances are exact over all event names. Profiles are sparse, so each absent name contributes
    its squared mean. These sum to the centroid's squared norm minus the terms for present names.
    """
    profiles = _build_visitor_profiles(raw_events)
    segments = _assign_segments(profiles, n_segments)

    # Both broadcast tables below have only one row per segment.
    segmented_profiles = lookup_join(profiles, segments, [VISITOR])
    centroids = materialize(
        segmented_profiles.groupBy("segment", "event")
        .agg(F.sum("share").alias("total"))
        .join(F.broadcast(segments.groupBy("segment").count()), "segment")
        .select("segment", "event", (F.col("total") / F.col("count")).alias("mean"))
    )
    share, mean = F.col("share"), F.col("mean")
    sq_norms = centroids.groupBy("segment").agg(F.sum(mean**2).alias("sq_length"))
    sq_distance = F.greatest(F.col("sq_length") + F.col("excess"), F.lit(0.0))
    return (
        lookup_join(segmented_profiles, centroids, ["segment", "event"])
        .groupBy(VISITOR, "nevents", "segment")
        .agg(F.sum((share - mean) ** 2 - mean**2).alias("excess"))
        .join(F.broadcast(sq_norms), "segment")
        .select(VISITOR, "nevents", "segment", sq_distance.alias("sq_distance"))
    )
