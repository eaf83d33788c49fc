from collections import defaultdict, deque
from datetime import datetime
from random import Random
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from footfall.errors import ConstraintError
from footfall.functions.moments import microsecond, minutes, moment
from footfall.operators import constraints, graphs, lineage
from footfall.operators.joins import fits_broadcast, lookup_join
from footfall.operators.numbering import exact_quantiles, number_rows
from footfall.operators.ranking import rank_in_time
from footfall.operators.skew import find_hot_keys
from footfall.operators.timeline import Timeline
from tests.helpers import assert_same_rows, make_df, measured, rows, settings

N_ROWS = 90_000
EDGES_SCHEMA = "a string, b string"


@pytest.fixture
def skewed(spark):
    """Yield a DataFrame where one hot key has a third of the rows, all in a sub-second burst."""
    row_id = F.col("id")
    is_hot = row_id % 3 == 0
    microseconds = F.when(is_hot, F.floor(row_id / 9)).otherwise(row_id * 1_000_000)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield spark.range(N_ROWS).select(
            row_id,
            F.when(is_hot, "hot")
            .otherwise((row_id % 5_000).cast("string"))
            .alias("key"),
            (moment(datetime(2022, 1, 1)) + microsecond() * microseconds).alias("time"),
        )


def largest_task_share(df):
    partition_ids = df.select(
        F.hash("*"), F.spark_partition_id().alias("task")
    ).toArrow()["task"]
    return np.bincount(partition_ids).max() / len(partition_ids)


def test_finds_hot_keys_by_sample_and_by_weight(skewed):
    counts_df = skewed.groupBy("key").count()
    for hot_keys in (
        find_hot_keys(skewed, ["key"]),
        find_hot_keys(counts_df, ["key"], "count"),
    ):
        assert rows(hot_keys.hot_rows(skewed).select("key").distinct()) == [("hot",)]
    assert not find_hot_keys(skewed, ["id"])
    assert not find_hot_keys(skewed.limit(0), ["key"])


def test_fits_broadcast_uses_size_in_bytes(spark):
    def make_text_df(length):
        return spark.range(10).select(
            F.struct(F.repeat(F.lit("x"), length)).alias("nested")
        )

    with settings(spark, {"spark.footfall.broadcastBytes": "5000"}):
        assert fits_broadcast(make_text_df(10))
        assert not fits_broadcast(make_text_df(1_000))


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_lookup_matches_unsalted_join(skewed, no_broadcast, how):
    lookup_df = (
        skewed.filter("key NOT LIKE '1%'")
        .groupBy("key")
        .agg(F.min("id").alias("first"))
    )
    expected_df = skewed.join(lookup_df, "key", how)
    assert_same_rows(
        lookup_join(skewed, lookup_df, ["key"], how), expected_df.toArrow()
    )


@pytest.mark.parametrize("hot_value", ["hot", None])
def test_salted_lookup_distributes_duplicate_rows_and_null_keys(
    skewed, no_broadcast, hot_value
):
    duplicates_df = skewed.select("key").replace({"hot": hot_value})
    lookup_df = duplicates_df.groupBy("key").count()
    assert largest_task_share(duplicates_df.join(lookup_df, "key", "left")) > 1 / 3
    assert largest_task_share(lookup_join(duplicates_df, lookup_df, ["key"])) < 0.25


def test_lookup_rejects_mismatched_join_key_types(spark):
    with pytest.raises(TypeError):
        lookup_join(spark.range(3), spark.range(3).selectExpr("int(id) AS id"), ["id"])


def test_timeline_matches_window_functions_and_splits_hot_key(skewed, no_broadcast):
    timeline = Timeline.of(skewed, "key")
    value = F.xxhash64("id") % 1_000
    sparse_value = F.when(F.col("id") % 21_000 == 3_000, F.col("id"))
    time_window = Window.partitionBy("key").orderBy("time")
    time_id_window = Window.partitionBy("key").orderBy("time", "id")
    for chunked, window_expr in (
        (
            timeline.with_next("x", ["id"]),
            F.lead(F.struct("time", "id")).over(time_id_window),
        ),
        (
            timeline.with_running_sum("x", value, ["id"]),
            F.sum(value).over(time_id_window),
        ),
        (
            timeline.with_running_max("x", sparse_value),
            F.max(sparse_value).over(time_window),
        ),
    ):
        expected_df = skewed.withColumn("x", window_expr).selectExpr("id", "string(x)")
        assert rows(chunked.rows().selectExpr("id", "string(x)")) == rows(expected_df)
        assert largest_task_share(chunked.rows()) < 0.25


def test_timeline_stays_balanced_after_transform_shifts_timestamps(
    skewed, no_broadcast
):
    shifted_time = F.col("time") - minutes(5)
    timeline = Timeline.of(skewed, "key").transform(
        lambda df: df.withColumn("time", shifted_time)
    )
    assert largest_task_share(timeline.with_running_max("x", F.col("id")).rows()) < 0.25


def test_hot_key_replication_scales_with_key_weight(spark):
    weights_df = make_df(
        spark, "key string, n long", [("robot", 10**6), ("mild", 3_000), ("cold", 9)]
    )
    with settings(spark, {"spark.sql.shuffle.partitions": "500"}):
        hot_keys = find_hot_keys(weights_df, ["key"], "n")
    replica_counts = dict(rows(hot_keys.repeated(weights_df).groupBy("key").count()))
    assert replica_counts == dict(robot=1_995, mild=6, cold=1)


def test_fits_broadcast_rejects_large_table_without_scanning(spark, tmp_path):
    spark.range(50_000).write.parquet(str(tmp_path / "table"))
    df = spark.read.parquet(str(tmp_path / "table"))
    with settings(spark, {"spark.footfall.broadcastBytes": "5000"}):
        with measured(spark) as metrics:
            assert not fits_broadcast(df.select("id"))
        assert metrics.n_jobs == 0
        assert fits_broadcast(df.filter("id < 5"))


def test_rank_in_time_numbers_timestamps_and_flags_first_rows_under_skew(skewed):
    hot_time = moment(datetime(2022, 1, 1, 3))
    df = skewed.select(
        F.when(F.col("key") == "hot", hot_time).otherwise(F.col("time")).alias("time"),
        (F.col("id") % 9_000).alias("item"),
        F.col("id").alias("score"),
    )
    with measured(df.sparkSession) as metrics:
        ranked_df = rank_in_time(df, ["item"], [F.desc("score")])
    assert metrics.rows_shuffled < 1.05 * N_ROWS
    file_counts_df = (
        ranked_df.select(F.input_file_name().alias("file")).groupBy("file").count()
    )
    assert max(rows(file_counts_df, "count")) < (0.25 * N_ROWS,)

    max_scores_df = df.groupBy("time", "item").max("score")
    assert rows(ranked_df.filter("is_first"), *df.columns) == rows(max_scores_df)
    assert rows(ranked_df, *df.columns) == rows(df)
    time_ranks = [
        (n, *time) for n, time in enumerate(rows(df.select("time").distinct()), 1)
    ]
    assert rows(ranked_df.filter("opens_time"), "time_number", "time") == time_ranks
    assert rows(ranked_df.select("time_number", "time").distinct()) == time_ranks
    assert ranked_df.filter("repeats_time OR repeats_key").isEmpty()


def test_rows_are_numbered_in_order_across_partitions(skewed):
    numbered_df = number_rows(skewed, [F.desc("id")], "place", start=10)
    assert numbered_df.filter(F.col("place") != N_ROWS + 9 - F.col("id")).isEmpty()
    assert numbered_df.count() == N_ROWS
    assert largest_task_share(numbered_df) < 0.25
    assert number_rows(skewed.limit(0), ["id"], "place").isEmpty()


def test_exact_quantiles_match_numpy(spark):
    rng = Random(1)
    groups = {
        size: [float(rng.randrange(50)) for _ in range(size)]
        for size in (1, 2, 11, 400)
    }
    data = [
        (group, value) for group, values in groups.items() for value in [*values, None]
    ]
    quantiles = {"least": 0.0, "median": 0.5, "p90": 0.9, "most": 1.0}
    actual_df = exact_quantiles(
        make_df(spark, "size int, value double", data), "size", "value", quantiles
    )
    expected = [
        (size, *np.quantile(groups[size], list(quantiles.values()))) for size in groups
    ]
    assert np.array(rows(actual_df)) == pytest.approx(np.array(expected))


def test_enforce_constraints_reports_every_violated_rule(spark):
    df = make_df(spark, "id long, parent long", [(1, 1), (1, 9), (None, 9), (2, None)])
    rules = {
        ("t", "not_null"): constraints.find_null_rows(df, ["id"]),
        ("t", "key"): constraints.find_duplicate_keys(df, ["id"]),
        ("t", "parent"): constraints.find_orphan_rows(df, "parent", df),
        ("t", "ids"): constraints.find_duplicate_ids(df),
        ("t", "parents"): constraints.find_orphan_keys(df, "parent", df),
        ("t", "sound"): constraints.find_duplicate_keys(df, ["id", "parent"]),
    }
    message = "^t ids: 1 rows; t key: 1 rows; t not_null: 1 rows; t parent: 2 rows; "
    message += "t parents: 1 rows$"
    with pytest.raises(ConstraintError, match=message):
        constraints.enforce_constraints(rules)


def make_edge_case_graph():
    """Build a graph with shuffled node names and return its edges, adjacency sets and names.

    Includes a long chain with leaves, a hub, a cycle, random and duplicate edges, and a self-loop.
    """
    rng = Random(2)
    edges = [(n, n + 1) for n in range(300)] + [(400, n) for n in range(401, 480)]
    edges += [(500 + n, 500 + (n + 1) % 7) for n in range(7)] + [(1, 0), (1, 0), (2, 2)]
    edges += [tuple(rng.sample(range(600, 640), 2)) for _ in range(45)]
    edges += [(n, n + 500) for n in range(200, 290)]
    names = [f"n{n}" for n in rng.sample(range(1_000), 1_000)]
    neighbours = defaultdict(set)
    for a, b in edges:
        neighbours[names[a]].add(names[b])
        neighbours[names[b]].add(names[a])
    return [(names[a], names[b]) for a, b in edges], neighbours, names


def compute_distances(start, neighbours):
    distances, queue = {start: 0}, deque([start])
    while queue:
        node = queue.popleft()
        for neighbour in neighbours.get(node, set()) - distances.keys():
            distances[neighbour] = distances[node] + 1
            queue.append(neighbour)
    return distances


@pytest.fixture
def snapshots(monkeypatch):
    """Return a list that records each snapshot written by an iterative graph algorithm."""
    recorded = []

    def record_snapshot(df):
        recorded.append(df)
        return lineage.snapshot(df)

    monkeypatch.setattr(graphs, "snapshot", record_snapshot)
    return recorded


def test_connected_components_match_bfs_and_converge_quickly(spark, snapshots):
    edges, neighbours, _ = make_edge_case_graph()
    components = defaultdict(set)
    for node, root in rows(
        graphs.connected_components(make_df(spark, EDGES_SCHEMA, edges))
    ):
        components[root].add(node)
    assert set().union(*components.values()) == set(neighbours)
    assert components == {
        root: set(compute_distances(root, neighbours)) for root in components
    }
    assert len(snapshots) < 25


def test_nearest_labels_match_bfs_and_converge_quickly(spark, snapshots):
    edges, neighbours, names = make_edge_case_graph()
    labels = {0: "b", 100: "a", 401: "d", 402: "c", 600: "e"}
    seeds = [(names[n], label) for n, label in labels.items()]
    candidates = defaultdict(list)
    for seed, label in seeds:
        for node, distance in compute_distances(seed, neighbours).items():
            candidates[node].append((distance, label))

    actual_df = graphs.nearest_labels(
        make_df(spark, EDGES_SCHEMA, edges),
        make_df(spark, "node string, label string", seeds),
    )
    assert rows(actual_df) == sorted(
        (node, *min(pairs)) for node, pairs in candidates.items()
    )
    assert len(snapshots) < 25


def test_nearest_labels_converge_quickly_on_chain_with_parallel_paths(spark, snapshots):
    edges = [
        (f"v{n + end}", f"{branch}{n}")
        for n in range(64)
        for branch in "ab"
        for end in (0, 1)
    ]
    seeds_df = make_df(spark, "node string, label string", [("v0", "x")])
    actual_df = graphs.nearest_labels(make_df(spark, EDGES_SCHEMA, edges), seeds_df)
    assert rows(actual_df.filter("node LIKE 'v%'")) == sorted(
        (f"v{n}", 2 * n, "x") for n in range(65)
    )
    assert len(snapshots) < 25


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        lineage.get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
    conf = {"spark.checkpoint.dir": "hdfs:///shared/"}
    fake_spark = SimpleNamespace(conf=conf, sparkContext=context)
    assert lineage.new_scratch_folder(fake_spark, "x").startswith(
        "hdfs:///shared/footfall/x-"
    )
