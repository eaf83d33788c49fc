"""Exact graph algorithms on a table of undirected edges ``(a, b)``.

Both algorithms run to convergence. Edges of high-degree nodes are pre-aggregated before shuffles
and salted in joins, so no single task receives a node's entire neighbourhood.
"""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.operators.joins import fits_broadcast, lookup_join, salted_join
from footfall.operators.lineage import materialize, new_scratch_folder, snapshot
from footfall.operators.skew import find_hot_keys


def _to_directed_edges(edges: DataFrame) -> DataFrame:
    """Expand each undirected edge into one ``(node, neighbour)`` row per direction."""
    directions = (
        F.struct(F.col(src_col).alias("node"), F.col(dst_col).alias("neighbour"))
        for src_col, dst_col in ("ab", "ba")
    )
    return edges.select(F.inline(F.array(*directions)))


def _relabel_nodes(
    df: DataFrame, leaders: DataFrame, can_broadcast: bool, *columns: str
) -> DataFrame:
    """Replace the nodes in ``columns`` with their leaders, leaving unmatched nodes unchanged."""
    relabelled = df
    for column in columns:
        mapping = leaders.select("node", "leader").toDF(column, "_to")
        if can_broadcast:
            relabelled = relabelled.join(F.broadcast(mapping), column, "left")
        else:
            relabelled = salted_join(relabelled, mapping, find_hot_keys(df, [column]))
        relabelled = relabelled.withColumn(column, F.coalesce("_to", column)).drop(
            "_to"
        )
    return relabelled


def _draw(node_col: str, iteration: int) -> Column:
    """Return a node's pseudorandom priority for leader selection.

    The first iteration orders by node id, which collapses any star centred on its smallest node.
    """
    priority = F.xxhash64(F.lit(iteration), node_col) if iteration else F.lit(0)
    return F.struct(priority.alias("lot"), F.col(node_col).alias("node"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, leader)`` for each non-isolated node, with one leader node per component.

    Each iteration merges every node into the node with the lowest priority among itself and its
    neighbours. Priorities are rehashed each time, so the graph shrinks geometrically regardless of
    topology and a chain of n nodes takes about log n iterations (randomised contraction, Bögeholz
    et al., ICDE 2020).
    """
    contractions, can_broadcast = [], False
    for iteration in count():
        edges = snapshot(
            edges.filter("a != b")
            .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
            .distinct()
        )
        if contractions and edges.isEmpty():
            break
        min_priority = F.min(
            F.least(_draw("node", iteration), _draw("neighbour", iteration))
        )
        leaders = materialize(
            _to_directed_edges(edges)
            .groupBy("node")
            .agg(min_priority.node.alias("leader"))
        )
        # The graph only shrinks, so once a leader table can be broadcast, all later ones can too.
        can_broadcast = can_broadcast or fits_broadcast(leaders)
        contractions.append((leaders, can_broadcast))
        edges = _relabel_nodes(edges, leaders, can_broadcast, "a", "b")

    # Compose the contractions in reverse order so that each table is read once.
    components, can_broadcast = contractions.pop()
    for leaders, can_broadcast_leaders in reversed(contractions):
        components = materialize(
            _relabel_nodes(leaders, components, can_broadcast, "leader")
        )
        can_broadcast = can_broadcast_leaders
    return components.select("node", "leader")


def _init_jumps(directed_edges: DataFrame) -> DataFrame:
    """Build jumps of length one, setting ``onward`` when the target has exactly one next hop.

    Nodes with identical neighbours are deduplicated and leaves are pruned, so pointer jumping still
    applies to chains with parallel paths or attached leaves.
    """
    node_stats = directed_edges.groupBy("node").agg(
        F.count("*").alias("degree"),
        F.bit_xor(F.xxhash64("neighbour")).alias("surroundings"),
    )
    representatives = materialize(
        node_stats.filter("degree > 1").groupBy("surroundings").agg(F.min("node"))
    )
    representatives = representatives.drop("surroundings")
    for endpoint in ("node", "neighbour"):
        directed_edges = lookup_join(
            directed_edges, representatives.toDF(endpoint), [endpoint], "left_semi"
        )
    directed_edges = materialize(directed_edges)
    next_hops = (
        directed_edges.groupBy("node")
        .agg(F.count("*"), F.min("neighbour"), F.max("neighbour"))
        .toDF("neighbour", "degree", "x", "y")
        .filter("degree = 2")
        .selectExpr("neighbour", "stack(2, x, y, y, x) AS (node, onward)")
    )
    return directed_edges.join(next_hops, ["node", "neighbour"], "left").withColumns(
        {
            "target": F.col("neighbour"),
            "length": F.lit(1).cast("long"),
            "is_new": F.lit(False),
        }
    )


def _double_jumps(jumps: DataFrame) -> DataFrame:
    """Extend each jump that ends at a degree-2 node with the next jump (pointer jumping)."""
    next_jumps = jumps.select(
        F.col("node").alias("target"),
        F.col("neighbour").alias("onward"),
        F.struct("target", "onward", "length").alias("then"),
    )
    extended = jumps.join(next_jumps, ["target", "onward"]).select(
        "node",
        "neighbour",
        "then.target",
        "then.onward",
        (F.col("length") + F.col("then.length")).alias("length"),
        F.lit(True).alias("is_new"),
    )
    return (
        jumps.filter("onward IS NULL")
        .withColumn("is_new", F.lit(False))
        .unionByName(extended)
    )


def _propagate_labels(paths: DataFrame, labels: DataFrame) -> DataFrame:
    """Propagate each target's label back to the source node, adding path length to the distance."""
    candidates = lookup_join(
        paths, labels.withColumnRenamed("node", "target"), ["target"], "inner"
    )
    total_distance = (F.col("best.distance") + F.col("length")).alias("distance")
    return candidates.select(
        "node", F.struct(total_distance, "best.label").alias("best")
    )


def nearest_labels(edges: DataFrame, seeds: DataFrame) -> DataFrame:
    """Return ``(node, distance, label)`` with the nearest seed for each node that can reach one.

    ``seeds`` has columns ``(node, label)``. Ties are broken by the smallest label. Labels propagate
    one edge per iteration, and also by pointer jumping along chains of degree-2 nodes. Jumps double
    in length each iteration without growing in number, so a chain of n nodes takes about log n
    iterations, plus one per branching node. Each iteration propagates and writes only the labels
    that changed, except that each newly extended jump is evaluated once against all known labels.
    """
    spark = edges.sparkSession
    best_label = F.min("best").alias("best")
    directed_edges = materialize(_to_directed_edges(edges.filter("a != b")).distinct())
    hops = directed_edges.select(
        "node", F.col("neighbour").alias("target"), F.lit(1).alias("length")
    )
    jumps = snapshot(_init_jumps(directed_edges))
    n_doublings = jumps.filter("onward IS NOT NULL").count().bit_length()

    seed_label = F.struct(F.lit(0).cast("long").alias("distance"), "label")
    updates = (
        seeds.select("node", seed_label.alias("best")).groupBy("node").agg(best_label)
    )
    folder = new_scratch_folder(spark, "labels")
    reader = spark.read.schema(updates.schema)
    for iteration in count():
        updates.write.parquet(f"{folder}/{iteration}")
        frontier = reader.parquet(f"{folder}/{iteration}")
        known_labels = reader.parquet(f"{folder}/*")
        if frontier.isEmpty():
            return (
                known_labels.groupBy("node")
                .agg(best_label)
                .select("node", "best.distance", "best.label")
            )

        candidates = _propagate_labels(
            hops.union(jumps.filter("length > 1").select(hops.columns)), frontier
        )
        if iteration < n_doublings:
            jumps = snapshot(_double_jumps(jumps))
            candidates = candidates.union(
                _propagate_labels(
                    jumps.filter("is_new").select(hops.columns), known_labels
                )
            )
        candidates = snapshot(candidates.groupBy("node").agg(best_label))
        existing_labels = lookup_join(
            known_labels, candidates.select("node"), ["node"], "left_semi"
        ).toDF("rival", "held")
        updates = candidates.join(
            existing_labels, F.expr("node = rival AND held <= best"), "left_anti"
        )
