"""Probability that a session reaches a goal from each event, modelled as an absorbing Markov chain.

Spark aggregates the events into a transition matrix over event names. The matrix is squared
repeatedly, doubling the number of steps covered each time, so even chains that cycle for millions
of steps converge in a few dozen iterations. Its powers become dense, so it is stored as a block
matrix of dense tiles, with all-zero tiles omitted.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.analytics.journeys import BOOKING_STEPS, count_event_pairs
from footfall.operators.joins import lookup_join
from footfall.operators.lineage import materialize, snapshot
from footfall.operators.numbering import number_rows
from footfall.operators.workers import add_library_to_worker_path

RELATIVE_TOLERANCE = 1e-10

# Number of states per tile side. A tile of this size takes 512 kB.
TILE_STATES = 256

# Besides its cells, a tile stores its contribution to each row's probability of having reached the
# goal (reach) and of still being in a transient state (undecided). The latter is an upper bound on
# how much reach can still increase.
_TILE_SCHEMA = (
    "row long, column long, cells binary, reach array<double>, undecided array<double>"
)

Key = tuple[pa.Scalar, ...]
Batches = Iterator[pa.RecordBatch]


def _serialize_tile(key: Key, cells: np.ndarray) -> Batches:
    row, column = (part.as_py() for part in key)
    n_goals = int(column == 0)
    reach = cells[:, :n_goals].sum(axis=1)
    undecided = cells[:, n_goals:].sum(axis=1)
    if cells.any():
        tile = dict(
            row=row,
            column=column,
            cells=cells.tobytes(),
            reach=reach,
            undecided=undecided,
        )
        yield pa.RecordBatch.from_pylist([tile])


def _to_tiles(chain: DataFrame, side: int) -> DataFrame:
    def build_tile(key: Key, batches: Batches) -> Batches:
        cells = np.zeros((side, side))
        for batch in batches:
            rows, columns = (
                batch[name].to_numpy() % side for name in ("state", "next_state")
            )
            cells[rows, columns] = batch["probability"]
        yield from _serialize_tile(key, cells)

    tile_coords = {
        "row": F.expr(f"state DIV {side}"),
        "column": F.expr(f"next_state DIV {side}"),
    }
    return (
        chain.withColumns(tile_coords)
        .groupBy(*tile_coords)
        .applyInArrow(build_tile, _TILE_SCHEMA)
    )


def _squared(tiles: DataFrame, side: int) -> DataFrame:
    def sum_tile_products(key: Key, batches: Batches) -> Batches:
        cells = np.zeros((side, side))
        for batch in batches:
            for pair in zip(batch["first"], batch["second"], strict=True):
                left, right = (
                    np.frombuffer(blob.as_py()).reshape(side, side) for blob in pair
                )
                cells += left @ right
        yield from _serialize_tile(key, cells)

    factors = tiles.select("row", "column", "cells")
    pairs = factors.toDF("row", "via", "first").join(
        factors.toDF("via", "column", "second"), "via"
    )
    return pairs.groupBy("row", "column").applyInArrow(sum_tile_products, _TILE_SCHEMA)


def _solve_absorption(chain: DataFrame, side: int) -> DataFrame:
    """Return ``(state, reach)`` for a chain whose goal is the absorbing state 0."""
    add_library_to_worker_path()
    tiles = snapshot(_to_tiles(chain, side))
    prev_n_connected = 0
    while True:
        row_sums = tiles.select("row", F.posexplode(F.arrays_zip("reach", "undecided")))
        state_probs = row_sums.groupBy(
            (F.col("row") * side + F.col("pos")).alias("state")
        ).agg(
            F.sum("col.reach").alias("reach"), F.sum("col.undecided").alias("undecided")
        )
        is_unconverged = F.col("undecided") > RELATIVE_TOLERANCE * F.col("reach")
        connected = state_probs.filter("reach > 0")
        n_connected, n_unconverged = connected.agg(
            F.count("*"), F.count_if(is_unconverged)
        ).first()
        if not n_unconverged and n_connected == prev_n_connected:
            return connected.drop("undecided")
        tiles = snapshot(_squared(tiles, side))
        prev_n_connected = n_connected


def reach_probabilities(
    raw_df: DataFrame, goal: str = BOOKING_STEPS[-1], tile_states: int = TILE_STATES
) -> DataFrame:
    """Return ``(event, nevents, reach)`` per event name; ``reach`` is 0 if ``goal`` is unreachable."""
    is_goal = F.col("event") == goal
    is_self_loop = F.col("event").eqNullSafe(F.col("next_event"))
    pair_counts = materialize(count_event_pairs(raw_df))

    # Self-loops only delay the next transition, so normalize over the remaining transitions.
    n_leaving = F.sum(F.when(~is_self_loop, F.col("n_transitions"))).alias("n_leaving")
    state_order = [~is_goal, F.desc("nevents"), "event"]
    states = pair_counts.groupBy("event", "nevents").agg(n_leaving)
    states = number_rows(states, state_order, "state", start=0)

    n_states, has_goal = states.agg(F.count("*"), F.bool_or(is_goal)).first()
    if not has_goal:
        return states.select("event", "nevents", F.lit(0.0).alias("reach"))

    edges = lookup_join(
        pair_counts.filter(~is_goal & ~is_self_loop), states.drop("nevents"), ["event"]
    )
    successors = states.select("event", "state").toDF("next_event", "next_state")
    chain = (
        lookup_join(edges, successors, ["next_event"], "inner")
        .selectExpr("state", "next_state", "n_transitions / n_leaving AS probability")
        .union(states.filter(is_goal).select("state", "state", F.lit(1.0)))
    )
    state_probs = states.join(
        _solve_absorption(chain, min(n_states, tile_states)), "state", "left"
    )
    reach = F.least(F.zeroifnull("reach"), F.lit(1.0))
    return state_probs.select("event", "nevents", reach.alias("reach"))
