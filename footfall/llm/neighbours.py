"""Approximate nearest neighbour search by inner product, using multi-index hashing.

Vectors are hash-partitioned into shards and queries into blocks, both of bounded size. Each task
indexes one shard, probes it with one block, reranks the candidates on the original floats and emits
only the top k per query. Candidate lists are never shuffled.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from footfall.llm.batches import Batches, map_batches, slices
from footfall.llm.multi_index import MultiIndex, RotatedCodes, hamming_distance
from footfall.llm.sampling import bounded_sample
from footfall.operators.skew import get_shuffle_partitions
from footfall.operators.workers import add_library_to_worker_path

# Sample size limits: vectors for fitting the rotation, and queries for calibrating the radius.
TRAINING_VECTORS = 5_000
CALIBRATION_QUERIES = 200

# Target size of an item shard or query block, with vectors stored as doubles.
BLOCK_BYTES = 32 << 20
MIN_SHARDS = 8

_MATCH_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)
_MATCH_WITH_DISTANCE_SCHEMA = _MATCH_SCHEMA.append(pa.field("distance", pa.int32()))


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    def is_finite(value: Column) -> Column:
        return F.coalesce(F.abs(value) < float("inf"), F.lit(False))

    return df.select(F.col("vec_id").cast("long"), "embedding").where(
        F.col("vec_id").isNotNull()
        & F.forall("embedding", is_finite)
        & F.exists("embedding", lambda value: value != 0)
    )


def _ids_and_vectors(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted, deduplicated ids and the lexicographically smallest vector for each."""
    ids = table["vec_id"].to_numpy()
    values = table["embedding"].combine_chunks().flatten().to_numpy()
    vectors = values.astype(np.float64).reshape(len(ids), -1)
    unique_ids, row_indices = np.unique(ids, return_index=True)
    if len(unique_ids) < len(ids):
        order = np.lexsort(vectors.T[::-1])
        row_indices = order[np.unique(ids[order], return_index=True)[1]]
    return unique_ids, vectors[row_indices]


def _ranked(matches: DataFrame, k: int) -> DataFrame:
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return matches.withColumn("rank", F.row_number().over(rank_window)).where(
        F.col("rank") <= k
    )


def calibrate_radius(
    items: DataFrame,
    query_sample: pa.Table,
    encoder: RotatedCodes,
    k: int,
    target_recall: float,
) -> int:
    """Return the smallest Hamming radius that achieves ``target_recall`` on the sampled queries.

    Exact neighbours are found in one pass over all items; only their Hamming distances are
    collected to the driver.
    """
    query_ids, queries = _ids_and_vectors(query_sample)
    query_codes = encoder.of_queries(queries)

    def find_exact_neighbours(batches: Batches) -> Batches:
        best = [
            np.zeros((len(queries), 0), dtype)
            for dtype in (np.int64, np.float64, np.int32)
        ]
        for chunk in (
            batch[part] for batch in batches for part in slices(batch["embedding"])
        ):
            ids, vectors = _ids_and_vectors(pa.table(chunk))
            scores = np.where(query_ids[:, None] == ids, -np.inf, queries @ vectors.T)
            top_k = np.argsort(-scores, axis=1, kind="stable")[:, :k]
            distances = hamming_distance(
                encoder.of_items(vectors)[top_k], query_codes[:, None]
            )
            chunk_best = (
                ids[top_k],
                np.take_along_axis(scores, top_k, axis=1),
                distances,
            )
            best = [np.hstack(pair) for pair in zip(best, chunk_best, strict=True)]
            top_k = np.lexsort((best[0], -best[1]))[:, :k]
            best = [np.take_along_axis(column, top_k, axis=1) for column in best]
        is_valid = best[1] > -np.inf
        columns = [
            query_ids.repeat(is_valid.sum(axis=1)),
            *(column[is_valid] for column in best),
        ]
        yield pa.record_batch(columns, _MATCH_WITH_DISTANCE_SCHEMA)

    exact = _ranked(
        map_batches(items, find_exact_neighbours, _MATCH_WITH_DISTANCE_SCHEMA), k
    )
    distances = exact.select("distance").toArrow()["distance"].to_numpy()
    return (
        int(np.quantile(distances, target_recall, method="higher"))
        if len(distances)
        else 0
    )


@dataclass(frozen=True)
class _ShardSearch:
    codes: RotatedCodes
    radius: int
    k: int
    n_items: int

    def run(self, shard: pa.Table, block: pa.Table) -> pa.Table:
        if not len(shard) or not len(block):
            return _MATCH_SCHEMA.empty_table()
        (ids, vectors), (query_ids, queries) = _ids_and_vectors(
            shard
        ), _ids_and_vectors(block)
        index = MultiIndex(self.codes.of_items(vectors))
        query_codes = self.codes.of_queries(queries)

        # Per-shard quotas add up to k candidates, plus one to allow for the query's self-match.
        quota = min(math.ceil((self.k + 1) * len(shard) / self.n_items), len(ids))
        matches = []
        probes = zip(
            query_ids, queries, query_codes, index.substrings(query_codes), strict=True
        )
        for query_id, query, code, substrings in probes:
            radius = self.radius
            while len(candidates := index.within(code, substrings, radius)) < quota:
                radius += index.n_bits // 32
            candidates = candidates[ids[candidates] != query_id]
            # Sum row by row so that identical vectors get exactly equal scores.
            scores = (vectors[candidates] * query).sum(axis=1)
            top_k = np.argsort(-scores, kind="stable")[: self.k]
            matches.append(
                (np.full(len(top_k), query_id), ids[candidates[top_k]], scores[top_k])
            )
        return pa.table(
            list(map(np.concatenate, zip(*matches, strict=True))), schema=_MATCH_SCHEMA
        )


def _search_all(
    items: DataFrame,
    n_shards: int,
    queries: DataFrame,
    n_blocks: int,
    search: _ShardSearch,
) -> DataFrame:
    """Cogroup every item shard with every query block and search each pair."""

    def partition_and_replicate(
        df: DataFrame, key: str, n_buckets: int, replica_key: str, n_replicas: int
    ) -> GroupedData:
        return (
            df.withColumn(
                key, F.pmod(F.xxhash64("vec_id"), F.lit(n_buckets)).cast("int")
            )
            .withColumn(
                replica_key, F.explode(F.sequence(F.lit(0), F.lit(n_replicas - 1)))
            )
            # Search is expensive relative to its input size, so partitions must not be coalesced.
            .repartition(get_shuffle_partitions(df.sparkSession), "shard", "block")
            .groupBy("shard", "block")
        )

    def probe_shard(shard: pa.Table, block: pa.Table) -> pa.Table:
        return search.run(shard, block)

    add_library_to_worker_path()
    shards = partition_and_replicate(items, "shard", n_shards, "block", n_blocks)
    blocks = partition_and_replicate(queries, "block", n_blocks, "shard", n_shards)
    return shards.cogroup(blocks).applyInArrow(
        probe_shard, from_arrow_schema(_MATCH_SCHEMA)
    )


def nearest_neighbours(
    items: DataFrame,
    queries: DataFrame,
    k: int = 20,
    n_bits: int = 128,
    target_recall: float = 0.97,
    training_vectors: int = TRAINING_VECTORS,
    calibration_queries: int = CALIBRATION_QUERIES,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return the approximate top ``k`` items per query as ``(query_id, rank, vec_id, score)``.

    Both inputs are ``(vec_id, embedding)``, and a query never matches its own id. Every item is
    indexed; candidates within the calibrated radius are reranked by exact inner product in double
    precision, with ties broken by the smaller vec_id. The radius is expanded for queries with too
    few candidates, so each gets ``k`` items if that many exist.

    Rows are dropped if their id is null, or their vector is null, all zeros, contains a null or
    non-finite value, or does not have the items' most common dimension. Rows are deduplicated by
    id, and extra columns are ignored. The result is empty if either input is empty.
    """
    items = _filter_valid_vectors(items)
    queries = _filter_valid_vectors(queries)
    dimension_counts = items.groupBy(F.array_size("embedding").alias("length")).count()
    dimension, n_items = dimension_counts.orderBy(
        F.desc("count"), "length"
    ).first() or (0, 0)
    dimension_matches = F.array_size("embedding") == dimension
    items = items.where(dimension_matches)
    queries = queries.where(dimension_matches)

    if n_queries := queries.count():
        item_sample = bounded_sample(
            items, "vec_id", training_vectors, n_items
        ).toArrow()
        encoder = RotatedCodes.fit(_ids_and_vectors(item_sample)[1], n_bits)
        query_sample = bounded_sample(
            queries, "vec_id", calibration_queries, n_queries
        ).toArrow()
        radius = calibrate_radius(items, query_sample, encoder, k, target_recall)
        search = _ShardSearch(encoder, radius, k, n_items)

        n_shards = max(math.ceil(8 * dimension * n_items / block_bytes), MIN_SHARDS)
        n_blocks = math.ceil(8 * dimension * n_queries / block_bytes)
        matches = _search_all(items, n_shards, queries, n_blocks, search)
    else:
        matches = items.sparkSession.createDataFrame(_MATCH_SCHEMA.empty_table())
    return _ranked(matches, k).select("query_id", "rank", "vec_id", "score")
