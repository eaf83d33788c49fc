"""Uniformly shuffle rows into shards of exact sizes, with one exchange and no global sort.

Under a uniformly random permutation, the row counts sent from each input partition to each output
range form a hypergeometric *communication matrix* (Gustedt, 2008). The matrix is sampled first;
each partition then permutes its rows and distributes them according to its row of the matrix, and
each output range permutes the rows it receives.

The input partitions, or *sources*, are contiguous row ranges of one file, so they do not depend on
how files are split across tasks. Each shard is split into *segments*, so no single task has to
process a whole shard. The matrix is never materialized: each task derives the rows it needs from
the seed.
"""

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from footfall.errors import DataError
from footfall.llm.batches import Batches, lengths_to_offsets
from footfall.operators.lineage import snapshot
from footfall.operators.skew import get_shuffle_partitions
from footfall.operators.workers import add_library_to_worker_path
from footfall.schemas import INTEGER, LONG, build_schema

SOURCE_ROWS = 1 << 20

_ASSIGNMENT_SCHEMA = build_schema(segment=INTEGER, lot=LONG, first_slot=LONG)


def draw_hypergeometric(
    rng: np.random.Generator, population: np.ndarray, n: int
) -> np.ndarray:
    """Sample ``n`` items from ``population`` without replacement and return counts per category.

    Items are added or removed by equal-probability Bernoulli trials until exactly ``n`` are
    selected. All items are treated alike, so the distribution is exact. Unlike NumPy's sampler,
    this also supports more than a billion items.
    """
    sampled = np.zeros_like(population)
    while deficit := n - sampled.sum():
        pool = population - sampled if deficit > 0 else sampled
        sampled += np.sign(deficit) * rng.binomial(pool, abs(deficit) / pool.sum())
    return sampled


def even_split(total: int, n_parts: int) -> np.ndarray:
    """Split ``total`` into ``n_parts`` sizes that differ by at most one, largest first."""
    return total // n_parts + (np.arange(n_parts) < total % n_parts)


@dataclass(frozen=True)
class CommunicationMatrix:
    """A random matrix with fixed marginals: rows sent per source and received per target."""

    sent: np.ndarray
    received: np.ndarray
    seed: int

    def row(self, source: int) -> np.ndarray:
        """Compute one row by bisecting the sources, splitting the target counts at each step."""
        offsets = lengths_to_offsets(self.sent)
        low = 0
        high = len(self.sent)
        counts = self.received
        while high - low > 1:
            middle = (low + high) // 2
            rng = np.random.default_rng([self.seed, low, high])
            left_counts = draw_hypergeometric(
                rng, counts, offsets[middle] - offsets[low]
            )
            if source < middle:
                high, counts = middle, left_counts
            else:
                low, counts = middle, counts - left_counts
        return counts


@dataclass(frozen=True)
class _SegmentAssigner:
    """Assigns each row to a segment. ``sources`` maps a source hash to its matrix row index."""

    matrix: CommunicationMatrix
    sources: dict[int, int]
    first_slots: np.ndarray

    def _draw(self, source_hash: int) -> np.ndarray:
        """Sample a segment, and a sort key within that segment, for each row of a source."""
        source = self.sources[source_hash]
        rng = np.random.default_rng([self.matrix.seed, source, source])
        counts = self.matrix.row(source)
        segments = rng.permutation(np.repeat(np.arange(len(counts)), counts))
        return np.column_stack([segments, rng.integers(1 << 63, size=len(segments))])

    def deal(self, batches: Batches) -> Batches:
        cached_draw = lru_cache(maxsize=2)(self._draw)
        for batch in batches:
            sources = batch["source"].to_numpy()
            positions = batch["place"].to_numpy()
            assignments = np.empty((len(batch), 2), np.int64)
            for source in dict.fromkeys(sources.tolist()):
                assignments[sources == source] = cached_draw(source)[
                    positions[sources == source]
                ]
            segments, sort_keys = assignments.T
            new_cols = [
                segments.astype(np.int32),
                sort_keys,
                self.first_slots[segments],
            ]
            yield pa.record_batch(
                [*batch.columns, *new_cols],
                [*batch.schema.names, *_ASSIGNMENT_SCHEMA.names],
            )


def shuffle_into_shards(
    df: DataFrame, n_shards: int, seed: int = 0, stored: bool = False
) -> DataFrame:
    """Assign each row a random ``shard`` and a zero-based ``slot`` within that shard.

    Shard sizes differ by at most one row. Rows are identified by their position in a Parquet file.
    Set ``stored`` if ``df`` is a complete stored table; otherwise it is first written to the shared
    folder. The result is deterministic for a given seed, set of files and number of shuffle
    partitions, and each output partition holds a contiguous, sorted range of slots.

    Row contents are never inspected: nulls, long texts and duplicates are shuffled like any other
    rows. Existing ``shard`` and ``slot`` columns are replaced. If the input is empty or has fewer
    rows than shards, the trailing shards are empty.
    """
    df = df.drop("shard", "slot")
    df = df if stored else snapshot(df)
    meta = df.metadataColumn("_metadata")
    source_cols = [
        meta.file_path.alias("file"),
        F.floor(meta.row_index / SOURCE_ROWS).alias("run"),
    ]
    source_hash = F.xxhash64("file", "run").alias("source")
    position = meta.row_index % SOURCE_ROWS
    indexed_df = df.select(
        F.struct("*").alias("row"), *source_cols, position.alias("place")
    )

    counts_df = indexed_df.groupBy("file", "run").agg(
        source_hash, F.count("*"), F.max("place")
    )
    source_stats = counts_df.toArrow().sort_by(
        [("file", "ascending"), ("run", "ascending")]
    )
    hashes, counts, max_positions = (
        column.to_numpy() for column in source_stats.columns[2:]
    )
    if not np.array_equal(counts, max_positions + 1):
        raise DataError(
            "rows passed as stored must be a whole table, without filters or joins"
        )

    segments_per_shard = -(-get_shuffle_partitions(df.sparkSession) // n_shards)
    sizes = np.array(
        [even_split(n, segments_per_shard) for n in even_split(counts.sum(), n_shards)]
    )
    assigner = _SegmentAssigner(
        CommunicationMatrix(counts, sizes.ravel(), seed),
        {value: index for index, value in enumerate(hashes.tolist())},
        (np.cumsum(sizes, axis=1) - sizes).ravel(),
    )
    add_library_to_worker_path()
    indexed_df = indexed_df.select("row", source_hash, "place")
    assigned_df = indexed_df.mapInArrow(
        assigner.deal, StructType([*indexed_df.schema, *_ASSIGNMENT_SCHEMA])
    )
    rank = F.row_number().over(
        Window.partitionBy("segment").orderBy("lot", "source", "place")
    )
    return assigned_df.repartitionById(sizes.size, "segment").select(
        "row.*",
        F.floor(F.col("segment") / segments_per_shard).cast("int").alias("shard"),
        (F.col("first_slot") + rank - 1).alias("slot"),
    )


def write_shards(sharded_df: DataFrame, folder: str) -> None:
    """Write Parquet partitioned by shard. Reading files in name order yields rows in slot order."""
    sorted_df = sharded_df.sortWithinPartitions("shard", "slot")
    sorted_df.write.partitionBy("shard").parquet(folder, compression="zstd")
