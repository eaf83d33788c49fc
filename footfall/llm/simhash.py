"""Near-duplicate detection using SimHash fingerprints and pigeonring filtering.

Texts are scanned once. After that only ids and fingerprints are shuffled, identical fingerprints
are deduplicated, and each task reduces the edges it finds to one per fingerprint.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from footfall.llm.batches import flatten_bytes, map_column, text_or_empty
from footfall.llm.pigeonring import BITS, Ring, find_component_roots
from footfall.llm.words import Words
from footfall.operators.graphs import connected_components
from footfall.operators.joins import lookup_join
from footfall.operators.lineage import snapshot
from footfall.operators.skew import get_shuffle_partitions
from footfall.operators.workers import add_library_to_worker_path

SEED = 42
SHINGLE_WORDS = 4
MAX_DISTANCE = 4

# A task processes at most about twice this many fingerprints.
CHUNK_FINGERPRINTS = 1_000_000

_MAX_CELLS = 1 << 16
_SHINGLE_BATCH_SIZE = 1 << 16
_LOW_BIT_OF_EACH_BYTE = np.uint64(0x0101010101010101)


def _count_set_bits(
    hashes: np.ndarray, text_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct text indices and, per text, the number of hashes with each bit set.

    ``text_indices`` must be sorted. Eight bits are counted at once in the byte lanes of a 64-bit
    word, over runs short enough to avoid overflow.
    """
    unique_indices, starts = np.unique(text_indices, return_index=True)
    runs = np.union1d(starts, np.arange(0, len(hashes), 255))
    lanes = [
        np.add.reduceat(hashes >> bit & _LOW_BIT_OF_EACH_BYTE, runs) for bit in range(8)
    ]
    counts = np.stack(lanes, axis=1).astype("<u8").view(np.uint8).reshape(-1, 8, 8)
    counts = counts.transpose(0, 2, 1).reshape(-1, BITS)
    return unique_indices, np.add.reduceat(
        counts, np.searchsorted(runs, starts), dtype=np.int64
    )


def compute_fingerprints(
    texts: pa.Array, shingle_words: int = SHINGLE_WORDS
) -> np.ndarray:
    """Compute unsigned fingerprints for non-null texts; see :func:`fingerprint`."""
    words = Words(pc.ascii_lower(texts))
    empty, space = (pa.scalar(text, pa.large_string()) for text in ("", " "))
    joined, bounds = flatten_bytes(
        pc.binary_join_element_wise(words.strings, empty, space)
    )
    joined = joined.tobytes()

    index = np.arange(len(words.owners))
    text_end = words.offsets[1:][words.owners]
    is_shingle_start = (index + shingle_words <= text_end) | (
        index == words.offsets[words.owners]
    )
    starts = bounds[:-1][is_shingle_start]
    text_indices = words.owners[is_shingle_start]
    ends = bounds[np.minimum(index + shingle_words, text_end)[is_shingle_start]] - 1

    bit_counts = np.zeros((len(texts), BITS), np.int64)
    for batch_start in range(0, len(starts), _SHINGLE_BATCH_SIZE):
        batch_slice = slice(batch_start, batch_start + _SHINGLE_BATCH_SIZE)
        spans = zip(
            starts[batch_slice].tolist(), ends[batch_slice].tolist(), strict=True
        )
        hashes = np.array(
            [xxh64_intdigest(joined[a:b], SEED) for a, b in spans], np.uint64
        )
        unique_indices, counts = _count_set_bits(hashes, text_indices[batch_slice])
        bit_counts[unique_indices] += counts
    majority = 2 * bit_counts > np.bincount(text_indices, minlength=len(texts))[:, None]
    return np.packbits(majority, axis=1, bitorder="little").view("<u8").ravel()


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return the 64-bit SimHash of the full text as a signed long.

    ASCII letters are lowercased, and each shingle of ``shingle_words`` space-joined words is hashed
    with XXH64; a shorter text is a single shingle. A bit is set if it is set in more than half of
    the hashes, so ties yield 0. Null texts and texts with no words have fingerprint zero.
    """

    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(compute_fingerprints(texts, shingle_words).view(np.int64))

    return map_column(text_or_empty(text), simhash, pa.int64())


def _assign_tiles(distinct_df: DataFrame, ring: Ring, chunk_size: int) -> DataFrame:
    """Assign fingerprints to tiles so that any two with a matching segment share a tile.

    Segment values are hashed into cells. A cell that is too large for one task is split into
    chunks, and each pair of chunks forms a tile.
    """
    n_cells = max(
        get_shuffle_partitions(distinct_df.sparkSession),
        distinct_df.count() // chunk_size,
    )
    n_cells = min(n_cells, _MAX_CELLS)
    cells = []
    for segment_index in range(ring.n_segments):
        start = ring.first_bit(segment_index)
        end = ring.first_bit(segment_index + 1)
        segment = F.shiftrightunsigned(
            F.shiftleft("fingerprint", start), BITS - (end - start)
        )
        cells.append(F.pmod(F.xxhash64(segment), F.lit(n_cells)))
    cells_df = distinct_df.select(
        "fingerprint", F.posexplode(F.array(*cells)).alias("start", "cell")
    )

    # Small enough to broadcast: at most one row per segment and cell.
    n_chunks = F.ceil(F.count("*") / chunk_size).alias("n_chunks")
    skewed_df = cells_df.groupBy("start", "cell").agg(n_chunks).filter("n_chunks > 2")
    cells_df = cells_df.join(F.broadcast(skewed_df), ["start", "cell"], "left").fillna(
        {"n_chunks": 1}
    )

    chunk = F.pmod(F.xxhash64(F.lit("chunk"), "fingerprint"), F.col("n_chunks"))
    return (
        cells_df.withColumn(
            "other", F.explode(F.sequence(F.lit(0), F.col("n_chunks") - 1))
        )
        .filter((chunk != F.col("other")) | (F.col("n_chunks") == 1))
        .withColumn(
            "tile",
            F.least(chunk, "other") * F.col("n_chunks") + F.greatest(chunk, "other"),
        )
        .select("start", "cell", "tile", "fingerprint")
    )


def link_fingerprints(
    distinct_df: DataFrame,
    max_distance: int = MAX_DISTANCE,
    chunk_size: int = CHUNK_FINGERPRINTS,
) -> DataFrame:
    """Return edges ``(a, b)`` between distinct fingerprints.

    The edges form the same connected components as all pairs within ``max_distance`` would.
    """
    ring = Ring(max_distance)

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        nodes = tile["fingerprint"].to_numpy()
        segment_index = tile["start"][0].as_py()
        roots = find_component_roots(nodes.view(np.uint64), ring, segment_index).view(
            np.int64
        )
        return pa.table({"a": roots[roots != nodes], "b": nodes[roots != nodes]})

    add_library_to_worker_path()
    tiles = _assign_tiles(distinct_df, ring, chunk_size).groupBy(
        "start", "cell", "tile"
    )
    return tiles.applyInArrow(find_tile_edges, "a long, b long")


def group_fingerprints(
    df: DataFrame,
    max_distance: int = MAX_DISTANCE,
    chunk_size: int = CHUNK_FINGERPRINTS,
) -> DataFrame:
    """Add ``component_id``, the minimum doc_id in each row's connected component.

    Expects materialized ``(doc_id, fingerprint)`` rows. Most documents are singletons, so only
    fingerprints with duplicates or edges are joined back.
    """
    grouped = df.groupBy("fingerprint")
    distinct_df = snapshot(
        grouped.agg(F.min("doc_id").alias("first_id"), F.count("*").alias("n"))
    )
    edges_df = link_fingerprints(
        distinct_df.select("fingerprint"), max_distance, chunk_size
    )
    roots_df = connected_components(edges_df).toDF("fingerprint", "leader")
    clustered_df = snapshot(
        distinct_df.join(roots_df, "fingerprint", "left")
        .filter("leader IS NOT NULL OR n > 1")
        .withColumn("leader", F.coalesce("leader", "fingerprint"))
    )
    min_ids_df = clustered_df.groupBy("leader").agg(F.min("first_id").alias("least"))
    components_df = lookup_join(clustered_df, min_ids_df, ["leader"]).select(
        "fingerprint", "least"
    )
    component_id = F.coalesce("least", "doc_id").alias("component_id")
    return lookup_join(df, components_df, ["fingerprint"]).select(
        *df.columns, component_id
    )


def find_near_duplicates(
    docs_df: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``(doc_id, fingerprint, component_id)`` for each row of ``docs_df (doc_id, text)``.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``, and
    ``component_id`` is the minimum doc_id in the connected component. Null texts and texts with no
    words are duplicates of each other. Duplicate rows are preserved. A row with a null doc_id is
    connected like any other but never supplies the component id. Other columns are ignored, and
    empty input gives empty output.
    """
    hashed_df = docs_df.select(
        "doc_id", fingerprint("text", shingle_words).alias("fingerprint")
    )
    return group_fingerprints(snapshot(hashed_df), max_distance)


def drop_near_duplicates(
    docs_df: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the document with the minimum doc_id in each component, with all its columns.

    Rows that share a retained doc_id are deduplicated by text. Rows with a null doc_id cannot be
    identified and are all kept. Rows are selected by id alone, and only dropped or duplicated ids
    are joined to the texts, which avoids shuffling them as long as those ids can be broadcast.
    """
    components_df = find_near_duplicates(docs_df, shingle_words, max_distance).filter(
        "doc_id IS NOT NULL"
    )
    is_canonical = F.expr("bool_or(doc_id = component_id)").alias("stays")
    status_df = components_df.groupBy("doc_id").agg(
        is_canonical, F.count("*").alias("n_rows")
    )
    affected_df = snapshot(status_df.filter("NOT stays OR n_rows > 1"))

    rows_df = docs_df.select("doc_id", F.struct("*").alias("row"))
    deduped_df = lookup_join(
        rows_df, affected_df.select("doc_id"), ["doc_id"], "left_anti"
    ).select("row")
    dup_ids_df = affected_df.filter("stays").select("doc_id")
    if not dup_ids_df.isEmpty():
        dup_groups = lookup_join(rows_df, dup_ids_df, ["doc_id"], "left_semi").groupBy(
            "doc_id", "row.text"
        )
        canonical_row = F.min_by("row", F.xxhash64(F.col("row").cast("string"))).alias(
            "row"
        )
        deduped_df = deduped_df.union(dup_groups.agg(canonical_row).select("row"))
    return deduped_df.select("row.*")
