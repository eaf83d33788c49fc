"""Pack documents into training sequences using sum-of-squares online bin packing.

The algorithm (Csirik et al., JACM 2006) counts the open windows (bins) at each fill level and
places each document so as to minimise the sum of the squared counts. This keeps gaps of many sizes
available, so most windows are eventually closed by a document that fits exactly.

Documents are hash-partitioned into independent *streams*, each packed online by one task.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from footfall.llm.batches import (
    Batches,
    flatten_bytes,
    flatten_lists,
    list_array,
    lengths_to_offsets,
    iter_with_memory_release,
)
from footfall.llm.tokenizing import (
    ID_BYTES,
    TOKEN_IDS_TYPE,
    count_token_ids,
    slice_token_ids,
    packed_ids,
)
from footfall.operators.workers import add_library_to_worker_path

_PIECE_FIELDS = ("doc_id", "start", "length", "doc_tokens", "offset")
_LAYOUT = pa.list_(pa.struct(dict.fromkeys(_PIECE_FIELDS, pa.int64())))

# A stream flushes all its open windows once their total capacity exceeds this many token ids.
MAX_OPEN_IDS = 1 << 24

_SEQUENCES_PER_BATCH = 256
_IMPOSSIBLE = 1 << 30


class Piece(NamedTuple):
    """A contiguous slice of a document's token ids, beginning at ``start``."""

    doc_id: int | None
    start: int
    doc_tokens: int
    ids: np.ndarray


Window = list[Piece]


class SumOfSquaresPacker:
    """Online bin packer that tracks a stream's open windows by fill level."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.n_open = 0
        self._windows: dict[int, list[Window]] = defaultdict(list)
        # Change in the sum of squares when a window leaves or reaches each fill level.
        # Empty and full windows are not counted.
        self._leaving = np.full(capacity + 1, _IMPOSSIBLE, np.int32)
        self._reaching = np.ones(capacity + 1, np.int32)
        self._leaving[0] = self._reaching[capacity] = 0

    def best_level(self, size: int) -> int:
        """Return the lowest-cost fill level for a piece (highest on ties); 0 means a new window."""
        max_level = self.capacity - size
        costs = self._leaving[: max_level + 1] + self._reaching[size:]
        return max_level - int(costs[::-1].argmin())

    def place(self, piece: Piece) -> Window | None:
        """Add a piece and return its window if the window is now full."""
        level = self.best_level(len(piece.ids))
        window = []
        if level:
            window = self._take(level)
        window.append(piece)
        level += len(piece.ids)
        if level == self.capacity:
            return window
        self._windows[level].append(window)
        self._recount(level, +1)
        return None

    def close(self, padding_budget: int) -> list[Window]:
        """Flush all open windows, limiting total padding to about ``padding_budget`` tokens.

        If over budget, the least-filled windows are concatenated and re-split, as few as necessary.
        """
        levels = [
            level for level in sorted(self._windows) for _ in self._windows[level]
        ]
        windows = [self._take(level) for level in levels]
        gaps = lengths_to_offsets([self.capacity - level for level in levels])
        n_saved = min(
            -((padding_budget - gaps[-1]) // self.capacity), gaps[-1] // self.capacity
        )
        n_repacked = int(np.searchsorted(gaps, n_saved * self.capacity))
        return [
            *windows[n_repacked:],
            *_repack_windows(windows[:n_repacked], self.capacity),
        ]

    def _take(self, level: int) -> Window:
        window = self._windows[level].pop()
        self._recount(level, -1)
        return window

    def _recount(self, level: int, delta: int) -> None:
        count = len(self._windows[level])
        self._leaving[level] = 1 - 2 * count if count else _IMPOSSIBLE
        self._reaching[level] = 2 * count + 1
        self.n_open += delta


def _repack_windows(windows: list[Window], capacity: int) -> Iterator[Window]:
    current_window, remaining = [], capacity
    for piece in (piece for window in windows for piece in window):
        if len(piece.ids) >= remaining:
            yield [*current_window, piece._replace(ids=piece.ids[:remaining])]
            piece = piece._replace(
                start=piece.start + remaining, ids=piece.ids[remaining:]
            )
            current_window, remaining = [], capacity
        if len(piece.ids):
            current_window.append(piece)
            remaining -= len(piece.ids)
    if current_window:
        yield current_window


def pack_stream(
    pieces: Iterable[Piece], capacity: int, max_padding: float
) -> Iterator[Window]:
    """Pack pieces of up to ``capacity`` tokens in arrival order, yielding each window when full."""
    packer, n_tokens = SumOfSquaresPacker(capacity), 0
    for piece in pieces:
        n_tokens += len(piece.ids)
        if full_window := packer.place(piece):
            yield full_window
        elif packer.n_open * capacity > MAX_OPEN_IDS:
            yield from packer.close(int(max_padding * n_tokens))
            n_tokens = 0
    yield from packer.close(int(max_padding * n_tokens))


def _read_pieces(batches: Batches) -> Iterator[Piece]:
    for batch in iter_with_memory_release(batches):
        if pa.types.is_list(batch["ids"].type):
            ids, offsets = flatten_lists(batch["ids"])
        else:
            data, byte_offsets = flatten_bytes(batch["ids"])
            ids = data.view("<i4")
            offsets = byte_offsets // ID_BYTES
        columns = (
            batch[name].to_pylist() for name in ("doc_id", "start", "doc_tokens")
        )
        for row, metadata in enumerate(zip(*columns, strict=True)):
            yield Piece(*metadata, ids[offsets[row] : offsets[row + 1]].copy())


def _build_sequence_batch(
    windows: list[Window], first_id: int, capacity: int, pad_id: int, schema: pa.Schema
) -> pa.RecordBatch:
    padding = np.full(capacity, pad_id, np.int32)
    segments = []
    levels = []
    lengths = []
    layouts = []
    for window in windows:
        layout, level = [], 0
        for piece in window:
            layout.append(
                (piece.doc_id, piece.start, len(piece.ids), piece.doc_tokens, level)
            )
            segments.append(piece.ids)
            level += len(piece.ids)
        lengths.append(level if level.bit_count() == 1 else capacity)
        segments.append(padding[level : lengths[-1]])
        levels.append(level)
        layouts.append(layout)
    ids_type = schema.field("input_ids").type
    build_array = list_array if pa.types.is_list(ids_type) else packed_ids
    input_ids = build_array(np.concatenate(segments), lengths_to_offsets(lengths)).cast(
        ids_type
    )
    sequence_ids = first_id + np.arange(len(windows))
    return pa.record_batch([sequence_ids, levels, input_ids, layouts], schema)


def pack_sequences(
    docs: DataFrame,
    capacity: int = 2048,
    pad_id: int = 0,
    max_padding: float = 0.01,
    docs_per_stream: int = 20_000,
) -> DataFrame:
    """Pack ``docs (doc_id, ids)`` into rows of ``(sequence_id, n_tokens, input_ids, pieces)``.

    ``pieces`` records the document slice stored at each offset. ``input_ids`` is an array or
    binary, matching ``ids``, and is padded to ``capacity`` unless its length is a power of two.
    Sequence ids are unique but not consecutive.

    Documents longer than ``capacity`` are split into full windows and a remainder. A shorter one is
    split only if its stream ends with more than ``max_padding`` padding per token and it is in one
    of the least-filled windows. Rows with null or empty ids are skipped. Null and duplicate doc_ids
    are packed normally, extra columns are ignored, and empty input produces no sequences. Token ids
    are shuffled once, and the result is independent of input ordering and partitioning.
    """
    n_streams = max(-(-docs.count() // docs_per_stream), 1)
    dtype = pa.binary() if dict(docs.dtypes)["ids"] == "binary" else TOKEN_IDS_TYPE
    schema = pa.schema(
        {
            "sequence_id": pa.int64(),
            "n_tokens": pa.int64(),
            "input_ids": dtype,
            "pieces": _LAYOUT,
        }
    )
    n_tokens = count_token_ids(docs, "ids")
    starts = F.when(n_tokens > 0, F.sequence(F.lit(0), n_tokens - 1, F.lit(capacity)))
    pieces = (
        docs.select(F.col("doc_id").cast("long"), "ids")
        .select("*", n_tokens.alias("doc_tokens"), F.explode(starts).alias("start"))
        .withColumn(
            "ids", slice_token_ids(docs, "ids", F.col("start"), F.lit(capacity))
        )
        .withColumn("turn", F.xxhash64("doc_id", "start", F.hash("ids")))
        .withColumn("stream", F.pmod("turn", F.lit(n_streams)).cast("int"))
    )

    def pack(key: tuple[pa.Scalar, ...], batches: Batches) -> Batches:
        windows = pack_stream(_read_pieces(batches), capacity, max_padding)
        next_id = key[0].as_py() << 32
        while window_batch := list(islice(windows, _SEQUENCES_PER_BATCH)):
            yield _build_sequence_batch(window_batch, next_id, capacity, pad_id, schema)
            next_id += len(window_batch)

    add_library_to_worker_path()
    streams = pieces.repartitionById(n_streams, "stream").sortWithinPartitions(
        "stream", "turn"
    )
    return streams.groupBy("stream").applyInArrow(pack, from_arrow_schema(schema))


def unpack_pieces(sequences: DataFrame) -> DataFrame:
    """Explode packed sequences into one row per piece, with that piece's token ``ids``."""
    pieces = sequences.select("sequence_id", "input_ids", F.inline("pieces"))
    ids = slice_token_ids(pieces, "input_ids", F.col("offset"), F.col("length"))
    return pieces.select(*_PIECE_FIELDS, "sequence_id", ids.alias("ids"))
