"""Helpers for running numpy code over Arrow batches in size-bounded slices."""

from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from footfall.operators.workers import add_library_to_worker_path

# Intermediate arrays are tens of times larger than the input text, so slice batches to cap memory.
SLICE_BYTES = 2 << 20

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

Batches = Iterator[pa.RecordBatch]

_worker_caches = []


def lengths_to_offsets(lengths) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concatenated_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sum(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the rows between consecutive offsets. Empty segments sum to zero."""
    dtype = values.dtype if values.dtype.kind == "f" else np.int64
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), dtype)
    non_empty = np.flatnonzero(np.diff(offsets))
    sums[non_empty] = np.add.reduceat(values, offsets[non_empty], axis=0, dtype=dtype)
    return sums


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Flatten a string array into its concatenated bytes and offsets."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def flatten_lists(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Flatten numeric lists into values and offsets. Null lists are treated as empty."""
    lengths = lists.value_lengths().fill_null(0).to_numpy()
    return lists.flatten().to_numpy(), lengths_to_offsets(lengths)


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and offsets; the inverse of :func:`flatten_bytes`."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def list_array(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Build a list array from values and offsets; the inverse of :func:`flatten_lists`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def slices(values: pa.Array) -> Iterator[slice]:
    """Group strings or id lists into slices of about ``SLICE_BYTES``, never splitting a value."""
    if pa.types.is_list(values.type):
        offsets = 4 * values.offsets.to_numpy().astype(np.int64)
    else:
        _, offsets = flatten_bytes(values)
    boundaries = (np.flatnonzero(np.diff(offsets[:-1] // SLICE_BYTES)) + 1).tolist()
    return map(slice, [0, *boundaries], [*boundaries, len(values)])


def text_or_empty(text: Column | str) -> Column:
    """Normalize operator input: replace null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def iter_with_memory_release(batches: Iterator) -> Iterator:
    """Yield batches, releasing unused memory to the OS before each one and after the last.

    Python workers are reused across tasks and would otherwise stay at their peak memory usage.
    """
    for batch in chain(batches, [None]):
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()
        if batch is not None:
            yield batch


def kept_by_worker(load: Callable) -> Callable:
    """Cache the last result of ``load`` across tasks, until the worker runs another module."""
    _worker_caches.append(lru_cache(maxsize=1)(load))
    return _worker_caches[-1]


@lru_cache(maxsize=1)
def _clear_caches_on_module_change(module: str) -> None:
    """Clear the worker's caches, unless its previous task came from the same module."""
    for cache in _worker_caches:
        cache.cache_clear()


def prepare_workers() -> None:
    """Make this library importable on workers and limit Arrow batches to about one slice.

    By default Spark sends up to 10,000 rows per batch, and the JVM and the worker each hold several
    off-heap copies of it. A byte limit already set on the session is not overridden.
    """
    add_library_to_worker_path()
    conf = SparkSession.active().conf
    if conf.get(BATCH_BYTES_SETTING, None) is None:
        conf.set(BATCH_BYTES_SETTING, SLICE_BYTES)


def map_column(
    values: Column, func: Callable[[pa.Array], pa.Array], return_type: pa.DataType
) -> Column:
    """Apply ``func`` to slices of a string or list column as an Arrow UDF."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        _clear_caches_on_module_change(func.__module__)
        for batch in iter_with_memory_release(batches):
            for row_slice in slices(batch):
                yield func(batch[row_slice]).cast(return_type)

    prepare_workers()
    apply.__name__ = func.__name__
    return F.arrow_udf(apply, from_arrow_type(return_type))(values)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: pa.Schema
) -> DataFrame:
    """Apply ``func`` to the Arrow batches of each partition."""

    def apply(batches: Batches) -> Batches:
        _clear_caches_on_module_change(func.__module__)
        return func(batches)

    prepare_workers()
    apply.__name__ = func.__name__
    return df.mapInArrow(apply, from_arrow_schema(schema))
