"""Batch tokenization with caching, so each distinct chunk of text is encoded only once.

Byte-level BPE never merges across two matches of its split pattern. Text can therefore be split
at any guaranteed match boundary, and most of the resulting chunks are cache hits.
"""

import json
import os
from collections.abc import Callable
from functools import partial, reduce
from itertools import chain

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from footfall.llm.batches import (
    binary_array,
    flatten_bytes,
    kept_by_worker,
    list_array,
    map_column,
    lengths_to_offsets,
    text_or_empty,
)
from footfall.llm.words import chain_hashes

TOKEN_IDS_TYPE = pa.list_(pa.int32())
ID_BYTES = 4

# The pre-tokenization pattern used by the public byte-level BPE vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Cache capacity per Python worker, in chunks; each entry takes 64 bytes.
MEMO_SLOTS = 1_500_000

_KEY_BYTES, _SLOT_IDS = 24, 9
_SLOT_DTYPE = np.dtype(
    [("key", "u8", _KEY_BYTES // 8), ("n_ids", "i4"), ("ids", "i4", _SLOT_IDS)]
)
_ID_PREFIX_MASKS = np.tri(_SLOT_IDS + 1, _SLOT_IDS, -1, bool)
_RUNS_PER_CALL = 256

# Flattened token ids, and the offsets that delimit each text.
Encoded = tuple[np.ndarray, np.ndarray]

_OTHER, _SPACE, _CONTROL_SPACE, _LETTER_OR_DIGIT, _PUNCTUATION = range(5)


def _classify_byte(byte: int) -> int:
    if byte == 0x20:
        return _SPACE
    if 0x09 <= byte <= 0x0D:
        return _CONTROL_SPACE
    if 0x20 < byte < 0x7F:
        return _LETTER_OR_DIGIT if chr(byte).isalnum() else _PUNCTUATION
    return _OTHER


_BYTE_CLASSES = bytes(map(_classify_byte, range(256)))


def _classify_bytes(data: np.ndarray) -> np.ndarray:
    return np.frombuffer(data.tobytes().translate(_BYTE_CLASSES), np.uint8)


def resolve_vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary in ``folder``, which defaults to ``$TOKENIZER_DIR``.

    Executors open the file directly, so the path must be valid on every node.
    """
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def find_chunk_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the offsets where texts can be split without changing any ``SPLIT_PATTERN`` match.

    Only ASCII bytes are considered. Boundaries fall before whitespace adjacent to a visible
    character, between a line break or tab and a visible character, and between a word and
    punctuation.
    """
    classes = _classify_bytes(data)
    is_visible = classes >= _LETTER_OR_DIGIT
    is_control = classes == _CONTROL_SPACE
    is_whitespace = is_control | (classes == _SPACE)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[text_offsets] = True
    next_is_visible = is_visible[1:] & ~is_boundary[1:-1]
    is_boundary[:-2] |= is_whitespace[:-1] & next_is_visible
    is_boundary[1:-1] |= (
        is_control[:-1] & next_is_visible | is_visible[:-1] & is_whitespace[1:]
    )
    is_boundary[1:-1] |= (classes[:-1] == _LETTER_OR_DIGIT) & (
        classes[1:] == _PUNCTUATION
    )
    return np.flatnonzero(is_boundary)


def flatten_id_lists(id_lists: list[list[int]]) -> Encoded:
    """Flatten lists of token ids into a single array plus offsets."""
    offsets = lengths_to_offsets(list(map(len, id_lists)))
    return np.fromiter(chain.from_iterable(id_lists), np.int32, offsets[-1]), offsets


def packed_ids(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each id sequence as little-endian 32-bit integers, as training data loaders expect."""
    return binary_array(
        np.ascontiguousarray(ids, "<i4").view(np.uint8), ID_BYTES * offsets
    )


def _build_cache_keys(chunks: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a key per chunk (its padded bytes, then its length) and a mask of chunks that fit."""
    data, offsets = flatten_bytes(chunks)
    lengths = np.minimum(np.diff(offsets), _KEY_BYTES).astype(np.uint8)
    keys = sliding_window_view(np.pad(data, (0, _KEY_BYTES)), _KEY_BYTES)[offsets[:-1]]
    keys *= np.tri(_KEY_BYTES + 1, _KEY_BYTES, -1, np.uint8).take(lengths, axis=0)
    keys[:, -1] = lengths
    return keys.view(np.uint64), lengths < _KEY_BYTES


class CachedChunkEncoder:
    """Caching wrapper for an encoder that pre-tokenizes with ``SPLIT_PATTERN``.

    The cache is fixed-size and direct-mapped: each chunk hashes to one slot and evicts the previous
    entry. Chunks too long for a slot are re-encoded in every batch.
    """

    def __init__(self, encode_chunks: Callable[[pa.Array], Encoded]):
        self._encode_chunks = encode_chunks
        self._slots = np.zeros(MEMO_SLOTS, _SLOT_DTYPE)

    def encode(self, texts: pa.Array) -> Encoded:
        data, text_offsets = flatten_bytes(texts)
        chunk_offsets = find_chunk_offsets(data, text_offsets)
        chunks = binary_array(data, chunk_offsets).dictionary_encode()
        ids, offsets = flatten_bytes(
            self._packed_ids(chunks.dictionary).take(chunks.indices)
        )
        return (
            ids.view(np.int32),
            offsets[np.searchsorted(chunk_offsets, text_offsets)] // ID_BYTES,
        )

    def _packed_ids(self, distinct: pa.Array) -> pa.Array:
        keys, fits_key = _build_cache_keys(distinct)
        slot_indices = (reduce(chain_hashes, keys.T) % len(self._slots)).view(np.int64)
        slots = self._slots.take(slot_indices)
        is_cached = reduce(np.logical_and, (slots["key"] == keys).T)
        counts = slots["n_ids"] * is_cached
        packed = packed_ids(
            slots["ids"][_ID_PREFIX_MASKS.take(counts, axis=0)],
            lengths_to_offsets(counts),
        )
        if is_cached.all():
            return packed

        misses = np.flatnonzero(~is_cached)
        ids, offsets = self._encode_chunks(
            distinct.take(misses).cast(pa.large_string())
        )
        entries = np.zeros(len(misses), _SLOT_DTYPE)
        entries["key"], entries["n_ids"] = keys[misses], np.diff(offsets)
        entries["ids"] = sliding_window_view(np.pad(ids, (0, _SLOT_IDS)), _SLOT_IDS)[
            offsets[:-1]
        ]
        is_cacheable = fits_key[misses] & (entries["n_ids"] <= _SLOT_IDS)
        self._slots.put(slot_indices[misses[is_cacheable]], entries[is_cacheable])

        order = np.arange(len(distinct))
        order[misses] = len(distinct) + np.arange(len(misses))
        return pa.concat_arrays([packed, packed_ids(ids, offsets)]).take(order)


class BatchTokenizer:
    """Wraps a ``tokenizers`` tokenizer with special tokens, padding and truncation disabled.

    Special token strings in the input are encoded as plain text, so documents cannot inject them.
    """

    def __init__(self, tokenizer_file: str):
        self._tokenizer = Tokenizer.from_file(tokenizer_file)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._memo = (
            CachedChunkEncoder(self._encode_chunks)
            if self._splits_by_pattern()
            else None
        )

    def encode(self, texts: pa.Array, end_id: int | None = None) -> Encoded:
        """Encode non-null texts, appending ``end_id`` to each if provided."""
        if self._memo:
            ids, offsets = self._memo.encode(texts)
        else:
            encode = self._tokenizer.encode
            ids, offsets = flatten_id_lists(
                [
                    encode(text, add_special_tokens=False).ids
                    for text in texts.to_pylist()
                ]
            )
        if end_id is None:
            return ids, offsets
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))

    def _splits_by_pattern(self) -> bool:
        config = json.loads(self._tokenizer.to_str())
        byte_level_config = {
            "type": "ByteLevel",
            "add_prefix_space": False,
            "use_regex": True,
        }
        return (
            config["normalizer"] is None
            and byte_level_config.items() <= (config["pre_tokenizer"] or {}).items()
            and all(token["special"] for token in config["added_tokens"])
            and np.count_nonzero(self._token_bytes == 1) == 256
        )

    def _encode_chunks(self, chunks: pa.Array) -> Encoded:
        """Encode chunks, concatenating those BPE cannot merge across to speed up the library call.

        Chunk boundaries are then recovered from the byte lengths of the tokens.
        """
        data, offsets = flatten_bytes(chunks)
        classes = _classify_bytes(data)
        bounds = offsets[1:-1]
        can_concat = (classes[bounds - 1] >= _LETTER_OR_DIGIT) & (
            classes[bounds] == _SPACE
        )
        runs = binary_array(data, np.r_[0, bounds[~can_concat], len(data)]).cast(
            pa.large_string()
        )
        encode = partial(
            self._tokenizer.encode_batch_fast,
            is_pretokenized=True,
            add_special_tokens=False,
        )
        batches = (
            runs[i : i + _RUNS_PER_CALL] for i in range(0, len(runs), _RUNS_PER_CALL)
        )
        ids, _ = flatten_id_lists(
            [encode([batch.to_pylist()])[0].ids for batch in batches]
        )
        return ids, np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets)


@kept_by_worker
def load_tokenizer(tokenizer_file: str) -> BatchTokenizer:
    """Load the tokenizer once per Python worker, so its cache is reused across tasks."""
    return BatchTokenizer(tokenizer_file)


def token_ids(
    text: Column | str,
    tokenizer_file: str,
    end_id: int | None = None,
    as_bytes: bool = False,
) -> Column:
    """Tokenize the full text, appending ``end_id`` if provided. Null is treated as empty text.

    Returns an array or, with ``as_bytes``, :func:`packed_ids` bytes, which are cheaper to transfer.
    """
    to_array, ids_type = (
        (packed_ids, pa.binary()) if as_bytes else (list_array, TOKEN_IDS_TYPE)
    )

    def tokenize(texts: pa.Array) -> pa.Array:
        return to_array(*load_tokenizer(tokenizer_file).encode(texts, end_id))

    return map_column(text_or_empty(text), tokenize, ids_type)


def count_token_ids(df: DataFrame, name: str) -> Column:
    """Return the number of token ids in an array or packed binary column."""
    if dict(df.dtypes)[name] == "binary":
        return (F.length(name) / ID_BYTES).cast("long")
    return F.array_size(name).cast("long")


def slice_token_ids(df: DataFrame, name: str, start: Column, length: Column) -> Column:
    """Return up to ``length`` ids of an array or packed binary column from zero-based ``start``."""
    start = start.cast("int")
    length = length.cast("int")
    if dict(df.dtypes)[name] == "binary":
        return F.substring(name, ID_BYTES * start + 1, ID_BYTES * length)
    return F.slice(name, start + 1, length).cast("array<int>")
