"""Split batches of text into words, and hash the character n-grams of each distinct word."""

from collections.abc import Iterator, Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from footfall.llm.batches import (
    concatenated_ranges,
    flatten_bytes,
    lengths_to_offsets,
    segment_sum,
)

# The multipliers of the SplitMix64 generator.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)

_WHITE_SPACE = b"\t\n\v\f\r "


def hash_uint64(values: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each unsigned 64-bit integer."""
    values = (values ^ values >> 30) * _MIX_1
    values = (values ^ values >> 27) * _MIX_2
    return values ^ values >> 31


def chain_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine two hash arrays element-wise. The result depends on argument order."""
    return hash_uint64(first * _GOLDEN_RATIO_64 + second)


def factorize_keys(keys: np.ndarray) -> np.ndarray:
    """Encode keys as dense integer codes, one per distinct key."""
    return pa.array(keys).dictionary_encode().indices.to_numpy().astype(np.int64)


class Words:
    """The words in a batch of non-null texts, split on ASCII whitespace.

    ``letters`` holds the concatenated bytes of all words, ``bounds`` the byte offset of each word,
    and ``offsets`` the range of word indices for each text.
    """

    def __init__(self, texts: pa.Array):
        data, text_offsets = flatten_bytes(texts)
        in_word = (data != 0x20) & (data - np.uint8(0x09) > 0x0D - 0x09)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = in_word[1:] != in_word[:-1]
        is_boundary[text_offsets] = True
        starts = np.flatnonzero(is_boundary[:-1] & in_word)
        ends = np.flatnonzero(is_boundary[1:] & in_word)
        self.letters = data.tobytes().translate(None, _WHITE_SPACE)
        self.bounds = lengths_to_offsets(ends + 1 - starts)
        self.offsets = np.searchsorted(starts, text_offsets)

    @cached_property
    def strings(self) -> pa.Array:
        """All words in order, as an Arrow string array."""
        buffers = [None, pa.py_buffer(self.bounds), pa.py_buffer(self.letters)]
        return pa.Array.from_buffers(pa.large_string(), len(self.bounds) - 1, buffers)

    @cached_property
    def _encoded(self) -> pa.DictionaryArray:
        return self.strings.dictionary_encode()

    @property
    def vocabulary(self) -> pa.Array:
        """The distinct words."""
        return self._encoded.dictionary

    @cached_property
    def codes(self) -> np.ndarray:
        """The vocabulary index of each word."""
        return self._encoded.indices.to_numpy().astype(np.int64)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))


class WordCodePoints:
    """The Unicode code points of an array of words, each padded with a space on both sides."""

    def __init__(self, words: pa.Array):
        space, empty = (pa.scalar(text, words.type) for text in (" ", ""))
        padded = pc.binary_join_element_wise(space, words, space, empty)
        joined = flatten_bytes(padded)[0].tobytes().decode()
        self._points = np.frombuffer(joined.encode("utf-32-le"), "<u4").astype(
            np.uint64
        )
        self._lengths = pc.utf8_length(padded).to_numpy().astype(np.int64)
        self._offsets = lengths_to_offsets(self._lengths)

    def hashes(self) -> np.ndarray:
        """Return one hash per word."""
        positions = concatenated_ranges(
            np.ones_like(self._lengths), self._lengths
        ).view(np.uint64)
        char_hashes = hash_uint64(positions << 32 | self._points).view(np.int64)
        return segment_sum(char_hashes, self._offsets).view(np.uint64)

    def ngrams(self, orders: Sequence[int]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the n-gram hashes and per-word offsets for each n-gram order, lowest first."""
        rolling_hashes = self._points + _GOLDEN_RATIO_64
        for order in range(1, max(orders) + 1):
            if order in orders:
                counts = np.maximum(self._lengths - order + 1, 0)
                ngram_starts = concatenated_ranges(self._offsets[:-1], counts)
                yield hash_uint64(
                    rolling_hashes.take(ngram_starts)
                ), lengths_to_offsets(counts)
            rolling_hashes = (
                rolling_hashes[:-1] * _GOLDEN_RATIO_64 + self._points[order:]
            )
