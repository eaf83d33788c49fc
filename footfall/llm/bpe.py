"""Byte-level BPE in linear time: greedy longest match with backtracking on incompatible pairs.

Two tokens are *compatible* if merging their concatenated bytes by rank yields exactly those two
tokens. A text has exactly one tokenization in which all adjacent tokens are compatible, and it is
the one that merging by rank produces. The encoder searches for it from left to right, so long
strings without whitespace cost no more per byte than words do.

Encoding and decoding are row-wise column functions with no shuffle, so duplicate rows, extra
columns and empty DataFrames need no special handling.
"""

import base64
from collections.abc import Mapping
from functools import lru_cache
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from footfall.errors import DataError
from footfall.llm.batches import (
    binary_array,
    flatten_bytes,
    flatten_lists,
    list_array,
    map_column,
    text_or_empty,
)
from footfall.llm.tokenizing import (
    TOKEN_IDS_TYPE,
    SPLIT_PATTERN,
    CachedChunkEncoder,
    Encoded,
    flatten_id_lists,
    packed_ids,
)

# Maximum number of token-pair compatibility results cached per Python worker.
PAIR_CACHE_SIZE = 300_000

_NO_MERGE = 1 << 62
_UNKNOWN_ID_MESSAGE = "an id is null or not in {}"
_ROUND_TRIP_TYPE = pa.struct({"ids": pa.binary(), "decoded": pa.binary()})


def read_ranks(ranks_file: str) -> dict[bytes, int]:
    """Read ranks from a ``.tiktoken`` file, which has one Base64 token and its rank per line."""
    with open(ranks_file, "rb") as lines:
        entries = (line.split() for line in lines if line.strip())
        return {base64.b64decode(token): int(rank) for token, rank in entries}


class BacktrackingEncoder:
    """A rank-based BPE encoder. Bytes are stored as Latin-1 strings, as the automaton requires."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary must hold every single byte")
        self._ranks = {
            token.decode("latin-1"): rank for token, rank in ranks.items() if token
        }
        self._split = regex.compile(pattern).finditer
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for token in self._ranks:
            self._automaton.add_word(token)
        self._automaton.make_automaton()
        self._shorter = {
            token: self._longest_proper_prefix(token) for token in self._ranks
        }
        self._compatible = lru_cache(PAIR_CACHE_SIZE)(self._stay_apart)
        self._memo = (
            CachedChunkEncoder(self._encode_each) if pattern == SPLIT_PATTERN else None
        )

    def encode(self, texts: pa.Array) -> Encoded:
        """Encode non-null texts to token ids, handling each pattern match independently."""
        return self._memo.encode(texts) if self._memo else self._encode_each(texts)

    def _encode_each(self, texts: pa.Array) -> Encoded:
        return flatten_id_lists([self._encode_text(text) for text in texts.to_pylist()])

    def _encode_text(self, text: str) -> list[int]:
        tokens = []
        for match in self._split(text):
            chunk = match[0].encode().decode("latin-1")
            tokens += [chunk] if chunk in self._ranks else self._search(chunk)
        return [self._ranks[token] for token in tokens]

    def _search(self, chunk: str) -> list[str]:
        """Tokenize by longest compatible match, backtracking to shorter tokens at a dead end.

        The tokens up to any position are the only encoding of that prefix, so a dead end can never
        succeed later and is visited at most once.
        """
        longest_match = [1] * (len(chunk) + 1)
        for last_idx, length in self._automaton.iter(chunk):
            longest_match[last_idx - length + 1] = length

        tokens = [""]
        dead_ends = set()
        pos = 0
        token = chunk[: longest_match[0]]
        while pos < len(chunk):
            end = pos + len(token)
            if end not in dead_ends and self._compatible(tokens[-1], token):
                tokens.append(token)
                pos = end
                token = chunk[end : end + longest_match[end]]
                continue
            while not (token := self._shorter[token]):
                dead_ends.add(pos)
                token = tokens.pop()
                pos -= len(token)
        return tokens[1:]

    def _longest_proper_prefix(self, token: str) -> str:
        prefixes = (token[:length] for length in range(len(token) - 1, 0, -1))
        return next((prefix for prefix in prefixes if prefix in self._ranks), "")

    def _stay_apart(self, left: str, right: str) -> bool:
        """Check compatibility by replaying merges; ``left`` is empty at the start of a chunk."""
        get_rank = self._ranks.get
        parts, boundary = list(left + right), len(left)
        ranks = [get_rank(a + b, _NO_MERGE) for a, b in pairwise(parts)]
        while ranks and (min_rank := min(ranks)) != _NO_MERGE:
            merge_idx = ranks.index(min_rank)
            if merge_idx == boundary - 1:
                return False
            boundary -= merge_idx < boundary
            parts[merge_idx] += parts.pop(merge_idx + 1)
            del ranks[merge_idx]
            for i in range(max(merge_idx - 1, 0), min(merge_idx + 1, len(ranks))):
                ranks[i] = get_rank(parts[i] + parts[i + 1], _NO_MERGE)
        return len(parts) == 1 + bool(left)


@lru_cache(maxsize=1)
def _load_encoder(ranks_file: str, pattern: str) -> BacktrackingEncoder:
    return BacktrackingEncoder(read_ranks(ranks_file), pattern)


@lru_cache(maxsize=1)
def _tokens_by_id(ranks_file: str) -> pa.Array:
    tokens = {rank: token for token, rank in read_ranks(ranks_file).items()}
    return pa.array(map(tokens.get, range(max(tokens) + 1)), pa.large_binary())


def _decode_ids(ids: np.ndarray, offsets: np.ndarray, ranks_file: str) -> pa.Array:
    vocabulary = _tokens_by_id(ranks_file)
    tokens = vocabulary.take(pa.array(ids, mask=(ids < 0) | (ids >= len(vocabulary))))
    if tokens.null_count:
        raise DataError(_UNKNOWN_ID_MESSAGE.format(ranks_file))
    data, byte_offsets = flatten_bytes(tokens)
    return binary_array(data, byte_offsets[offsets])


def encode(text: Column | str, ranks_file: str, pattern: str = SPLIT_PATTERN) -> Column:
    """Encode text of any length to token ids, without special tokens.

    Null or empty text yields an empty list. Merges of equal rank are applied leftmost first.
    """

    def encode_bytes(texts: pa.Array) -> pa.Array:
        return list_array(*_load_encoder(ranks_file, pattern).encode(texts))

    return map_column(text_or_empty(text), encode_bytes, TOKEN_IDS_TYPE)


def decode(ids: Column | str, ranks_file: str) -> Column:
    """Decode a list of token ids to bytes. A null or empty list yields empty bytes.

    The result is binary because a list may end in the middle of a character. A null or
    out-of-vocabulary id fails the job.
    """

    def decode_ids(id_lists: pa.Array) -> pa.Array:
        if id_lists.flatten().null_count:
            raise DataError(_UNKNOWN_ID_MESSAGE.format(ranks_file))
        return _decode_ids(*flatten_lists(id_lists), ranks_file)

    return map_column(
        F.col(ids) if isinstance(ids, str) else ids, decode_ids, pa.binary()
    )


def round_trip(
    text: Column | str, ranks_file: str, pattern: str = SPLIT_PATTERN
) -> Column:
    """Run :func:`encode` and then :func:`decode` in one Python worker, to verify a whole corpus.

    Return a struct of the ``ids``, as little-endian 32-bit integers, and the ``decoded`` bytes.
    """

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        encoded = _load_encoder(ranks_file, pattern).encode(texts)
        arrays = [packed_ids(*encoded), _decode_ids(*encoded, ranks_file)]
        return pa.StructArray.from_arrays(arrays, _ROUND_TRIP_TYPE.names)

    return map_column(text_or_empty(text), encode_and_decode, _ROUND_TRIP_TYPE)
