"""Cluster 64-bit fingerprints within a Hamming distance using the pigeonring principle.

Split the bits into m segments arranged in a ring. If two fingerprints differ in at most d bits,
there is a segment from which *every* chain of l consecutive segments differs in at most l*d/m bits
(Qin and Xiao, VLDB 2018). With m = d + 1 the first segment is equal, the first two differ in at
most one bit, the first three in at most two, and so on.

For a given starting segment, the fingerprints are rotated to put it first, then sorted. Ranges that
share a prefix are bisected bit by bit, and a pair of ranges is pruned as soon as the distance
between its prefixes exceeds the chain's threshold. This avoids an all-pairs comparison of
fingerprints that only share a segment.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from footfall.llm.batches import concatenated_ranges

BITS = 64

# Ranges with at most this many pairs are compared directly instead of being bisected.
_BRUTE_FORCE_MAX_PAIRS = 32
_RANGE_BATCH_SIZE = 1 << 14


@dataclass(frozen=True)
class Ring:
    """Segment layout for a maximum Hamming distance, starting at the most significant bit."""

    max_distance: int

    def __post_init__(self) -> None:
        if not 0 <= self.max_distance < BITS:
            raise ValueError(f"the distance must be from 0 to {BITS - 1}")

    @property
    def n_segments(self) -> int:
        return self.max_distance + 1

    def first_bit(self, segment: int) -> int:
        """Return a segment's bit offset, which continues past 64 when the ring wraps around."""
        return segment * BITS // self.n_segments

    def chains(self, start: int) -> list[tuple[int, int]]:
        """Return (bit length, threshold) per chain from ``start``. The last is the whole ring."""
        return [
            (
                self.first_bit(start + length) - self.first_bit(start),
                length * self.max_distance // self.n_segments,
            )
            for length in range(1, self.n_segments + 1)
        ]


def _row_pairs(ranges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    left_start, left_end, right_start, right_end = ranges
    widths = right_end - right_start
    counts = (left_end - left_start) * widths
    rows, columns = np.divmod(
        concatenated_ranges(0 * counts, counts), np.repeat(widths, counts)
    )
    left = np.repeat(left_start, counts) + rows
    right = np.repeat(right_start, counts) + columns
    return left[left < right], right[left < right]


def _bisect_ranges(
    values: np.ndarray, ranges: np.ndarray, depth: int, threshold: int
) -> np.ndarray:
    """Split range pairs on the bit after ``depth`` bits and prune pairs over the threshold."""
    shift = BITS - 1 - depth
    halves = []
    for start, end in (ranges[:2], ranges[2:]):
        middle = np.searchsorted(values, (values[start] >> shift | 1) << shift)
        halves.append([(start, middle), (middle, end)])
    pairs = np.hstack([[*left, *right] for left in halves[0] for right in halves[1]])
    pairs = pairs[
        :, (pairs[0] < pairs[1]) & (pairs[2] < pairs[3]) & (pairs[0] <= pairs[2])
    ]
    return pairs[
        :, np.bitwise_count((values[pairs[0]] ^ values[pairs[2]]) >> shift) <= threshold
    ]


def iter_candidate_pairs(
    values: np.ndarray, chains: list[tuple[int, int]]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of index pairs that satisfy every chain's distance threshold.

    ``values`` must be rotated, sorted and distinct.
    """
    (prefix_bits, _), *longer_chains = chains
    _, starts, sizes = np.unique(
        values >> BITS - prefix_bits, return_index=True, return_counts=True
    )
    pending = [(prefix_bits, np.array([starts, starts + sizes] * 2)[:, sizes > 1])]
    while pending:
        depth, ranges = pending.pop()
        if ranges.shape[1] > _RANGE_BATCH_SIZE:
            pending += [(depth, half) for half in np.array_split(ranges, 2, axis=1)]
            continue
        is_small = (ranges[1] - ranges[0]) * (
            ranges[3] - ranges[2]
        ) <= _BRUTE_FORCE_MAX_PAIRS
        left, right = _row_pairs(ranges[:, is_small])
        for bits, threshold in longer_chains:
            within_threshold = (
                np.bitwise_count((values[left] ^ values[right]) >> BITS - bits)
                <= threshold
            )
            left = left[within_threshold]
            right = right[within_threshold]
        yield left, right
        if not is_small.all():
            threshold = next(threshold for bits, threshold in chains if bits > depth)
            pending.append(
                (
                    depth + 1,
                    _bisect_ranges(values, ranges[:, ~is_small], depth, threshold),
                )
            )


def _find_roots(parents: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    roots = parents[nodes]
    while ((ancestors := parents[roots]) != roots).any():
        parents[nodes] = roots = ancestors
    return roots


def find_component_roots(
    fingerprints: np.ndarray, ring: Ring, start: int
) -> np.ndarray:
    """Map each distinct fingerprint to the minimum fingerprint in its connected component.

    Only edges found from segment ``start`` are used. They are merged incrementally with union-find,
    so memory stays linear in the number of fingerprints even for dense clusters.
    """
    rotation = ring.first_bit(start)
    rotated = fingerprints << rotation | fingerprints >> (BITS - rotation) % BITS
    rotated_order = np.argsort(rotated)
    value_order = np.argsort(fingerprints.view(np.int64))
    rank = np.argsort(value_order)
    parents = np.arange(len(fingerprints))
    for pair in iter_candidate_pairs(rotated[rotated_order], ring.chains(start)):
        left, right = (rank[rotated_order[side]] for side in pair)
        while len(left):
            left = _find_roots(parents, left)
            right = _find_roots(parents, right)
            left, right = left[left != right], right[left != right]
            np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
    return fingerprints[value_order[_find_roots(parents, rank)]]
