"""Binary codes for inner-product search, and an index for exact Hamming radius queries."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from footfall.llm.batches import concatenated_ranges, lengths_to_offsets

_ROTATION_STEPS = 30


def _pack_sign_bits(projected: np.ndarray) -> np.ndarray:
    return np.packbits(projected > 0, axis=1).view(np.uint64)


def _project_to_unit_sphere(
    vectors: np.ndarray, centre: np.ndarray, scale: float
) -> np.ndarray:
    scaled = (vectors - centre) / scale
    return np.column_stack(
        [scaled, np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))]
    )


def hamming_distance(codes: np.ndarray, other_codes: np.ndarray) -> np.ndarray:
    """Count the differing bits between codes stored as 64-bit words along the last axis."""
    popcounts = np.moveaxis(np.bitwise_count(codes ^ other_codes), -1, 0)
    return sum(popcounts[1:], popcounts[0].astype(np.int32))


@dataclass(frozen=True)
class RotatedCodes:
    """Sign-bit encoder with a learned rotation; a low Hamming distance means a high inner product.

    Indexed vectors are centred, which preserves every query's ranking, and projected onto a sphere
    by adding a coordinate that is zero for queries. The angle to a query then tracks the inner
    product regardless of the vectors' norms (Neyshabur and Srebro, ICML 2015).
    """

    centre: np.ndarray
    reach: float
    projection: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, n_bits: int) -> "RotatedCodes":
        """Fit by iterative quantisation (Gong and Lazebnik, CVPR 2011): rotate the sample's
        principal components to minimise the quantisation error."""
        if n_bits <= 0 or n_bits % 64:
            raise ValueError("the number of bits must be a multiple of 64")
        centre = np.median(sample, axis=0)
        scale = float(np.quantile(np.linalg.norm(sample - centre, axis=1), 0.99)) or 1.0
        augmented = _project_to_unit_sphere(sample, centre, scale)
        augmented /= np.linalg.norm(augmented, axis=1, keepdims=True)
        components = np.linalg.eigh(augmented.T @ augmented).eigenvectors[:, -n_bits:]
        reduced = augmented @ components
        target = np.random.default_rng(0).normal(size=(components.shape[1], n_bits))
        for _ in range(_ROTATION_STEPS):
            left, _, right = np.linalg.svd(target, full_matrices=False)
            rotation = left @ right
            target = reduced.T @ np.sign(reduced @ rotation)
        return cls(centre, scale, components @ rotation)

    def of_items(self, vectors: np.ndarray) -> np.ndarray:
        return _pack_sign_bits(
            _project_to_unit_sphere(vectors, self.centre, self.reach) @ self.projection
        )

    def of_queries(self, vectors: np.ndarray) -> np.ndarray:
        return _pack_sign_bits(vectors @ self.projection[:-1])


class MultiIndex:
    """Multi-index hashing (Norouzi et al., CVPR 2012): one hash table per code substring.

    If a code is within r bits of a query, then for some t, substring t of m differs in at most
    (r - t) // m bits. Probing each table up to that radius therefore finds every match.
    """

    def __init__(self, codes: np.ndarray):
        self._codes = codes
        self.n_bits = 64 * codes.shape[1]
        n_tables = -(-self.n_bits // min(max(len(codes).bit_length() - 3, 4), 16))
        self._edges = np.arange(n_tables + 1) * self.n_bits // n_tables
        self._first_buckets = lengths_to_offsets(1 << np.diff(self._edges))
        buckets = (self.substrings(codes) + self._first_buckets[:-1]).ravel()
        self._members = (np.argsort(buckets, kind="stable") // n_tables).astype(
            np.int32
        )
        self._sizes = np.bincount(buckets, minlength=self._first_buckets[-1])
        self._starts = lengths_to_offsets(self._sizes)
        self._probes: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]] = {}

    def substrings(self, codes: np.ndarray) -> np.ndarray:
        """Split each code into one lookup key per hash table."""
        bits = np.unpackbits(codes.view(np.uint8), axis=1)
        keys = [
            bits[:, a:b] @ (1 << np.arange(b - a)) for a, b in pairwise(self._edges)
        ]
        return np.column_stack(keys)

    def _probes_for(self, radius: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each probe's table index, that table's bucket offset, and the key's XOR mask."""
        if radius not in self._probes:
            widths, masks = np.diff(self._edges), []
            for table, width in enumerate(widths):
                n_flipped = np.bitwise_count(np.arange(1 << width)).astype(int)
                masks.append(
                    np.flatnonzero(n_flipped <= (radius - table) // len(widths))
                )
            tables = np.repeat(np.arange(len(widths)), list(map(len, masks)))
            self._probes[radius] = (
                tables,
                self._first_buckets[tables],
                np.concatenate(masks),
            )
        return self._probes[radius]

    def within(
        self, code: np.ndarray, substrings: np.ndarray, radius: int
    ) -> np.ndarray:
        """Return the sorted indices of exactly the codes within ``radius`` bits of ``code``."""
        tables, bucket_offsets, masks = self._probes_for(radius)
        buckets = bucket_offsets + (substrings.take(tables) ^ masks)
        entries = concatenated_ranges(
            self._starts.take(buckets), self._sizes.take(buckets)
        )
        hits = self._members.take(entries)
        matches = np.sort(
            hits[hamming_distance(self._codes.take(hits, axis=0), code) <= radius]
        )
        return matches[np.diff(matches, prepend=-1) > 0]
