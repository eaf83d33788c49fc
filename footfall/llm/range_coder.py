"""An adaptive context-mixing range coder for one block of token ids.

The probability of the next id is a weighted sum of three predictions: the frequency of each id
(order 0), the likely successor of the previous id (order 1), and the likely successor of the
previous two ids (order 2). The mixing weights depend on the confidence of the two context
predictors and are learned online. All state is reset for each block, and all arithmetic is exact.

A block is split into *lanes* of consecutive ids. Each lane has its own range coder, and all lanes
advance one id per step using a shared model, so a step takes a few dozen vectorized operations.
"""

import numpy as np

MAX_VOCABULARY = 1 << 20
IDS_PER_LANE = 1000

_TOTAL_BITS = 30
_WORD_BITS = 32
_WORD_MASK = (1 << _WORD_BITS) - 1
_ORDER_2_BITS = 18
_CONFIDENCE_BITS = 4
_LEVELS = 1 << _CONFIDENCE_BITS

# Confidence increases by this much on a hit and decreases by one on a miss, so a prediction
# is retained as long as its hit rate is at least about 25%.
_CONFIDENCE_INCREMENT = 3

# Frequencies and weights are recomputed at steps 1, 2, 4 and so on, and then at this interval.
_RESCALE_STEPS = 128

# Only for decoding legacy blocks. After this many ids, the legacy model updates orders 0 and 1
# and the mixing weights once per stride. It rescales only at power-of-two steps.
_LEGACY_WARMUP_IDS = 1 << 19
_LEGACY_STRIDE = 7


def _take_unchecked(table: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Look up indices known to be in bounds, using NumPy's fastest mode."""
    return table.take(indices, mode="wrap")


class _ContextPredictor:
    """Tracks the predicted next id and its confidence for each context."""

    def __init__(self, n_contexts: int):
        self._table = np.zeros(n_contexts, np.int32)

    def look_up(self, contexts: np.ndarray) -> None:
        self._contexts, self._entries = contexts, _take_unchecked(self._table, contexts)
        self.ids = self._entries >> _CONFIDENCE_BITS
        self.confidence = self._entries & (_LEVELS - 1)

    def learn(self, ids: np.ndarray, hits: np.ndarray) -> None:
        """Replace zero-confidence predictions and update confidences.

        If several lanes share a context, the last write wins.
        """
        predictions = self.ids + (ids - self.ids) * (self.confidence == 0)
        delta = hits.view(np.int8) * (_CONFIDENCE_INCREMENT + 1) - 1
        confidence = np.minimum(np.maximum(self.confidence + delta, 0), _LEVELS - 1)
        self._table[self._contexts] = predictions << _CONFIDENCE_BITS | confidence


class _MixtureModel:
    """Adaptive model kept in sync by the encoder and decoder. Probabilities are scaled by 2^30."""

    def __init__(self, vocab_size: int, n_lanes: int, legacy: bool = False):
        self._legacy = legacy
        self._order_0_bits = max(vocab_size.bit_length() + 4, 16)
        self._counts = np.zeros(vocab_size, np.int64)
        self._first = _ContextPredictor(vocab_size)
        self._second = _ContextPredictor(1 << _ORDER_2_BITS)
        self._wins = np.zeros(3 * 2 * _LEVELS**2, np.int64)
        self._n_steps = 0
        self._last = np.zeros(n_lanes, np.int32)
        self._rescale()
        self._predict(self._last, self._last)

    def _rescale(self) -> None:
        """Convert the counts into nonzero order-0 frequencies and mixing weights."""
        available_mass = (1 << self._order_0_bits) - len(self._counts)
        counts = 64 * self._counts + 1
        self._frequencies = (1 + counts * available_mass // counts.sum()).astype(
            np.int32
        )
        self._below = np.cumsum(self._frequencies, dtype=np.int32) - self._frequencies
        self._id_at = None

        wins = self._wins.reshape(-1, 3).T + [[4], [1], [1]]
        scale = np.maximum(
            (wins[0] << (_TOTAL_BITS - self._order_0_bits)) // wins.sum(0), 1
        )
        remaining_mass = (1 << _TOTAL_BITS) - (scale << self._order_0_bits)
        order_1_mass = remaining_mass * wins[1] // (wins[1] + wins[2])
        self._weights = list(
            np.array([scale, order_1_mass, remaining_mass - order_1_mass], np.int32)
        )

    def _predict(self, ids: np.ndarray, indices: np.ndarray) -> None:
        order_1, order_2 = self._first, self._second
        order_1.look_up(indices)
        order_2.look_up(
            ((self._last * 40_503 + ids) & (1 << _ORDER_2_BITS) - 1).astype(np.intp)
        )
        self._last = ids
        levels = order_1.confidence * _LEVELS + order_2.confidence
        self._states = (2 * levels + (order_1.ids == order_2.ids)).astype(np.intp)
        self._scale, self._mass_1, self._mass_2 = [
            _take_unchecked(w, self._states) for w in self._weights
        ]

    def ids_at(self, points: np.ndarray) -> np.ndarray:
        """Return the id whose interval contains each lane's point (inverse CDF lookup)."""
        if self._id_at is None:
            all_ids = np.arange(
                len(self._counts), dtype=np.min_scalar_type(len(self._counts))
            )
            self._id_at = np.repeat(all_ids, self._frequencies)
        # Each prediction's mass is at the start of its id's interval. Removing both leaves order 0.
        ids_1, ids_2 = self._first.ids, self._second.ids
        start_1 = self._scale * _take_unchecked(self._below, ids_1) + self._mass_2 * (
            ids_2 < ids_1
        )
        points = np.maximum(np.minimum(points, start_1), points - self._mass_1)
        start_2 = self._scale * _take_unchecked(self._below, ids_2)
        points = np.maximum(np.minimum(points, start_2), points - self._mass_2)
        # Float64 division is precise enough at this size, and much faster than integer division.
        return _take_unchecked(
            self._id_at, (points / self._scale).astype(np.intp)
        ).astype(np.int32)

    def advance(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the interval start and size for each lane's next id, and update the model."""
        order_1 = self._first
        order_2 = self._second
        indices = ids.astype(np.intp)
        hits_1 = ids == order_1.ids
        hits_2 = ids == order_2.ids
        start = self._scale * _take_unchecked(self._below, indices)
        start += self._mass_1 * (ids > order_1.ids) + self._mass_2 * (ids > order_2.ids)
        size = self._scale * _take_unchecked(self._frequencies, indices)
        size += self._mass_1 * hits_1 + self._mass_2 * hits_2

        self._n_steps += 1
        order_2.learn(ids, hits_2)
        strided = self._legacy and self._n_steps * len(ids) > _LEGACY_WARMUP_IDS
        if not strided or self._n_steps % _LEGACY_STRIDE == 0:
            order_1.learn(ids, hits_1)
            np.add.at(self._counts, indices, 1)
            np.add.at(self._wins, 3 * self._states + (hits_1 | hits_2) + hits_2, 1)
        rescale_due = not self._legacy and self._n_steps % _RESCALE_STEPS == 0
        if rescale_due or self._n_steps.bit_count() == 1:
            self._rescale()
        self._predict(ids, indices)
        return start.astype(np.uint64), size.astype(np.uint64)


def _compute_lane_layout(n_ids: int) -> tuple[int, int]:
    """Return the number of lanes in a block and the number of ids per lane."""
    n_lanes = max(-(-n_ids // IDS_PER_LANE), 1)
    return n_lanes, -(-n_ids // n_lanes)


def compress(ids: np.ndarray, vocab_size: int) -> bytes:
    """Encode ids below ``vocab_size`` as per-lane 16-bit word counts, then the 32-bit words."""
    if not 0 <= ids.min(initial=0) <= ids.max(initial=0) < vocab_size <= MAX_VOCABULARY:
        raise ValueError(f"ids must lie in a vocabulary of at most {MAX_VOCABULARY}")
    n_lanes, n_steps = _compute_lane_layout(len(ids))
    lanes = np.pad(ids, (0, n_lanes * n_steps - len(ids))).reshape(n_lanes, n_steps)
    model = _MixtureModel(vocab_size, n_lanes)
    low, span = np.zeros(n_lanes, np.uint64), np.full(n_lanes, 2**64 - 1, np.uint64)
    words = np.zeros(n_lanes * (n_steps + 2), np.uint32)
    lane_offsets = np.arange(n_lanes) * (n_steps + 2)
    cursors = lane_offsets.copy()

    def renormalize(lane_indices: np.ndarray) -> None:
        positions = cursors.take(lane_indices)
        lower_bounds = low.take(lane_indices)
        words[positions] = lower_bounds >> _WORD_BITS
        cursors[lane_indices], low[lane_indices] = (
            positions + 1,
            lower_bounds << _WORD_BITS,
        )
        span[lane_indices] <<= _WORD_BITS

    for step_ids in np.ascontiguousarray(lanes.T, np.int32):
        start, size = model.advance(step_ids)
        span >>= _TOTAL_BITS
        start *= span
        low += start
        span *= size
        carries = cursors[low < start]
        while len(carries):
            carries -= 1
            words[carries] += 1
            carries = carries[words[carries] == 0]
        renormalize(np.flatnonzero(span <= _WORD_MASK))
    for _ in range(2):
        renormalize(np.arange(n_lanes))

    n_words = cursors - lane_offsets
    output_words = words.reshape(n_lanes, -1)[np.arange(n_steps + 2) < n_words[:, None]]
    return n_words.astype("<u2").tobytes() + output_words.astype("<u4").tobytes()


def decompress(
    encoded: bytes, n_ids: int, vocab_size: int, legacy: bool = False
) -> np.ndarray:
    """Decode the output of :func:`compress`. Set ``legacy`` for blocks from the earlier model."""
    n_lanes, n_steps = _compute_lane_layout(n_ids)
    n_words = np.frombuffer(encoded, "<u2", n_lanes).astype(np.int64)
    words = np.frombuffer(encoded, "<u4", offset=2 * n_lanes).astype(np.uint32)
    cursors = np.cumsum(n_words) - n_words + 2
    range_offset = (
        words[cursors - 2].astype(np.uint64) << _WORD_BITS | words[cursors - 1]
    )
    span = np.full(n_lanes, 2**64 - 1, np.uint64)
    model = _MixtureModel(vocab_size, n_lanes, legacy)

    decoded = np.empty((n_steps, n_lanes), np.int32)
    for step_ids in decoded:
        span >>= _TOTAL_BITS
        step_ids[:] = ids = model.ids_at((range_offset // span).astype(np.int32))
        start, size = model.advance(ids)
        range_offset -= span * start
        span *= size
        lane_indices = np.flatnonzero(span <= _WORD_MASK)
        positions = cursors.take(lane_indices)
        range_offset[lane_indices] = range_offset.take(
            lane_indices
        ) << _WORD_BITS | words.take(positions)
        cursors[lane_indices] = positions + 1
        span[lane_indices] <<= _WORD_BITS
    return decoded.T.ravel()[:n_ids]
