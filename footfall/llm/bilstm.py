"""A bidirectional LSTM in numpy that classifies each leaf in a batch of pages.

A leaf's features are the sum of its tag path embeddings, the mean of its hashed word embeddings and
a few numeric features. Pages are sorted by length and processed as packed sequences, so each
timestep is one matrix product for both directions and no padding is needed.
"""

from collections.abc import Callable
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from footfall.llm.batches import concatenated_ranges, lengths_to_offsets, segment_sum
from footfall.llm.logistic import SparseRows, sigmoid

PATH_BUCKETS, WORD_BUCKETS = 1 << 14, 1 << 12

_PATH_SIZE = 8
_WORD_SIZE = 4
_LEAF_SIZE = 24
_STATE_SIZE = 16
_BATCH_PAGES = 24
_LEARNING_RATE = 0.02

# Adam's epsilon, set high so that the embeddings of rare names and words stay near zero.
_DAMPING = 3e-3

Weights = dict[str, np.ndarray]


class Sequences(NamedTuple):
    """Concatenated leaf features for a batch of pages, with the offsets of the page boundaries."""

    paths: SparseRows
    words: SparseRows
    measures: np.ndarray
    offsets: np.ndarray

    def take(self, page_idx: np.ndarray) -> tuple["Sequences", np.ndarray]:
        """Return the selected pages and the original indices of their leaves."""
        lengths = np.diff(self.offsets)[page_idx]
        leaf_idx = concatenated_ranges(self.offsets[page_idx], lengths)
        features = (
            self.paths.take(leaf_idx),
            self.words.take(leaf_idx),
            self.measures[leaf_idx],
        )
        return Sequences(*features, lengths_to_offsets(lengths)), leaf_idx


def init_weights(n_measures: int, rng: np.random.Generator) -> Weights:
    """Initialize weights. Embeddings start at zero, so unseen names and words have no effect."""

    def init_dense(*shape: int) -> np.ndarray:
        return rng.normal(0, shape[-2] ** -0.5, shape)

    weights = {
        "paths": np.zeros((PATH_BUCKETS, _PATH_SIZE)),
        "words": np.zeros((WORD_BUCKETS, _WORD_SIZE)),
        "leaf": init_dense(_PATH_SIZE + _WORD_SIZE + n_measures, _LEAF_SIZE),
        "leaf_bias": np.zeros(_LEAF_SIZE),
        "input": init_dense(2, _LEAF_SIZE, 4 * _STATE_SIZE),
        "recurrent": init_dense(2, _STATE_SIZE, 4 * _STATE_SIZE),
        "gate_bias": np.tile(np.repeat([0.0, 1.0, 0.0, 0.0], _STATE_SIZE), (2, 1, 1)),
        "output": init_dense(_LEAF_SIZE + 2 * _STATE_SIZE, 1).ravel(),
        "output_bias": np.zeros(1),
    }
    return {name: array.astype(np.float32) for name, array in weights.items()}


def _timestep_indices(offsets: np.ndarray) -> tuple[np.ndarray, list[slice]]:
    """Return the packed leaf indices for each direction, and the slice for each timestep."""
    lengths = np.diff(offsets)
    longest_first = np.argsort(-lengths, kind="stable")
    n_active = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    page_idx = longest_first[concatenated_ranges(0 * n_active, n_active)]
    step = np.repeat(np.arange(len(n_active)), n_active)
    order = np.array([offsets[page_idx] + step, offsets[page_idx + 1] - 1 - step])
    return order, [
        slice(*bounds) for bounds in pairwise(lengths_to_offsets(n_active).tolist())
    ]


def _lstm(
    weights: Weights, inputs: np.ndarray, steps: list[slice]
) -> tuple[np.ndarray, Callable]:
    """Run the LSTM in both directions. Return the outputs and a backpropagation function."""
    size = _STATE_SIZE
    recurrent = weights["recurrent"]
    gates = inputs @ weights["input"] + weights["gate_bias"]
    i_gate, f_gate, o_gate, candidate = np.split(gates, 4, axis=2)
    outputs, cells, prev_outputs, prev_cells = np.zeros((4, *i_gate.shape), gates.dtype)
    for prev, cur in pairwise([None, *steps]):
        if prev:
            active = slice(prev.start, prev.start + cur.stop - cur.start)
            prev_outputs[:, cur], prev_cells[:, cur] = (
                outputs[:, active],
                cells[:, active],
            )
        preact = gates[:, cur] + prev_outputs[:, cur] @ recurrent
        gates[:, cur, : 3 * size] = sigmoid(preact[..., : 3 * size])
        candidate[:, cur] = np.tanh(preact[..., 3 * size :])
        cells[:, cur] = (
            f_gate[:, cur] * prev_cells[:, cur] + i_gate[:, cur] * candidate[:, cur]
        )
        outputs[:, cur] = o_gate[:, cur] * np.tanh(cells[:, cur])

    def backpropagate(d_outputs: np.ndarray) -> tuple[np.ndarray, Weights]:
        tanh_cells = np.tanh(cells)
        output_wrt_cell = o_gate * (1 - tanh_cells**2)
        local_grads = [
            candidate * i_gate * (1 - i_gate),
            prev_cells * f_gate * (1 - f_gate),
            tanh_cells * o_gate * (1 - o_gate),
            i_gate * (1 - candidate**2),
        ]
        d_gates = np.concatenate(local_grads, axis=2)
        d_cells = np.zeros_like(cells)
        for prev, cur in reversed(list(pairwise([None, *steps]))):
            d_output = d_outputs[:, cur]
            d_cell = d_cells[:, cur] + d_output * output_wrt_cell[:, cur]
            d_gates[:, cur] *= np.concatenate(
                [d_cell, d_cell, d_output, d_cell], axis=2
            )
            if prev:
                active = slice(prev.start, prev.start + cur.stop - cur.start)
                d_outputs[:, active] += d_gates[:, cur] @ recurrent.mT
                d_cells[:, active] = d_cell * f_gate[:, cur]
        return d_gates @ weights["input"].mT, {
            "input": inputs.mT @ d_gates,
            "recurrent": prev_outputs.mT @ d_gates,
            "gate_bias": d_gates.sum(axis=1, keepdims=True),
        }

    return outputs, backpropagate


def _embed(bags: SparseRows, table: np.ndarray) -> np.ndarray:
    return segment_sum(
        table.take(bags.features, axis=0) * bags.values[:, None], bags.offsets
    )


def _embedding_gradient(
    bags: SparseRows, d_vectors: np.ndarray, n_buckets: int
) -> np.ndarray:
    terms = d_vectors.T.repeat(np.diff(bags.offsets), axis=1) * bags.values
    columns = [np.bincount(bags.features, term, n_buckets) for term in terms]
    return np.array(columns, d_vectors.dtype).T


def forward(
    weights: Weights, pages: Sequences
) -> tuple[np.ndarray, Callable[..., Weights]]:
    """Return each leaf's logit and a function mapping logit gradients to weight gradients."""
    paths = _embed(pages.paths, weights["paths"])
    words = _embed(pages.words, weights["words"])
    features = np.hstack([paths, words, pages.measures])
    leaves = np.tanh(features @ weights["leaf"] + weights["leaf_bias"])
    order, steps = _timestep_indices(pages.offsets)
    outputs, backpropagate_lstm = _lstm(weights, leaves[order], steps)
    directions = [[0], [1]]
    context = np.empty_like(outputs)
    context[directions, order] = outputs
    hidden = np.hstack([leaves, *context])

    def backpropagate(d_logits: np.ndarray) -> Weights:
        d_hidden = np.outer(d_logits, weights["output"])
        d_leaves, *d_context = np.split(
            d_hidden, [_LEAF_SIZE, _LEAF_SIZE + _STATE_SIZE], axis=1
        )
        d_inputs, d_lstm = backpropagate_lstm(np.array(d_context)[directions, order])
        for leaf_idx, d_input in zip(order, d_inputs, strict=True):
            d_leaves[leaf_idx] += d_input
        d_preact = d_leaves * (1 - leaves**2)
        d_features = d_preact @ weights["leaf"].T
        d_paths, d_words, _ = np.split(
            d_features, [_PATH_SIZE, _PATH_SIZE + _WORD_SIZE], axis=1
        )
        return d_lstm | {
            "paths": _embedding_gradient(pages.paths, d_paths, PATH_BUCKETS),
            "words": _embedding_gradient(pages.words, d_words, WORD_BUCKETS),
            "leaf": features.T @ d_preact,
            "leaf_bias": d_preact.sum(axis=0),
            "output": d_logits @ hidden,
            "output_bias": d_logits.sum(keepdims=True),
        }

    return hidden @ weights["output"] + weights["output_bias"], backpropagate


def train(pages: Sequences, labels: np.ndarray, n_steps: int) -> Weights:
    """Minimize per-leaf cross-entropy with Adam, decaying the learning rate linearly to zero."""
    rng = np.random.default_rng(0)
    weights = init_weights(pages.measures.shape[1], rng)
    moments = {
        name: np.zeros((2, *array.shape), np.float32) for name, array in weights.items()
    }
    for step in range(1, n_steps + 1):
        batch, idx = pages.take(rng.integers(len(pages.offsets) - 1, size=_BATCH_PAGES))
        # Apply word dropout to half of the leaves, so the model has to rely on layout features.
        word_mask = rng.integers(2, size=len(idx)).repeat(np.diff(batch.words.offsets))
        batch.words.values[word_mask == 0] = 0
        logits, backpropagate = forward(weights, batch)
        lr = _LEARNING_RATE * (1 - (step - 1) / n_steps) * (1 - 0.99**step) ** 0.5
        for name, grad in backpropagate(
            (sigmoid(logits) - labels[idx]) / _BATCH_PAGES
        ).items():
            mean, mean_square = moments[name]
            mean += 0.1 * (grad - mean)
            mean_square += 0.01 * (grad**2 - mean_square)
            weights[name] -= (
                lr / (1 - 0.9**step) * mean / (np.sqrt(mean_square) + _DAMPING)
            )
    return weights
