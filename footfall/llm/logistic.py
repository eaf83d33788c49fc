"""Logistic regression on a small sample of sparse rows, with calibrated probabilities."""

from typing import NamedTuple

import numpy as np

from footfall.llm.batches import concatenated_ranges, lengths_to_offsets, segment_sum

_N_FOLDS = 4
_N_STEPS = 300
_BATCH_ROWS = 32
_LEARNING_RATE = 1.0

# Added to each feature's gradient norm, so that the weights of very rare features stay near zero.
_DAMPING = 3e-4


class SparseRows(NamedTuple):
    """A sparse matrix in CSR format: feature indices, values and row offsets."""

    features: np.ndarray
    values: np.ndarray
    offsets: np.ndarray

    def take(self, indices: np.ndarray) -> "SparseRows":
        lengths = np.diff(self.offsets)[indices]
        entries = concatenated_ranges(self.offsets[indices], lengths)
        return SparseRows(
            self.features[entries], self.values[entries], lengths_to_offsets(lengths)
        )

    def dot(self, weights: np.ndarray) -> np.ndarray:
        return segment_sum(weights.take(self.features) * self.values, self.offsets)


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * margins)


def _fit_adagrad(
    rows: SparseRows, labels: np.ndarray, train_idx: np.ndarray, n_features: int
) -> tuple[np.ndarray, float]:
    """Run AdaGrad on class-balanced mini-batches; calibration later restores the class priors."""
    rng = np.random.default_rng(0)
    class_idx = [
        train_idx[labels[train_idx] == label] for label in np.unique(labels[train_idx])
    ]
    weights, grad_sq_sum = np.zeros((2, n_features), np.float32)
    bias = bias_grad_sq_sum = 0.0
    for _ in range(_N_STEPS):
        batch_idx = np.concatenate(
            [rng.choice(idx, _BATCH_ROWS // 2) for idx in class_idx]
        )
        batch = rows.take(batch_idx)
        errors = (sigmoid(batch.dot(weights) + bias) - labels[batch_idx]) / len(
            batch_idx
        )
        terms = batch.values * errors.repeat(np.diff(batch.offsets))
        gradient = np.bincount(batch.features, terms, n_features).astype(np.float32)
        grad_sq_sum += gradient**2
        weights -= _LEARNING_RATE * gradient / (np.sqrt(grad_sq_sum) + _DAMPING)
        bias_grad_sq_sum += errors.sum() ** 2
        bias -= _LEARNING_RATE * errors.sum() / (np.sqrt(bias_grad_sq_sum) + _DAMPING)
    return weights, bias


def platt_scaling(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the slope and intercept that map held-out margins to probabilities (Platt, 1999)."""
    n_pos, n_neg = labels.sum(), (~labels).sum()
    targets = np.where(labels, (n_pos + 1) / (n_pos + 2), 1 / (n_neg + 2))
    design = np.column_stack([margins, np.ones(len(margins))])
    coef = np.zeros(2)
    for _ in range(100):
        probs = sigmoid(design @ coef)
        hessian = design.T * (probs * (1 - probs)) @ design + 1e-3 * np.eye(2)
        coef -= 0.5 * np.linalg.solve(
            hessian, design.T @ (probs - targets) + 1e-3 * coef
        )
    return float(coef[0]), float(coef[1])


def fit_calibrated(
    rows: SparseRows, labels: np.ndarray, calibration_mask: np.ndarray, n_features: int
) -> tuple[np.ndarray, float]:
    """Fit logistic regression weights and a bias, calibrated on the rows in ``calibration_mask``.

    Trains one model per cross-validation fold, fits Platt scaling on the out-of-fold margins, and
    returns the rescaled average of the models. If either class has fewer than two rows, nothing can
    be held out, so the model predicts the smoothed positive rate.
    """
    n_pos = int(labels.sum())
    n_neg = int((~labels).sum())
    if min(n_pos, n_neg) < 2:
        return np.zeros(n_features, np.float32), float(
            np.log((n_pos + 1) / (n_neg + 1))
        )

    folds = np.argsort(np.argsort(labels, kind="stable")) % _N_FOLDS
    margins, models = np.zeros(len(labels)), []
    for fold in range(_N_FOLDS):
        weights, bias = _fit_adagrad(
            rows, labels, np.flatnonzero(folds != fold), n_features
        )
        margins[folds == fold] = (
            rows.take(np.flatnonzero(folds == fold)).dot(weights) + bias
        )
        models.append((weights, bias))

    if min(labels[calibration_mask].sum(), (~labels[calibration_mask]).sum()) < 2:
        calibration_mask = np.ones_like(calibration_mask)
    slope, intercept = platt_scaling(
        margins[calibration_mask], labels[calibration_mask]
    )
    weights, bias = (np.mean(params, axis=0) for params in zip(*models, strict=True))
    return slope * weights, float(slope * bias + intercept)
