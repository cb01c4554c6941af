"""Sparse text features and logistic regression for samples that fit in memory."""

from array import array
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from bizhours.llm.arrays import mix64
from bizhours.llm.words import ALPHANUMERIC_TABLE, Words

NUM_FEATURES = 1 << 20
_PREFIX_BYTES = (5, 7)
_ENTRIES_PER_BLOCK = 1 << 20
_PENALTY = 0.1
_TOLERANCE = 1e-5


@dataclass(frozen=True)
class Sparse:
    """A `height` x `NUM_FEATURES` sparse matrix in coordinate (COO) format, sorted by row."""

    height: int
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @classmethod
    def stacked(cls, matrices: Iterable["Sparse"]) -> "Sparse":
        """Stack matrices vertically, holding only one input in memory at a time."""
        height = 0
        buffers = (array("i"), array("i"), array("f"))
        for matrix in matrices:
            for buffer, entries in zip(
                buffers, (matrix.rows + height, matrix.columns, matrix.values)
            ):
                buffer.frombytes(entries.tobytes())
            height += matrix.height
        return cls(height, *map(np.asarray, buffers))

    def only(self, entries: np.ndarray | slice) -> "Sparse":
        return Sparse(
            self.height, self.rows[entries], self.columns[entries], self.values[entries]
        )

    def column_counts(self, row_mask: np.ndarray) -> np.ndarray:
        """Count the non-zero entries per column in the rows selected by `row_mask`."""
        return sum(
            np.bincount(b.columns[row_mask[b.rows]], minlength=NUM_FEATURES)
            for b in self._blocks()
        )

    def __matmul__(self, weights: np.ndarray) -> np.ndarray:
        products = ((b.rows, b.values * weights[b.columns]) for b in self._blocks())
        return sum(np.bincount(rows, terms, self.height) for rows, terms in products)

    def _blocks(self) -> Iterator["Sparse"]:
        for start in range(0, len(self.rows) or 1, _ENTRIES_PER_BLOCK):
            yield self.only(slice(start, start + _ENTRIES_PER_BLOCK))


def extract_text_features(
    texts: pa.Array, feature_mask: np.ndarray | None = None
) -> Sparse:
    """Compute log-scaled term frequencies of hashed words and prefixes, which approximate stems.

    If given, `feature_mask` selects the columns to compute.
    """
    words = Words(texts, ALPHANUMERIC_TABLE)
    flat_indices = [
        words.owners * NUM_FEATURES + (words.hashes() % NUM_FEATURES).view(np.int64)
    ]
    for prefix_len in _PREFIX_BYTES:
        columns = (mix64(words.prefixes(prefix_len)) % NUM_FEATURES).view(np.int64)
        flat_indices.append(
            (words.owners * NUM_FEATURES + columns)[words.lengths >= prefix_len]
        )
    flat_indices = np.concatenate(flat_indices)
    if feature_mask is not None:
        flat_indices = flat_indices[feature_mask[flat_indices % NUM_FEATURES]]
    flat_indices, counts = np.unique(flat_indices, return_counts=True)
    rows, columns = (
        part.astype(np.int32) for part in np.divmod(flat_indices, NUM_FEATURES)
    )
    # Smooth the length by 100 words so a single occurrence in a short text is not overweighted.
    frequencies = 100 * counts / (words.counts[rows] + 100)
    return Sparse(len(texts), rows, columns, np.log1p(frequencies).astype(np.float32))


@dataclass(frozen=True)
class LogisticModel:
    """Logistic regression with weights for the selected sparse `columns`, then all dense features."""

    columns: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        sparse: Sparse,
        dense: np.ndarray,
        labels: np.ndarray,
        sample_weights: np.ndarray,
    ) -> "LogisticModel":
        """Minimise the weighted, L2-regularised log loss. Rows with zero sample weight are ignored.

        Every sparse column present in the remaining rows gets a coefficient. Columns with a larger
        absolute log-count ratio are regularised less (Wang and Manning, 2012).
        """
        class_masks = (labels & (sample_weights > 0), ~labels & (sample_weights > 0))
        doc_freqs = [sparse.column_counts(mask) for mask in class_masks]
        positive_rate = (class_masks[0].sum() + 1) / ((sample_weights > 0).sum() + 2)
        log_ratio = np.log(
            (doc_freqs[0] / positive_rate + 2)
            / (doc_freqs[1] / (1 - positive_rate) + 2)
        )
        columns = np.flatnonzero(doc_freqs[0] + doc_freqs[1])

        column_to_index = np.full(NUM_FEATURES, -1)
        column_to_index[columns] = np.arange(len(columns))
        entry_mask = (sample_weights > 0)[sparse.rows]
        rows, lengths = np.unique(sparse.rows[entry_mask], return_counts=True)
        indices = column_to_index[sparse.columns[entry_mask]]
        row_starts = np.cumsum(lengths) - lengths
        scaled_values = sparse.values[entry_mask] * log_ratio[columns][indices]

        def matvec(weights):
            sums = dense @ weights[len(columns) :]
            sums[rows] += np.add.reduceat(weights[indices] * scaled_values, row_starts)
            return sums

        def rmatvec(residuals):
            sums = np.bincount(
                indices,
                np.repeat(residuals[rows], lengths) * scaled_values,
                len(columns),
            )
            return np.append(sums, residuals @ dense)

        weights = _fit_newton_cg(matvec, rmatvec, labels, sample_weights)
        weights[: len(columns)] *= log_ratio[columns]
        return cls(columns, weights)

    def probabilities(self, sparse: Sparse, dense: np.ndarray) -> np.ndarray:
        weights = np.zeros(NUM_FEATURES)
        weights[self.columns] = self.weights[: len(self.columns)]
        return _sigmoid(sparse @ weights + dense @ self.weights[len(self.columns) :])


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _dot(a: np.ndarray, b: np.ndarray) -> float:
    # For long vectors, `@` uses a thread per core, and that overhead exceeds the cost of the sum.
    return np.einsum("i,i", a, b)


def _fit_newton_cg(
    matvec: Callable, rmatvec: Callable, labels: np.ndarray, sample_weights: np.ndarray
):
    """Fit weights using Newton-CG with backtracking line search until the loss converges."""

    def compute_loss(weights, logits):
        losses = np.logaddexp(0, np.where(labels, -1, 1) * logits)
        return _dot(sample_weights, losses) + _PENALTY * _dot(weights, weights) / 2

    weights, logits = np.zeros(len(rmatvec(sample_weights))), np.zeros(
        len(sample_weights)
    )
    while True:
        predicted = _sigmoid(logits)
        curvature = sample_weights * predicted * (1 - predicted)
        residual = direction = (
            rmatvec(sample_weights * (labels - predicted)) - _PENALTY * weights
        )
        step = np.zeros_like(weights)
        cg_tolerance = _dot(residual, residual) / 100
        while (squared_norm := _dot(residual, residual)) > cg_tolerance:
            hessian_product = (
                rmatvec(curvature * matvec(direction)) + _PENALTY * direction
            )
            alpha = squared_norm / _dot(direction, hessian_product)
            step = step + alpha * direction
            residual = residual - alpha * hessian_product
            direction = residual + _dot(residual, residual) / squared_norm * direction

        prev_loss = compute_loss(weights, logits)
        logit_delta = matvec(step)
        while (
            new_loss := compute_loss(weights + step, logits + logit_delta)
        ) > prev_loss:
            step, logit_delta = step / 2, logit_delta / 2
        weights, logits = weights + step, logits + logit_delta
        if prev_loss - new_loss <= _TOLERANCE * prev_loss:
            return weights
