"""Multiclass linear support vector machines for sparse vectors."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np

# (indices, values) of the nonzero entries. Indices must be unique.
SparseVector = tuple[np.ndarray, np.ndarray]

_COST = 4.0
_MAX_EPOCHS = 12
_TOLERANCE = 0.1


def _fit(
    vectors: Sequence[SparseVector], targets: Sequence[int], num_features: int
) -> np.ndarray:
    """Minimise the squared hinge loss by dual coordinate descent (Hsieh et al., ICML 2008).

    There is no bias term, so a vector that resembles neither class gets a margin near zero.
    """
    weights = np.zeros(num_features, np.float32)
    duals = [0.0] * len(vectors)
    ridge = 0.5 / _COST
    hessian_diag = [float(values @ values) + ridge for _, values in vectors]
    shuffle = np.random.default_rng(0).permutation
    for _ in range(_MAX_EPOCHS):
        max_step = 0.0
        for i in shuffle(len(vectors)).tolist():
            indices, values = vectors[i]
            gradient = (
                targets[i] * float(weights.take(indices) @ values)
                - 1
                + ridge * duals[i]
            )
            step = max(-gradient / hessian_diag[i], -duals[i])
            if step:
                duals[i] += step
                weights[indices] += step * targets[i] * values
                max_step = max(max_step, abs(step))
        if max_step < _TOLERANCE:
            break
    return weights


@dataclass(frozen=True)
class OneVersusOne:
    """One-vs-one SVM. Each ``weights`` column scores a class pair, with the first as positive."""

    classes: list[str]
    weights: np.ndarray

    @classmethod
    def fit(
        cls, vectors: Sequence[SparseVector], labels: Sequence[str], num_features: int
    ) -> OneVersusOne:
        classes = sorted(set(labels))
        pairs = list(combinations(classes, 2))
        weights = np.zeros((num_features, len(pairs)), np.float32)
        for column, pair in enumerate(pairs):
            sample_indices = [i for i, label in enumerate(labels) if label in pair]
            targets = [1 if labels[i] == pair[0] else -1 for i in sample_indices]
            weights[:, column] = _fit(
                [vectors[i] for i in sample_indices], targets, num_features
            )
        return cls(classes, weights)

    def predict(self, vector: SparseVector) -> tuple[str, float]:
        """Return the class with the largest minimum pairwise margin, and that margin.

        Ties resolve to the first class.
        """
        indices, values = vector
        min_margins = dict.fromkeys(self.classes, np.inf)
        margins = (values @ self.weights.take(indices, axis=0)).tolist()
        for (first, second), margin in zip(combinations(self.classes, 2), margins):
            min_margins[first], min_margins[second] = min(
                min_margins[first], margin
            ), min(min_margins[second], -margin)
        return max(min_margins.items(), key=lambda entry: entry[1])


@dataclass(frozen=True)
class OneVersusRest:
    """One-vs-rest SVM. Column ``n`` of ``weights`` scores class ``n`` as the positive class."""

    classes: list[str]
    weights: np.ndarray

    @classmethod
    def fit(
        cls, vectors: Sequence[SparseVector], labels: Sequence[str], num_features: int
    ) -> OneVersusRest:
        classes = sorted(set(labels))
        weights = np.zeros((num_features, len(classes)), np.float32)
        for column, positive_class in enumerate(classes):
            weights[:, column] = _fit(
                vectors,
                [1 if label == positive_class else -1 for label in labels],
                num_features,
            )
        return cls(classes, weights)

    def predict(self, vector: SparseVector) -> tuple[str, float]:
        """Return the top-scoring class and its margin. Ties resolve to the first class."""
        indices, values = vector
        margins = values @ self.weights.take(indices, axis=0)
        return self.classes[margins.argmax()], float(margins.max())
