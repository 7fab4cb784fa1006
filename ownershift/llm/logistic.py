"""Multinomial logistic regression on bags of hashed features, with calibrated probabilities."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from ownershift.llm.arrays import lengths_to_offsets

_EPOCHS = 8
_BATCH_SIZE = 64
_LEARNING_RATE = 0.3
_WEIGHT_DECAY = 1e-3
_HELD_OUT_EVERY = 5
_TEMPERATURES = np.geomspace(0.5, 4, 19)


def softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _logits(weights: np.ndarray, bags: Sequence[np.ndarray]) -> np.ndarray:
    starts = lengths_to_offsets(np.array([len(bag) for bag in bags]))[:-1]
    return np.add.reduceat(weights[np.concatenate(bags)], starts)


def fit_logistic(
    bags: Sequence[np.ndarray], labels: np.ndarray, features: int, classes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Fit the model with AdaGrad and return the ``(features, classes)`` weight matrix and the bias.

    A bag's logits are the sum of its features' weight rows plus the bias. A fifth of the examples
    is held out for temperature scaling: the weights are divided by the temperature that maximizes
    the held-out likelihood (Guo et al., ICML 2017).
    """
    bags = [np.append(bag, features) for bag in bags]
    weights = np.zeros((features + 1, classes), np.float32)
    squared_grad_sum = np.full_like(weights, 1.0)
    rng = np.random.default_rng(0)
    held_out, training = np.split(
        rng.permutation(len(bags)), [len(bags) // _HELD_OUT_EVERY]
    )
    for _ in range(_EPOCHS):
        for batch in np.array_split(
            rng.permutation(training), len(training) // _BATCH_SIZE + 1
        ):
            batch_bags = [bags[i] for i in batch]
            errors = softmax(_logits(weights, batch_bags))
            errors[np.arange(len(batch)), labels[batch]] -= 1
            flat_features = np.concatenate(batch_bags)
            order = np.argsort(flat_features, kind="stable")
            feature_ids, starts = np.unique(flat_features[order], return_index=True)
            example_ids = np.repeat(
                np.arange(len(batch)), [len(bag) for bag in batch_bags]
            )
            grad = (
                np.add.reduceat(errors[example_ids[order]], starts)
                + _WEIGHT_DECAY * weights[feature_ids]
            )
            squared_grad_sum[feature_ids] += grad**2
            weights[feature_ids] -= (
                _LEARNING_RATE * grad / np.sqrt(squared_grad_sum[feature_ids])
            )

    logits = _logits(weights, [bags[i] for i in held_out]).astype(np.float64)

    def log_likelihood(temperature: float) -> float:
        label_probs = softmax(logits / temperature)[
            np.arange(len(held_out)), labels[held_out]
        ]
        return np.log(label_probs + 1e-12).sum()

    weights /= max(_TEMPERATURES, key=log_likelihood)
    return weights[:-1], weights[-1]
