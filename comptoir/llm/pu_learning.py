"""Positive-unlabelled (PU) learning of a linear classifier with the non-negative risk estimator (Kiryo et al., 2017).

Unlabelled data is a mix of both classes. Given the positive class ``prior``, the loss contributed by unlabelled
positives can be subtracted, which estimates the risk on negatives without any negative labels::

    risk = prior * R+(positives) + max(0, R-(unlabelled) - prior * R-(positives))

The true risk cannot be negative. A negative estimate means the model is overfitting the positives, so that
step performs gradient ascent on the negative-class risk instead.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from comptoir.llm.arrays import RaggedArray


@dataclass(frozen=True)
class LinearModel:
    """A linear classifier with one weight per binary feature."""

    weights: np.ndarray
    bias: float

    def scores(self, examples: RaggedArray) -> np.ndarray:
        """Return a score from 0 to 1 for each row of feature indices; 0.5 or above is classified as positive."""
        margins = examples.holding(self.weights[examples.values]).sums() + self.bias
        return 0.5 + 0.5 * np.tanh(margins / 2)


def fit_positive_unlabelled(
    positives: RaggedArray,
    unlabelled: RaggedArray,
    num_features: int,
    prior: float,
    *,
    steps: int = 400,
    learning_rate: float = 0.1,
    dropout: float = 0.5,
    weight_decay: float = 0.01,
) -> LinearModel:
    """Minimise the non-negative risk under the sigmoid loss with Adam. Training is deterministic.

    Weights are constrained to be non-negative, so padding an example with benign content cannot lower its score.
    Each step drops a ``dropout`` fraction of the features to prevent co-adaptation. If there are no features,
    positives or unlabelled examples, or ``prior`` is zero, the model classifies every example as negative.
    """
    if not (num_features and len(positives) and len(unlabelled) and prior):
        return LinearModel(np.zeros(num_features), -5.0)
    examples = RaggedArray.concatenate([positives, unlabelled])
    is_positive = np.arange(len(examples)) < len(positives)
    pos_loss_weights = np.where(is_positive, prior / len(positives), 0)
    neg_loss_weights = np.where(is_positive, 0, 1 / len(unlabelled)) - pos_loss_weights

    rng = np.random.default_rng(0)
    parameters, momentum, variance = np.zeros((3, num_features + 1))
    weights = parameters[:-1]
    for step in range(1, steps + 1):
        masked_examples = examples.where(rng.random(len(examples.values)) >= dropout)
        scores = LinearModel(weights, parameters[-1]).scores(masked_examples)
        negative_risk = neg_loss_weights @ scores
        margin_grads = (
            (
                neg_loss_weights - pos_loss_weights
                if negative_risk >= 0
                else -neg_loss_weights
            )
            * scores
            * (1 - scores)
        )
        weight_grads = np.bincount(
            masked_examples.values,
            np.repeat(margin_grads, masked_examples.lengths),
            num_features,
        )
        gradient = np.append(
            weight_grads + weight_decay / len(unlabelled) * weights, margin_grads.sum()
        )
        momentum += 0.1 * (gradient - momentum)
        variance += 0.001 * (gradient**2 - variance)
        parameters -= (
            learning_rate
            * momentum
            / (1 - 0.9**step)
            / (np.sqrt(variance / (1 - 0.999**step)) + 1e-12)
        )
        np.maximum(weights, 0, out=weights)
    return LinearModel(weights, float(parameters[-1]))
