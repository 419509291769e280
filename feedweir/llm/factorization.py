"""A second-order factorization machine (Rendle, 2010) for binary features."""

from dataclasses import dataclass

import numpy as np

_BATCH_SIZE = 128
_TRAINING_STEPS = 1500
# Learning rates for the bias, weights and factors, respectively.
_LEARNING_RATES = (0.03, 0.03, 0.006)
_FACTOR_INIT_SCALE = 0.02


@dataclass(frozen=True)
class FactorizationMachine:
    """A model with a linear weight per feature and a factor dot product per feature pair."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each row of a binary feature matrix."""
        factor_sums = features @ self.factors
        linear_weights = self.weights - 0.5 * np.square(self.factors).sum(axis=1)
        logits = (
            self.bias
            + features @ linear_weights
            + 0.5 * np.square(factor_sums).sum(axis=1)
        )
        return np.exp(-np.logaddexp(0, -logits))


def fit_factorization_machine(
    packed_features: np.ndarray,
    labels: np.ndarray,
    feature_scales: np.ndarray,
    rank: int,
    weight_penalty: float = 0.15,
    factor_penalty: float = 40.0,
) -> FactorizationMachine:
    """Minimise the logistic loss with Adam. ``packed_features`` has one bit-packed row per example.

    Weights have an L1 penalty and factors an L2 penalty, in units of one example's loss. Features
    that are more predictive on their own (larger ``feature_scales``) learn faster and are penalised
    less (Wang and Manning, 2012), which keeps the many noisy features of long texts from adding up.
    """
    rng = np.random.default_rng(0)
    n_features = len(feature_scales)
    scale = feature_scales.astype(np.float32)
    bias = np.float32(
        [np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5))]
    )
    weights = np.zeros(n_features, np.float32)
    factors = rng.normal(0, _FACTOR_INIT_SCALE, (n_features, rank)).astype(np.float32)
    adam_state = [
        (param, np.zeros_like(param), np.zeros_like(param))
        for param in (bias, weights, factors)
    ]

    for step in range(1, _TRAINING_STEPS + 1):
        batch = rng.integers(len(labels), size=_BATCH_SIZE)
        features = np.unpackbits(
            packed_features[batch], axis=1, count=n_features
        ).astype(np.float32)
        model = FactorizationMachine(bias[0], scale * weights, factors)
        errors = (model.probabilities(features) - labels[batch]).astype(
            np.float32
        ) / _BATCH_SIZE
        weight_grad = errors @ features
        factor_grad = (
            features.T @ (errors[:, None] * (features @ factors))
            - weight_grad[:, None] * factors
        )
        gradients = (
            errors.sum(keepdims=True),
            scale * weight_grad + weight_penalty / len(labels) * np.sign(weights),
            factor_grad + factor_penalty / len(labels) * factors,
        )
        lr_scale = (
            (1 - step / _TRAINING_STEPS) * np.sqrt(1 - 0.999**step) / (1 - 0.9**step)
        )
        for (param, moment1, moment2), gradient, lr in zip(
            adam_state, gradients, _LEARNING_RATES
        ):
            moment1 += 0.1 * (gradient - moment1)
            moment2 += 0.001 * (np.square(gradient) - moment2)
            param -= lr_scale * lr * moment1 / (np.sqrt(moment2) + 1e-8)
    return FactorizationMachine(
        float(bias[0]), feature_scales * weights, factors.astype(float)
    )
