"""A sparse factorization machine for binary features.

Based on Rendle, "Factorization Machines" (ICDM 2010). Each feature has a weight and a short latent
factor vector, and each pair of active features adds the dot product of its vectors to the log odds.
L1 and group lasso regularization set most weights and vectors to exactly zero, which prevents the
thousands of benign words in a long text from adding up to a high score.
"""

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. Both penalties are scaled by 1 / sqrt(number of examples)."""

    rank: int = 8
    steps: int = 800
    batch_rows: int = 256
    learning_rate: float = 0.2
    factor_rate: float = 0.02
    weight_penalty: float = 0.1
    factor_penalty: float = 0.4
    seed: int = 0


@dataclass(frozen=True)
class FactorizationMachine:
    """Models log odds as `bias` plus active features' `weights` and pairwise `factors` terms."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def probabilities(
        self, num_examples: int, example_ids: np.ndarray, feature_ids: np.ndarray
    ) -> np.ndarray:
        """Predict each example's probability from the distinct active (example, feature) pairs."""

        def sum_by_example(values: np.ndarray) -> np.ndarray:
            return np.bincount(example_ids, values[feature_ids], minlength=num_examples)

        linear = sum_by_example(self.weights - (self.factors**2).sum(axis=1) / 2)
        return _sigmoid(
            self.bias + linear + sum(sum_by_example(f) ** 2 for f in self.factors.T) / 2
        )

    def pruned(self) -> tuple[np.ndarray, "FactorizationMachine"]:
        """Return the indices of features with nonzero parameters, and a model limited to them."""
        nonzero = np.flatnonzero((self.weights != 0) | self.factors.any(axis=1))
        return nonzero, FactorizationMachine(
            self.bias, self.weights[nonzero], self.factors[nonzero]
        )


def fit_factorization_machine(
    bitmaps: np.ndarray,
    labels: np.ndarray,
    penalty_scales: np.ndarray,
    config: TrainingConfig,
) -> FactorizationMachine:
    """Minimize log loss with proximal Adam on class-balanced mini-batches.

    `bitmaps` has one row of packed feature bits per example, and `labels` must contain both
    classes. `penalty_scales` multiplies the L1 penalty on each feature's weight.
    """
    rng = np.random.default_rng(config.seed)
    class_indices = [np.flatnonzero(labels == label) for label in (0, 1)]
    factors = rng.normal(0, 0.01, (len(penalty_scales), config.rank))
    bias, weights, factors = map(
        _Adam, (np.zeros((1, 1)), np.zeros((len(penalty_scales), 1)), factors)
    )
    reg_scale = len(labels) ** -0.5
    for step in range(config.steps):
        rows = np.concatenate(
            [rng.choice(indices, config.batch_rows // 2) for indices in class_indices]
        )
        features = np.unpackbits(
            bitmaps[rows], axis=1, count=len(penalty_scales)
        ).astype(np.float32)
        linear_coefs = weights.value - (factors.value**2).sum(axis=1, keepdims=True) / 2
        linear, factor_sums = np.hsplit(
            features @ np.hstack([linear_coefs, factors.value]), [1]
        )
        log_odds = bias.value + linear + (factor_sums**2).sum(axis=1, keepdims=True) / 2
        errors = (_sigmoid(log_odds) - labels[rows, None].astype(np.float32)) / len(
            rows
        )
        weight_grad, interaction_grad = np.hsplit(
            features.T @ np.hstack([errors, errors * factor_sums]), [1]
        )

        lr_decay = 1 - step / config.steps
        # Factors get no gradient once they are zero, so their penalty is warmed up gradually.
        penalty_warmup = min(2 * step / config.steps, 1)
        learning_rate = config.learning_rate * lr_decay
        bias.step(errors.sum(keepdims=True), learning_rate, 0)
        weights.step(
            weight_grad,
            learning_rate,
            config.weight_penalty * reg_scale * penalty_scales[:, None],
        )
        factors.step(
            interaction_grad - weight_grad * factors.value,
            config.factor_rate * lr_decay,
            config.factor_penalty * reg_scale * penalty_warmup,
        )
    return FactorizationMachine(
        bias.value.item(),
        weights.value[:, 0].astype(float),
        factors.value.astype(float),
    )


class _Adam:
    """Proximal Adam optimizer for a parameter matrix, with a group lasso penalty on each row."""

    def __init__(self, value: np.ndarray):
        self.value = value.astype(np.float32)
        self._mean = 0.0
        self._square = 0.0
        self._steps = 0

    def step(
        self, gradient: np.ndarray, learning_rate: float, penalty: float | np.ndarray
    ) -> None:
        self._steps += 1
        self._mean = 0.9 * self._mean + 0.1 * gradient
        self._square = 0.99 * self._square + 0.01 * (gradient**2).mean(
            axis=1, keepdims=True
        )
        step_size = learning_rate / (
            np.sqrt(self._square / (1 - 0.99**self._steps)) + 1e-4
        )
        self.value -= step_size * self._mean / (1 - 0.9**self._steps)
        row_norms = np.linalg.norm(self.value, axis=1, keepdims=True)
        self.value *= np.maximum(
            1 - step_size * penalty / np.maximum(row_norms, 1e-12), 0
        )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(log_odds, -30, 30)))
