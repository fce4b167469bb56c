"""A two-layer MLP for binary classification, calibrated with temperature scaling."""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np

from chaincrew.llm.calibration import fit_temperature, sigmoid

HIDDEN_UNITS = 32
TRAINING_STEPS = 4000
BATCH_SIZE = 96
LEARNING_RATE = 0.01
WEIGHT_DECAY = 0.05
CALIBRATION_SPLIT_DIVISOR = 5
MIN_FEATURE_SCALE = 1e-3


@dataclass(frozen=True)
class MlpClassifier:
    """A binary classifier with standardized inputs, one ReLU hidden layer and a single output."""

    center: np.ndarray
    scale: np.ndarray
    hidden_weights: np.ndarray
    hidden_bias: np.ndarray
    output_weights: np.ndarray
    output_bias: np.ndarray
    temperature: float = 1.0

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return sigmoid(self.log_odds(features) / self.temperature)

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        return self._layers(features)[-1]

    def parameters(self) -> list[np.ndarray]:
        return [
            self.hidden_weights,
            self.hidden_bias,
            self.output_weights,
            self.output_bias,
        ]

    def gradients(self, features: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Return the gradients of the mean log loss, in the same order as `parameters`."""
        inputs, hidden, log_odds = self._layers(features)
        output_grad = (sigmoid(log_odds) - labels) / len(labels)
        hidden_grad = np.outer(output_grad, self.output_weights) * (hidden > 0)
        return [
            inputs.T @ hidden_grad,
            hidden_grad.sum(axis=0),
            output_grad @ hidden,
            output_grad.sum(),
        ]

    def _layers(
        self, features: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        inputs = (features - self.center) / self.scale
        hidden = np.maximum(inputs @ self.hidden_weights + self.hidden_bias, 0)
        return inputs, hidden, hidden @ self.output_weights + self.output_bias


def fit_mlp(features: np.ndarray, labels: np.ndarray, seed: int = 0) -> MlpClassifier:
    """Train on a stratified 80% split and fit the temperature on the held-out rows.

    If either class is missing, the model predicts the smoothed positive rate for every row.
    """
    rng = np.random.default_rng(seed)
    n_features = features.shape[1]
    n_positive = labels.sum()
    model = MlpClassifier(
        center=np.zeros(n_features),
        scale=np.ones(n_features),
        hidden_weights=rng.normal(
            scale=n_features**-0.5, size=(n_features, HIDDEN_UNITS)
        ),
        hidden_bias=np.zeros(HIDDEN_UNITS),
        output_weights=np.zeros(HIDDEN_UNITS),
        output_bias=np.log([(n_positive + 1) / (len(labels) - n_positive + 1)]),
    )
    if not 0 < n_positive < len(labels):
        return model
    rank_in_class = np.where(labels, np.cumsum(labels), np.cumsum(1 - labels))
    is_held_out = rank_in_class % CALIBRATION_SPLIT_DIVISOR == 0
    scale = np.maximum(features.std(axis=0, dtype=np.float64), MIN_FEATURE_SCALE)
    model = replace(model, center=features.mean(axis=0, dtype=np.float64), scale=scale)
    _train(model, features[~is_held_out], labels[~is_held_out], rng)
    temperature = fit_temperature(
        model.log_odds(features[is_held_out]), labels[is_held_out]
    )
    return replace(model, temperature=temperature)


def _train(
    model: MlpClassifier,
    features: np.ndarray,
    labels: np.ndarray,
    rng: np.random.Generator,
) -> None:
    """Train the model in place with AdamW, decaying the learning rate linearly to zero."""
    parameters = model.parameters()
    first_moments, second_moments = (
        [np.zeros_like(param) for param in parameters] for _ in range(2)
    )
    for step in range(1, TRAINING_STEPS + 1):
        batch_indices = rng.integers(len(labels), size=BATCH_SIZE)
        learning_rate = LEARNING_RATE * (1 - step / TRAINING_STEPS)
        gradients = model.gradients(features[batch_indices], labels[batch_indices])
        for param, grad, exp_avg, exp_avg_sq in zip(
            parameters, gradients, first_moments, second_moments
        ):
            exp_avg += 0.1 * (grad - exp_avg)
            exp_avg_sq += 0.001 * (grad**2 - exp_avg_sq)
            update = (
                exp_avg
                / (1 - 0.9**step)
                / (np.sqrt(exp_avg_sq / (1 - 0.999**step)) + 1e-8)
            )
            param -= learning_rate * (update + WEIGHT_DECAY * param)
