"""A small neural network with one hidden layer that outputs calibrated probabilities."""

from dataclasses import dataclass, replace

import numpy as np

_STEPS, _BATCH = 1500, 256
_RATE, _DECAY = 0.01, 0.003
# Every nth row is held out from training and used for temperature scaling.
_CALIBRATION_STRIDE = 5
_TEMPERATURES = np.geomspace(0.25, 4, 161)


@dataclass(frozen=True)
class Network:
    """An MLP with standardised inputs, one ReLU hidden layer and a single sigmoid output."""

    centre: np.ndarray
    scale: np.ndarray
    # Hidden layer weights and biases, followed by output layer weights and bias.
    weights: tuple[np.ndarray, ...]
    temperature: float = 1.0

    @classmethod
    def fit(
        cls, inputs: np.ndarray, targets: np.ndarray, n_hidden: int, seed: int
    ) -> "Network":
        """Train with Adam and calibrate on a holdout set. Rows must be in random order.

        Targets must be between 0 and 1. With empty input, the model always predicts 0.5.
        """
        rng = np.random.default_rng(seed)
        n_features = inputs.shape[1]
        hidden_weights = rng.normal(0, n_features**-0.5, (n_features, n_hidden))
        weights = (hidden_weights, np.zeros(n_hidden), np.zeros(n_hidden), np.zeros(1))
        if not len(inputs):
            return cls(np.zeros(n_features), np.ones(n_features), weights)
        network = cls(inputs.mean(axis=0), inputs.std(axis=0) + 1e-6, weights)
        is_holdout = np.arange(1, len(inputs) + 1) % _CALIBRATION_STRIDE == 0
        network._descend(inputs[~is_holdout], targets[~is_holdout], rng)
        temperature = _fit_temperature(
            network.logits(inputs[is_holdout]), targets[is_holdout]
        )
        return replace(network, temperature=temperature)

    def logits(self, inputs: np.ndarray) -> np.ndarray:
        return self._layers(inputs)[-1]

    def probabilities(self, inputs: np.ndarray) -> np.ndarray:
        return _sigmoid(self.logits(inputs) / self.temperature)

    def gradients(
        self, inputs: np.ndarray, targets: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return gradients of the mean cross-entropy plus an L2 penalty, in `weights` order."""
        hidden_weights, _, output_weights, _ = self.weights
        standardised, activations, logits = self._layers(inputs)
        output_grad = (_sigmoid(logits) - targets) / len(targets)
        hidden_grad = np.outer(output_grad, output_weights) * (activations > 0)
        return (
            standardised.T @ hidden_grad + _DECAY * hidden_weights,
            hidden_grad.sum(axis=0),
            activations.T @ output_grad + _DECAY * output_weights,
            output_grad.sum(keepdims=True),
        )

    def _layers(self, inputs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        hidden_weights, hidden_bias, output_weights, output_bias = self.weights
        standardised = (inputs - self.centre) / self.scale
        activations = np.maximum(standardised @ hidden_weights + hidden_bias, 0)
        return standardised, activations, activations @ output_weights + output_bias

    def _descend(
        self, inputs: np.ndarray, targets: np.ndarray, rng: np.random.Generator
    ) -> None:
        first_moments = [np.zeros_like(weights) for weights in self.weights]
        second_moments = [np.zeros_like(weights) for weights in self.weights]
        for step in range(1, _STEPS + 1):
            batch = rng.integers(len(inputs), size=_BATCH)
            step_size = (
                _RATE * (1 - step / _STEPS) * np.sqrt(1 - 0.999**step) / (1 - 0.9**step)
            )
            gradients = self.gradients(inputs[batch], targets[batch])
            for weights, gradient, first_moment, second_moment in zip(
                self.weights, gradients, first_moments, second_moments, strict=True
            ):
                first_moment += 0.1 * (gradient - first_moment)
                second_moment += 0.001 * (gradient**2 - second_moment)
                weights -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _fit_temperature(logits: np.ndarray, targets: np.ndarray) -> float:
    """Grid-search the MAP temperature, using a prior that keeps it near 1 for small samples."""
    scaled = logits / _TEMPERATURES[:, None]
    losses = (np.logaddexp(0, scaled) - targets * scaled).sum(axis=1)
    return float(_TEMPERATURES[np.argmin(losses + 2 * np.log(_TEMPERATURES) ** 2)])
