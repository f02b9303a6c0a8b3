"""A gated-attention network over bags of instances (Ilse et al., "Attention-based Deep Multiple Instance Learning").

Each instance is encoded by one hidden layer. A sigmoid-gated tanh layer computes its attention weight within the
bag, and the weighted mean of the encodings is classified. Labels exist only at the bag level.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

# The last row of each weight matrix holds the layer's bias.
Weights = dict[str, np.ndarray]

_ENCODING_UNITS, _ATTENTION_UNITS = 32, 16
_STEPS, _BAGS_PER_STEP = 1200, 48
_LEARNING_RATE, _WEIGHT_DECAY = 0.01, 1e-4
_MEAN_MEMORY, _SQUARE_MEMORY = 0.9, 0.999


class Activations(NamedTuple):
    """Forward-pass outputs. The first four fields have one row per instance; the last two have one row per bag."""

    encodings: np.ndarray
    contents: np.ndarray
    gates: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    probabilities: np.ndarray


def init_weights(num_features: int, prior: float, seed: int = 0) -> Weights:
    """Initialise the weights so that the network predicts probability ``prior`` for every bag."""
    rng = np.random.default_rng(seed)
    shapes = {
        "encoder": (num_features, _ENCODING_UNITS),
        "content": (_ENCODING_UNITS, _ATTENTION_UNITS),
        "gate": (_ENCODING_UNITS, _ATTENTION_UNITS),
        "attention": (_ATTENTION_UNITS, 1),
    }
    weights = {
        name: rng.normal(0, fan_in**-0.5, (fan_in + 1, fan_out))
        for name, (fan_in, fan_out) in shapes.items()
    }
    weights["classifier"] = np.zeros((_ENCODING_UNITS + 1, 1))
    weights["classifier"][-1] = np.log(prior / (1 - prior))
    return weights


def forward(
    weights: Weights, instances: np.ndarray, bag_sizes: Sequence[int]
) -> Activations:
    """Run a forward pass over instances concatenated in bag order. Bags must be non-empty."""
    bag_offsets = np.cumsum(bag_sizes) - bag_sizes
    encodings = np.tanh(_apply_linear_layer(instances, weights["encoder"]))
    contents = np.tanh(_apply_linear_layer(encodings, weights["content"]))
    gates = _sigmoid(_apply_linear_layer(encodings, weights["gate"]))
    scores = _apply_linear_layer(contents * gates, weights["attention"])
    attention = np.exp(
        scores - np.maximum.reduceat(scores, bag_offsets).repeat(bag_sizes, axis=0)
    )
    attention /= np.add.reduceat(attention, bag_offsets).repeat(bag_sizes, axis=0)
    pooled = np.add.reduceat(attention * encodings, bag_offsets)
    return Activations(
        encodings,
        contents,
        gates,
        attention,
        pooled,
        _sigmoid(_apply_linear_layer(pooled, weights["classifier"])),
    )


def compute_gradients(
    weights: Weights,
    instances: np.ndarray,
    bag_sizes: Sequence[int],
    labels: np.ndarray,
) -> Weights:
    """Backpropagate the mean cross-entropy loss over bags and return the gradient for each layer."""
    encodings, contents, gates, attention, pooled, probabilities = forward(
        weights, instances, bag_sizes
    )
    grad_logits = (probabilities - labels[:, None]) / len(labels)
    grad_pooled = (grad_logits @ weights["classifier"][:-1].T).repeat(bag_sizes, axis=0)
    grad_scores = attention * (
        grad_pooled * (encodings - pooled.repeat(bag_sizes, axis=0))
    ).sum(axis=1, keepdims=True)
    grad_gated = grad_scores @ weights["attention"][:-1].T
    grad_contents = grad_gated * gates * (1 - contents**2)
    grad_gates = grad_gated * contents * gates * (1 - gates)
    grad_encodings = (
        attention * grad_pooled
        + grad_contents @ weights["content"][:-1].T
        + grad_gates @ weights["gate"][:-1].T
    )
    layers = {
        "classifier": (pooled, grad_logits),
        "attention": (contents * gates, grad_scores),
        "content": (encodings, grad_contents),
        "gate": (encodings, grad_gates),
        "encoder": (instances, grad_encodings * (1 - encodings**2)),
    }
    return {
        name: np.vstack([inputs.T @ grad_outputs, grad_outputs.sum(axis=0)])
        for name, (inputs, grad_outputs) in layers.items()
    }


def fit(
    bags: Sequence[np.ndarray], labels: np.ndarray, num_features: int, seed: int = 0
) -> Weights:
    """Train with Adam on random mini-batches. If a class is missing, the model predicts the smoothed positive rate."""
    weights = init_weights(num_features, (labels.sum() + 1) / (len(labels) + 2), seed)
    if len(np.unique(labels)) < 2:
        return weights
    rng = np.random.default_rng(seed)
    first_moments = dict.fromkeys(weights, 0.0)
    second_moments = dict.fromkeys(weights, 0.0)
    for step in range(1, _STEPS + 1):
        batch_indices = rng.integers(len(bags), size=_BAGS_PER_STEP)
        instances = np.concatenate([bags[i] for i in batch_indices])
        bag_sizes = [len(bags[i]) for i in batch_indices]
        step_size = (
            _LEARNING_RATE
            * (1 - step / _STEPS)
            * (1 - _SQUARE_MEMORY**step) ** 0.5
            / (1 - _MEAN_MEMORY**step)
        )
        for name, gradient in compute_gradients(
            weights, instances, bag_sizes, labels[batch_indices]
        ).items():
            gradient[:-1] += _WEIGHT_DECAY * weights[name][:-1]
            first_moments[name] = (
                _MEAN_MEMORY * first_moments[name] + (1 - _MEAN_MEMORY) * gradient
            )
            second_moments[name] = (
                _SQUARE_MEMORY * second_moments[name]
                + (1 - _SQUARE_MEMORY) * gradient**2
            )
            weights[name] -= (
                step_size * first_moments[name] / (np.sqrt(second_moments[name]) + 1e-8)
            )
    return weights


def _apply_linear_layer(inputs: np.ndarray, layer_weights: np.ndarray) -> np.ndarray:
    return inputs @ layer_weights[:-1] + layer_weights[-1]


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2
