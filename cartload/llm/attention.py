"""A gated-attention network that scores bags of instances and is trained on bag-level labels.

See Ilse, Tomczak and Welling, "Attention-based deep multiple instance learning" (2018). Bags are concatenated into
one feature matrix and delimited by offsets. Each bag must have at least one instance.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from cartload.llm import arrays

Weights = dict[str, np.ndarray]

_HIDDEN, _GATES = 32, 16
_BAGS_PER_STEP = 64
_LEARNING_RATE, _WEIGHT_DECAY = 0.01, 0.001


class ForwardResult(NamedTuple):
    encoded: np.ndarray
    signals: np.ndarray
    gates: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    scores: np.ndarray


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def init_weights(n_features: int, rng: np.random.Generator) -> Weights:
    """Initialize the weights. The output layer starts at zero, so every bag initially scores 0.5."""
    shapes = {
        "encoder": (n_features, _HIDDEN),
        "signal": (_HIDDEN, _GATES),
        "gate": (_HIDDEN, _GATES),
        "focus": _GATES,
    }
    random_weights = {
        name: rng.normal(0, 0.1, shape).astype(np.float32)
        for name, shape in shapes.items()
    }
    return random_weights | {
        "output": np.zeros(_HIDDEN, np.float32),
        "bias": np.zeros(1, np.float32),
    }


def forward(
    weights: Weights, projected: np.ndarray, offsets: np.ndarray
) -> ForwardResult:
    """Run the forward pass on features already multiplied by the encoder weights."""
    bag_ids = arrays.sequence_indices(offsets)
    encoded = np.tanh(projected)
    signals = np.tanh(encoded @ weights["signal"])
    gates = _sigmoid(encoded @ weights["gate"])
    logits = (signals * gates) @ weights["focus"]
    attention = np.exp(logits - np.maximum.reduceat(logits, offsets[:-1])[bag_ids])
    attention /= arrays.segment_sums(attention, offsets)[bag_ids]
    pooled = arrays.segment_sums(encoded * attention[:, None], offsets)
    return ForwardResult(
        encoded,
        signals,
        gates,
        attention,
        pooled,
        _sigmoid(pooled @ weights["output"] + weights["bias"]),
    )


def compute_gradients(
    weights: Weights, features: np.ndarray, offsets: np.ndarray, labels: np.ndarray
) -> Weights:
    """Compute the gradients of the mean bag-level cross-entropy loss."""
    bag_ids = arrays.sequence_indices(offsets)
    encoded, signals, gates, attention, pooled, scores = forward(
        weights, features @ weights["encoder"], offsets
    )
    errors = (scores - labels) / len(labels)
    weighted_errors = errors[bag_ids] * attention
    d_logits = weighted_errors * ((encoded - pooled[bag_ids]) @ weights["output"])
    d_gated = np.outer(d_logits, weights["focus"])
    d_signals = d_gated * gates * (1 - signals**2)
    d_gates = d_gated * signals * gates * (1 - gates)
    d_encoded = (
        np.outer(weighted_errors, weights["output"])
        + d_signals @ weights["signal"].T
        + d_gates @ weights["gate"].T
    )
    return {
        "encoder": features.T @ (d_encoded * (1 - encoded**2)),
        "signal": encoded.T @ d_signals,
        "gate": encoded.T @ d_gates,
        "focus": d_logits @ (signals * gates),
        "output": errors @ pooled,
        "bias": errors.sum(keepdims=True),
    }


def fit(
    features: np.ndarray, offsets: np.ndarray, labels: np.ndarray, steps: int, seed: int
) -> Weights:
    """Train with Adam on random mini-batches of bags, decaying the learning rate linearly to zero."""
    rng = np.random.default_rng(seed)
    weights = init_weights(features.shape[1], rng)
    bag_sizes = np.diff(offsets)
    if not len(labels):
        return weights
    exp_avg = dict.fromkeys(weights, 0.0)
    exp_avg_sq = dict.fromkeys(weights, 0.0)
    for step in range(1, steps + 1):
        bag_ids = rng.integers(len(labels), size=_BAGS_PER_STEP)
        batch = features[arrays.concat_ranges(offsets[bag_ids], bag_sizes[bag_ids])]
        grads = compute_gradients(
            weights,
            batch,
            arrays.lengths_to_offsets(bag_sizes[bag_ids]),
            labels[bag_ids],
        )
        for name in ("encoder", "output"):
            grads[name] += _WEIGHT_DECAY * weights[name]
        for name, grad in grads.items():
            exp_avg[name] = 0.9 * exp_avg[name] + 0.1 * grad
            exp_avg_sq[name] = 0.999 * exp_avg_sq[name] + 0.001 * grad**2
            update = (
                exp_avg[name]
                / (1 - 0.9**step)
                / (np.sqrt(exp_avg_sq[name] / (1 - 0.999**step)) + 1e-4)
            )
            weights[name] -= _LEARNING_RATE * (1 - step / steps) * update
    return weights
