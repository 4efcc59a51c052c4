"""Forward and backward passes for a bidirectional GRU with attention pooling.

Inputs have shape (step, feature, window), so every operation is vectorised over thousands of
windows. Arrays in the recurrent layer have an extra direction axis after the step axis.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

Weights = dict[str, np.ndarray]


def sigmoid(x: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using ``tanh`` to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * x)


def init_weights(
    input_size: int, hidden_size: int, rng: np.random.Generator
) -> Weights:
    """Initialise random weights. Gates are stacked in the order update, reset, candidate."""

    def sample_lecun_normal(*shape: int) -> np.ndarray:
        return rng.normal(0, shape[-1] ** -0.5, shape).astype(np.float32)

    return {
        "input": sample_lecun_normal(2, 3 * hidden_size, input_size),
        "recurrent": sample_lecun_normal(2, 3 * hidden_size, hidden_size),
        "gate_bias": np.zeros((2, 3 * hidden_size, 1), np.float32),
        "attention": sample_lecun_normal(hidden_size, 2 * hidden_size),
        "query": sample_lecun_normal(hidden_size),
        "output": sample_lecun_normal(2 * hidden_size),
        "bias": np.zeros(1, np.float32),
    }


def _transpose(matrices: np.ndarray) -> np.ndarray:
    return matrices.swapaxes(-1, -2)


def forward(
    weights: Weights, windows: np.ndarray
) -> tuple[np.ndarray, Callable[[np.ndarray], tuple[Weights, np.ndarray]]]:
    """Run the forward pass and return each window's logit and a backward function.

    The backward function maps logit gradients to gradients for ``weights`` and ``windows``.
    """
    hidden_size = len(weights["query"])
    inputs = np.stack([windows, windows[::-1]], axis=1)
    states = np.zeros(
        (len(windows) + 1, 2, hidden_size, windows.shape[-1]), windows.dtype
    )
    cache = []
    for step, x in enumerate(inputs):
        state = states[step]
        x_proj = weights["input"] @ x + weights["gate_bias"]
        h_proj = weights["recurrent"] @ state
        gates = sigmoid(x_proj[:, : 2 * hidden_size] + h_proj[:, : 2 * hidden_size])
        update, reset, candidate_h_proj = (
            gates[:, :hidden_size],
            gates[:, hidden_size:],
            h_proj[:, 2 * hidden_size :],
        )
        candidate = np.tanh(x_proj[:, 2 * hidden_size :] + reset * candidate_h_proj)
        states[step + 1] = state + update * (candidate - state)
        cache.append((update, reset, candidate_h_proj, candidate))

    outputs = np.concatenate([states[1:, 0], states[:0:-1, 1]], axis=1)
    keys = np.tanh(weights["attention"] @ outputs)
    scores = weights["query"] @ keys
    attention = np.exp(scores - scores.max(axis=0))
    attention /= attention.sum(axis=0)
    # The output layer is linear, so applying it before pooling is equivalent to applying it after.
    values = weights["output"] @ outputs
    pooled = (attention * values).sum(axis=0)

    def backward(d_logits: np.ndarray) -> tuple[Weights, np.ndarray]:
        d_values = attention * d_logits
        d_scores = d_values * (values - pooled)
        d_keys = weights["query"][:, None] * d_scores[:, None] * (1 - keys**2)
        d_outputs = (
            weights["output"][:, None] * d_values[:, None]
            + weights["attention"].T @ d_keys
        )
        d_states = np.stack(
            [d_outputs[:, :hidden_size], d_outputs[::-1, hidden_size:]], axis=1
        )

        d_x_proj, d_h_proj, d_carry = [], [], 0
        for step, (update, reset, candidate_h_proj, candidate) in reversed(
            list(enumerate(cache))
        ):
            d_state = d_states[step] + d_carry
            d_candidate = d_state * update * (1 - candidate**2)
            d_update = d_state * (candidate - states[step]) * update * (1 - update)
            d_reset = d_candidate * candidate_h_proj * reset * (1 - reset)
            d_x_proj.append(np.concatenate([d_update, d_reset, d_candidate], axis=1))
            d_h_proj.append(
                np.concatenate([d_update, d_reset, d_candidate * reset], axis=1)
            )
            d_carry = (
                d_state * (1 - update) + _transpose(weights["recurrent"]) @ d_h_proj[-1]
            )
        d_x_proj = np.stack(d_x_proj[::-1])
        d_h_proj = np.stack(d_h_proj[::-1])

        gradients = {
            "input": (d_x_proj @ _transpose(inputs)).sum(axis=0),
            "recurrent": (d_h_proj @ _transpose(states[:-1])).sum(axis=0),
            "gate_bias": d_x_proj.sum(axis=0).sum(axis=-1, keepdims=True),
            "attention": (d_keys @ _transpose(outputs)).sum(axis=0),
            "query": np.einsum("tkw,tw->k", keys, d_scores),
            "output": np.einsum("tkw,tw->k", outputs, d_values),
            "bias": d_logits.sum(keepdims=True),
        }
        d_inputs = _transpose(weights["input"]) @ d_x_proj
        return gradients, d_inputs[:, 0] + d_inputs[::-1, 1]

    return pooled + weights["bias"], backward


class Adam:
    """The Adam optimiser (Kingma and Ba, 2015). Updates ``weights`` in place."""

    def __init__(self, weights: Weights) -> None:
        self._weights, self._steps = weights, 0
        self._moments = {
            name: np.zeros((2, *w.shape), w.dtype) for name, w in weights.items()
        }

    def step(self, gradients: Weights, learning_rate: float) -> None:
        self._steps += 1
        learning_rate *= (1 - 0.999**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        for name, gradient in gradients.items():
            first_moment, second_moment = self._moments[name]
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            self._weights[name] -= (
                learning_rate * first_moment / (np.sqrt(second_moment) + 1e-6)
            )
