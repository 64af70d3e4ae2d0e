"""A bidirectional GRU with attention pooling, implemented in NumPy.

The network takes windows of input vectors with shape (step, window, feature) and returns one logit per window.
``mask`` has shape (step, window) and is false for padding. Internal arrays have shape (step, direction, unit, window),
so both directions are computed in the same calls and each gate is a contiguous slice.
"""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np

from martwright.llm.arrays import sigmoid

Weights = dict[str, np.ndarray]


@dataclass(frozen=True)
class ForwardPass:
    """The ``logits`` of a forward pass and the activations cached for backpropagation."""

    logits: np.ndarray
    inputs: np.ndarray
    states: np.ndarray
    gates: list[tuple[np.ndarray, ...]]
    outputs: np.ndarray
    attention: np.ndarray


def init_weights(
    input_size: int, hidden_size: int, rng: np.random.Generator
) -> Weights:
    """Initialise the weights. Gate weight rows are ordered as update gate, reset gate, candidate state."""
    weights = {
        "from_input": rng.normal(0, input_size**-0.5, (2, 3 * hidden_size, input_size)),
        "from_state": rng.normal(
            0, 0.5 * hidden_size**-0.5, (2, 3 * hidden_size, hidden_size)
        ),
        "gate_bias": np.zeros((2, 3 * hidden_size, 1)),
        "attention": rng.normal(0, 0.1, 2 * hidden_size),
        "output": rng.normal(0, 0.1, 2 * hidden_size),
        "output_bias": np.zeros(1),
    }
    return {name: values.astype(np.float32) for name, values in weights.items()}


def forward(
    weights: Weights, inputs: np.ndarray, mask: np.ndarray, keep_gates: bool = False
) -> ForwardPass:
    """Run the GRU in both directions and apply attention pooling. ``backward`` requires ``keep_gates=True``."""
    hidden_size = weights["from_state"].shape[2]
    inputs = np.stack([inputs, inputs[::-1]], axis=1).swapaxes(2, 3)
    update_mask = np.stack([mask, mask[::-1]], axis=1)[:, :, None].astype(inputs.dtype)
    states = np.zeros((len(inputs) + 1, 2, hidden_size, mask.shape[1]), inputs.dtype)
    gates = []
    for step, state in enumerate(states[:-1]):
        input_proj = weights["from_input"] @ inputs[step] + weights["gate_bias"]
        state_proj = weights["from_state"] @ state
        gate_values = sigmoid(
            input_proj[:, : 2 * hidden_size] + state_proj[:, : 2 * hidden_size]
        )
        update = gate_values[:, :hidden_size] * update_mask[step]
        reset = gate_values[:, hidden_size:]
        candidate = np.tanh(
            input_proj[:, 2 * hidden_size :] + reset * state_proj[:, 2 * hidden_size :]
        )
        np.add(state, update * (candidate - state), out=states[step + 1])
        if keep_gates:
            gates.append((update, reset, candidate, state_proj[:, 2 * hidden_size :]))

    outputs = np.concatenate([states[1:, 0], states[:0:-1, 1]], axis=1)
    attn_scores = np.where(mask, weights["attention"] @ outputs, -np.inf)
    attention = np.exp(attn_scores - attn_scores.max(axis=0))
    attention /= attention.sum(axis=0)
    logits = (attention * (weights["output"] @ outputs)).sum(axis=0) + weights[
        "output_bias"
    ]
    return ForwardPass(logits, inputs, states, gates, outputs, attention)


def backward(
    weights: Weights, cache: ForwardPass, d_logits: np.ndarray
) -> tuple[Weights, np.ndarray]:
    """Backpropagate ``d_logits`` and return the gradients with respect to the weights and the inputs."""
    d_step_logits = d_logits * cache.attention
    d_attn_scores = d_step_logits * (
        weights["output"] @ cache.outputs + weights["output_bias"] - cache.logits
    )
    d_outputs = (
        d_step_logits[:, None] * weights["output"][:, None]
        + d_attn_scores[:, None] * weights["attention"][:, None]
    )
    d_forward, d_backward = np.split(d_outputs, 2, axis=1)
    d_states = np.stack([d_forward, d_backward[::-1]], axis=1)

    d_input_proj, d_state_proj, d_state = [], [], 0
    for step, (update, reset, candidate, state_proj) in reversed(
        list(enumerate(cache.gates))
    ):
        d_state = d_state + d_states[step]
        d_update = d_state * (candidate - cache.states[step]) * update * (1 - update)
        d_candidate = d_state * update * (1 - candidate**2)
        d_reset = d_candidate * state_proj * reset * (1 - reset)
        d_input_proj.append(np.concatenate([d_update, d_reset, d_candidate], axis=1))
        d_state_proj.append(
            np.concatenate([d_update, d_reset, d_candidate * reset], axis=1)
        )
        d_state = d_state * (1 - update) + weights["from_state"].mT @ d_state_proj[-1]
    d_input_proj = np.stack(d_input_proj[::-1])
    d_state_proj = np.stack(d_state_proj[::-1])

    gradients = {
        "from_input": (d_input_proj @ cache.inputs.mT).sum(axis=0),
        "from_state": (d_state_proj @ cache.states[:-1].mT).sum(axis=0),
        "gate_bias": d_input_proj.sum(axis=(0, 3))[:, :, None],
        "attention": np.einsum("sw,suw->u", d_attn_scores, cache.outputs),
        "output": np.einsum("sw,suw->u", d_step_logits, cache.outputs),
        "output_bias": d_logits.sum(keepdims=True),
    }
    d_inputs = d_input_proj.mT @ weights["from_input"]
    return gradients, d_inputs[:, 0] + d_inputs[::-1, 1]


class Adam:
    """The Adam optimiser (Kingma and Ba, 2015). Updates the weights in place."""

    def __init__(self, weights: Weights):
        self._weights, self._steps = weights, 0
        self._moments = {
            name: np.zeros((2, *values.shape), values.dtype)
            for name, values in weights.items()
        }

    def step(self, gradients: Weights, learning_rates: Mapping[str, float]) -> None:
        self._steps += 1
        bias_correction = (1 - 0.99**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        for name, gradient in gradients.items():
            first_moment, second_moment = self._moments[name]
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            self._weights[name] -= (
                learning_rates[name]
                * bias_correction
                * first_moment
                / (np.sqrt(second_moment) + 1e-6)
            )
