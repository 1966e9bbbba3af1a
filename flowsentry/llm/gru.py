"""A bidirectional GRU with attention pooling, and its training step.

The cells follow Cho et al. (2014) and the pooling follows Yang et al. (2016). Arrays have shape
(step, channel, window), so each time step is vectorized across a batch of windows.
"""

from typing import NamedTuple

import numpy as np

Weights = dict[str, np.ndarray]
_DIRECTIONS = {"forward": slice(None), "backward": slice(None, None, -1)}


class _StepCache(NamedTuple):
    """Activations of one time step in one direction, cached for backpropagation."""

    previous: np.ndarray
    recalled: np.ndarray
    reset: np.ndarray
    update: np.ndarray
    candidate: np.ndarray


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.tanh(values * 0.5) * 0.5 + 0.5


def initial_weights(
    channels: int, hidden_size: int, rng: np.random.Generator
) -> Weights:
    """Initialize random weights. One of the input ``channels`` should be a constant bias term."""

    def random_matrix(rows: int, columns: int) -> np.ndarray:
        return rng.normal(0, columns**-0.5, (rows, columns)).astype(np.float32)

    weights = {
        "attention": random_matrix(1, 2 * hidden_size),
        "output": random_matrix(1, 2 * hidden_size),
    }
    for direction in _DIRECTIONS:
        weights[f"{direction}_input"] = random_matrix(3 * hidden_size, channels)
        weights[f"{direction}_state"] = random_matrix(3 * hidden_size, hidden_size) / 2
    return weights | {"bias": np.zeros(1, np.float32)}


def logits(weights: Weights, inputs: np.ndarray, mask: np.ndarray) -> np.ndarray:
    """Return one logit per window, ignoring steps where ``mask`` (step, window) is false."""
    states = [
        _run_direction(weights, direction, inputs, mask) for direction in _DIRECTIONS
    ]
    return _attention_pool(weights, np.concatenate(states, axis=1), mask)[0]


def gradients(
    weights: Weights, inputs: np.ndarray, mask: np.ndarray, labels: np.ndarray
) -> tuple[Weights, np.ndarray]:
    """Compute the gradients of the mean cross-entropy with respect to the weights and inputs."""
    caches = {direction: [] for direction in _DIRECTIONS}
    states = [
        _run_direction(weights, direction, inputs, mask, caches[direction])
        for direction in caches
    ]
    states = np.concatenate(states, axis=1)
    outputs, attention, step_logits = _attention_pool(weights, states, mask)

    d_outputs = (sigmoid(outputs) - labels) / len(labels)
    d_step_logits = attention * d_outputs
    d_scores = d_step_logits * (step_logits - (attention * step_logits).sum(axis=0))
    grads = {
        "bias": d_outputs.sum(keepdims=True),
        "output": np.einsum("sw,scw->c", d_step_logits, states)[None],
        "attention": np.einsum("sw,scw->c", d_scores, states)[None],
    }
    d_states = (
        weights["output"].T * d_step_logits[:, None]
        + weights["attention"].T * d_scores[:, None]
    )
    d_inputs = np.zeros_like(inputs)
    for (direction, order), d_hidden in zip(
        _DIRECTIONS.items(), np.split(d_states, 2, axis=1)
    ):
        w_state = weights[f"{direction}_state"]
        d_input_proj, d_state_proj = _backprop_through_time(
            w_state, caches[direction], d_hidden[order]
        )
        prev_states = np.stack([cache.previous for cache in caches[direction]])
        grads[f"{direction}_state"] = np.tensordot(
            d_state_proj, prev_states, ([0, 2], [0, 2])
        )
        grads[f"{direction}_input"] = np.tensordot(
            d_input_proj, inputs[order], ([0, 2], [0, 2])
        )
        d_inputs += weights[f"{direction}_input"].T @ d_input_proj[order]
    return grads, d_inputs


class Adam:
    """Adam optimizer (Kingma and Ba, 2015). Updates the given weights in place."""

    def __init__(self, weights: Weights) -> None:
        self._weights, self._steps = weights, 0
        self._means = {name: np.zeros_like(value) for name, value in weights.items()}
        self._squares = {name: np.zeros_like(value) for name, value in weights.items()}

    def step(self, grads: Weights, lr: float) -> None:
        """Apply one update, clipping the global gradient norm to 1 to limit each batch's impact."""
        self._steps += 1
        clip_divisor = max(
            sum(np.square(gradient).sum() for gradient in grads.values()) ** 0.5, 1
        )
        lr *= (1 - 0.999**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        for name, gradient in grads.items():
            gradient = gradient / clip_divisor
            self._means[name] += 0.1 * (gradient - self._means[name])
            self._squares[name] += 0.001 * (gradient**2 - self._squares[name])
            self._weights[name] -= (
                lr * self._means[name] / (np.sqrt(self._squares[name]) + 1e-8)
            )


def _run_direction(
    weights: Weights,
    direction: str,
    inputs: np.ndarray,
    mask: np.ndarray,
    caches: list[_StepCache] | None = None,
) -> np.ndarray:
    w_input = weights[f"{direction}_input"]
    w_state = weights[f"{direction}_state"]
    hidden_size, (n_steps, _, n_windows) = w_state.shape[1], inputs.shape
    states = np.empty((n_steps, hidden_size, n_windows), inputs.dtype)
    state = np.zeros_like(states[0])
    for step in range(n_steps)[_DIRECTIONS[direction]]:
        input_proj = w_input @ inputs[step]
        state_proj = w_state @ state
        gates = sigmoid(input_proj[hidden_size:] + state_proj[hidden_size:])
        reset = gates[:hidden_size]
        update = gates[hidden_size:] * mask[step].astype(inputs.dtype)
        candidate = np.tanh(input_proj[:hidden_size] + reset * state_proj[:hidden_size])
        if caches is not None:
            caches.append(
                _StepCache(state, state_proj[:hidden_size], reset, update, candidate)
            )
        states[step] = state = state + update * (candidate - state)
    return states


def _attention_pool(
    weights: Weights, states: np.ndarray, mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return logits, attention and per-step logits. The output projection commutes with pooling."""
    scores = np.where(mask, (weights["attention"] @ states)[:, 0], -np.inf)
    attention = np.exp(scores - scores.max(axis=0))
    attention /= attention.sum(axis=0)
    step_logits = (weights["output"] @ states)[:, 0]
    return (
        (attention * step_logits).sum(axis=0) + weights["bias"],
        attention,
        step_logits,
    )


def _backprop_through_time(
    w_state: np.ndarray, caches: list[_StepCache], d_states: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Backpropagate through time to each step's input and previous-state projections."""
    d_input_proj, d_state_proj, d_next = [], [], 0
    for cache, d_hidden in zip(reversed(caches), d_states[::-1]):
        d_state = d_hidden + d_next
        d_candidate = d_state * cache.update * (1 - cache.candidate**2)
        d_reset = d_candidate * cache.recalled * cache.reset * (1 - cache.reset)
        d_update = (
            d_state
            * (cache.candidate - cache.previous)
            * cache.update
            * (1 - cache.update)
        )
        d_input_proj.append(np.concatenate([d_candidate, d_reset, d_update]))
        d_state_proj.append(
            np.concatenate([d_candidate * cache.reset, d_reset, d_update])
        )
        d_next = d_state * (1 - cache.update) + w_state.T @ d_state_proj[-1]
    return np.stack(d_input_proj[::-1]), np.stack(d_state_proj[::-1])
