"""A bidirectional GRU that classifies every byte in a batch of windows.

Gates and candidates use softsign, ``x / (1 + |x|)``, which is 5x faster than ``tanh`` in NumPy.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

# This byte never occurs in UTF-8. Its input weights stay zero so it preserves the initial state.
PADDING = 0xFF

_DIRECTION_SLICES = (slice(None), slice(None, None, -1))


class BidirectionalGru(NamedTuple):
    """Bidirectional GRU weights. The gate order is update, reset, candidate."""

    inputs: np.ndarray  # shape: (direction, gate, byte, unit)
    recurrent: np.ndarray  # shape: (direction, gate, unit, unit)
    outputs: np.ndarray  # shape: (direction, label, unit)
    bias: np.ndarray  # shape: (label, 1)

    @classmethod
    def random(
        cls, units: int, n_labels: int, rng: np.random.Generator
    ) -> BidirectionalGru:
        inputs = rng.normal(0, 0.3, (2, 3, 256, units))
        inputs[:, :, PADDING] = 0
        recurrent = rng.normal(0, units**-0.5, (2, 3, units, units))
        outputs = rng.normal(0, units**-0.5, (2, n_labels, units))
        weights = (inputs, recurrent, outputs, np.zeros((n_labels, 1)))
        return cls(*(param.astype(np.float32) for param in weights))

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return label probabilities with shape (label, position, window)."""
        steps = np.ascontiguousarray(windows.T)
        states = [
            self._states(d, steps[order]) for d, order in enumerate(_DIRECTION_SLICES)
        ]
        return self._softmax(states)

    def gradient(self, windows: np.ndarray, labels: np.ndarray) -> BidirectionalGru:
        """Compute the gradient of mean per-byte cross-entropy by backpropagation through time."""
        steps, caches = windows.T, ([], [])
        states = [
            self._states(d, steps[order], caches[d])
            for d, order in enumerate(_DIRECTION_SLICES)
        ]
        logit_grads = self._softmax(states)
        logit_grads[labels, :, np.arange(len(labels))] -= 1
        logit_grads *= (steps != PADDING) / np.count_nonzero(steps != PADDING)
        direction_grads = [
            self._unroll(d, steps[order], states[d], caches[d], logit_grads[:, order])
            for d, order in enumerate(_DIRECTION_SLICES)
        ]
        return BidirectionalGru(
            *map(np.stack, zip(*direction_grads)), logit_grads.sum((1, 2))[:, None]
        )

    def _states(
        self, direction: int, steps: np.ndarray, cache: list | None = None
    ) -> np.ndarray:
        """Return one direction's initial and per-step hidden states as (step, window, unit)."""
        inputs = self.inputs[direction]
        recurrent = self.recurrent[direction]
        states = np.empty(
            (len(steps) + 1, steps.shape[1], inputs.shape[-1]), inputs.dtype
        )
        states[0] = 0
        for byte_ids, prev_state, next_state in zip(steps, states, states[1:]):
            input_proj = inputs.take(byte_ids, axis=1)
            hidden_proj = prev_state @ recurrent
            gates, candidate = input_proj[:2], input_proj[2]
            gates += hidden_proj[:2]
            _softsign(gates)
            gates *= 0.5
            gates += 0.5
            candidate += gates[1] * hidden_proj[2]
            _softsign(candidate)
            np.subtract(candidate, prev_state, out=next_state)
            next_state *= gates[0]
            next_state += prev_state
            if cache is not None:
                cache.append((*gates, candidate, hidden_proj[2]))
        return states

    def _softmax(self, states: list[np.ndarray]) -> np.ndarray:
        forward, backward = (
            np.tensordot(outputs, hidden[1:], (1, 2))
            for outputs, hidden in zip(self.outputs, states)
        )
        scores = forward + backward[:, ::-1] + self.bias[:, :, None]
        scores -= scores.max(axis=0)
        np.exp(scores, out=scores)
        scores /= scores.sum(axis=0)
        return scores

    def _unroll(
        self,
        direction: int,
        steps: np.ndarray,
        states: np.ndarray,
        cache: list,
        logit_grads: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Compute the input, recurrent and output weight gradients for one direction."""
        update, reset, candidate, hidden_proj = map(np.stack, zip(*cache))
        # Derivatives of the new state with respect to each gate's input and hidden projections.
        d_candidate = update * (1 - np.abs(candidate)) ** 2
        d_update = (candidate - states[:-1]) * 0.5 * (1 - np.abs(2 * update - 1)) ** 2
        d_reset = d_candidate * hidden_proj * 0.5 * (1 - np.abs(2 * reset - 1)) ** 2
        d_input_proj = np.stack([d_update, d_reset, d_candidate])
        d_hidden_proj = np.stack([d_update, d_reset, d_candidate * reset])

        state_grads = np.tensordot(logit_grads, self.outputs[direction], (0, 0))
        recurrent_t = self.recurrent[direction].transpose(0, 2, 1)
        for step in range(len(steps) - 1, 0, -1):
            grads_via_gates = (d_hidden_proj[:, step] * state_grads[step]) @ recurrent_t
            state_grads[step - 1] += state_grads[step] * (
                1 - update[step]
            ) + grads_via_gates.sum(axis=0)

        units = state_grads.shape[-1]
        one_hot = (np.arange(256)[:, None] == steps.ravel()).astype(state_grads.dtype)
        one_hot[PADDING] = 0
        return (
            one_hot @ (d_input_proj * state_grads).reshape(3, -1, units),
            states[:-1].reshape(-1, units).T
            @ (d_hidden_proj * state_grads).reshape(3, -1, units),
            np.tensordot(logit_grads, states[1:], 2),
        )


def train_network(
    windows: np.ndarray,
    labels: np.ndarray,
    units: int,
    n_steps: int,
    seed: int,
    batch_size: int = 48,
) -> BidirectionalGru:
    """Train a network with Adam using class-balanced batch sampling."""
    rng = np.random.default_rng(seed)
    network = BidirectionalGru.random(units, labels.max() + 1, rng)
    sample_weights = 1 / np.bincount(labels)[labels]
    batches = rng.choice(
        len(labels), (n_steps, batch_size), p=sample_weights / sample_weights.sum()
    )
    first_moments, second_moments = (
        [np.zeros_like(param) for param in network] for _ in range(2)
    )
    for step, batch_indices in enumerate(batches, 1):
        learning_rate = 0.03 * min(1, 2.02 - 2 * step / n_steps)
        learning_rate *= (1 - 0.99**step) ** 0.5 / (1 - 0.9**step)
        grads = network.gradient(windows[batch_indices], labels[batch_indices])
        for weights, grad, m, v in zip(network, grads, first_moments, second_moments):
            m += 0.1 * (grad - m)
            v += 0.01 * (grad**2 - v)
            weights -= learning_rate * m / (np.sqrt(v) + 1e-8)
    return network


def _softsign(values: np.ndarray) -> None:
    scale = np.abs(values)
    scale += 1
    values /= scale
