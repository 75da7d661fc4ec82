"""A NumPy implementation of a bidirectional GRU (Cho et al., 2014) for byte-level sequence labeling."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np

# Token used to right-pad windows. It saturates the update gate, so the hidden state passes through unchanged.
PADDING = 256
_VOCAB_SIZE = PADDING + 1
_GATE_SATURATION = 1e4
_LEARNING_RATE = 0.03
_MOMENTUM = 0.9
_SQUARE_DECAY = 0.99
_LARGEST_GRADIENT = 1.0


class ByteGru(NamedTuple):
    """Model weights. Methods take ``windows`` of token ids with shape (position, window).

    Gates are ordered update, reset, candidate. Directions are ordered forward, backward.
    """

    inputs: np.ndarray  # shape: (gate, direction * token, unit)
    recurrent: np.ndarray  # shape: (gate, direction, unit, unit)
    readout: np.ndarray  # shape: (direction, label, unit)
    bias: np.ndarray  # shape: (label,)

    @classmethod
    def untrained(
        cls, num_labels: int, hidden_size: int, rng: np.random.Generator
    ) -> ByteGru:
        inputs = rng.normal(0, 0.1, (3, 2 * _VOCAB_SIZE, hidden_size))
        # Vary the initial update gate bias so that units retain state over different timescales.
        inputs[0] += np.linspace(-1, 1.5, hidden_size)
        inputs[0, PADDING::_VOCAB_SIZE] = _GATE_SATURATION
        recurrent = rng.normal(
            0, 0.5 / np.sqrt(hidden_size), (3, 2, hidden_size, hidden_size)
        )
        readout = rng.normal(0, 1 / np.sqrt(hidden_size), (2, num_labels, hidden_size))
        return cls(
            *(
                weights.astype(np.float32)
                for weights in (inputs, recurrent, readout, np.zeros(num_labels))
            )
        )

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return label probabilities with shape (label, position, window). Padded positions are 0."""
        states = self._blank_states(windows)
        for _ in self._advance(_bidirectional_indices(windows), states):
            continue
        return self._read_out(states[1:], windows)

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> ByteGru:
        """Compute gradients of the mean cross-entropy over unpadded positions by backpropagation through time."""
        input_ids = _bidirectional_indices(windows)
        states = self._blank_states(windows)
        activations = list(self._advance(input_ids, states))
        is_text = windows != PADDING
        targets = (np.arange(len(self.bias))[:, None, None] == labels) & is_text
        grad_logits = (self._read_out(states[1:], windows) - targets) / int(
            is_text.sum()
        )
        grad_by_direction = np.stack([grad_logits, grad_logits[:, ::-1]]).transpose(
            2, 0, 3, 1
        )
        grad_outputs = grad_by_direction @ self.readout

        recurrent_transposed = np.ascontiguousarray(self.recurrent.swapaxes(-1, -2))
        grad_gates = []
        grad_recurrent = np.zeros_like(self.recurrent)
        grad_state = 0
        for position in reversed(range(len(windows))):
            (update, reset, candidate), hidden_proj = activations[position]
            grad_state = grad_state + grad_outputs[position]
            gated_grad = grad_state * (1 - update)
            grad_update = gated_grad * (states[position] - candidate) * 2 * update
            grad_candidate = gated_grad * (1 - candidate * candidate)
            grad_hidden_proj = grad_candidate * reset
            grad_reset = grad_hidden_proj * hidden_proj * 2 * (1 - reset)
            grad_projections = np.array([grad_update, grad_reset, grad_hidden_proj])
            grad_recurrent += states[position].swapaxes(-1, -2) @ grad_projections
            grad_state = grad_state * update + (
                grad_projections @ recurrent_transposed
            ).sum(axis=0)
            grad_projections[2] = grad_candidate
            grad_gates.append(grad_projections)

        flat_indices = (
            np.arange(self.inputs.size)
            .reshape(self.inputs.shape)
            .take(input_ids[::-1], axis=1)
        )
        grad_inputs = np.bincount(
            flat_indices.ravel(), np.stack(grad_gates, axis=1).ravel(), self.inputs.size
        )
        grad_readout = (grad_by_direction.swapaxes(-1, -2) @ states[1:]).sum(axis=0)
        return ByteGru(
            grad_inputs.reshape(self.inputs.shape),
            grad_recurrent,
            grad_readout,
            grad_logits.sum(axis=(1, 2)),
        )

    def fit(self, batches: Iterable[tuple[np.ndarray, np.ndarray]], steps: int) -> None:
        """Train in place on ``steps`` batches of (windows, labels), using Adam with linear learning rate decay."""
        first_moments, second_moments = (
            [np.zeros_like(weights) for weights in self] for _ in range(2)
        )
        for step, batch in zip(range(1, steps + 1), batches, strict=False):
            gradients = self.gradients(*batch)
            clip_factor = max(
                np.sqrt(sum(np.square(grad).sum() for grad in gradients))
                / _LARGEST_GRADIENT,
                1,
            )
            bias_correction = np.sqrt(1 - _SQUARE_DECAY**step) / (1 - _MOMENTUM**step)
            step_size = _LEARNING_RATE * (1 - (step - 1) / steps) * bias_correction
            for weights, grad, m, v in zip(
                self, gradients, first_moments, second_moments, strict=True
            ):
                m += (1 - _MOMENTUM) * (grad / clip_factor - m)
                v += (1 - _SQUARE_DECAY) * (np.square(grad / clip_factor) - v)
                weights -= step_size * m / (np.sqrt(v) + 1e-8)

    def _blank_states(self, windows: np.ndarray) -> np.ndarray:
        """Allocate the initial (zero) and per-step hidden states, with shape (step, direction, window, unit)."""
        states = np.empty(
            (len(windows) + 1, 2, windows.shape[1], self.inputs.shape[-1]),
            self.inputs.dtype,
        )
        states[0] = 0
        return states

    def _advance(
        self, input_ids: np.ndarray, states: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Run the forward pass into ``states``, yielding each step's gates and the candidate's hidden projection."""
        for step_ids, state, next_state in zip(
            input_ids, states[:-1], states[1:], strict=True
        ):
            gates = self.inputs.take(step_ids, axis=1)
            hidden_proj = state @ self.recurrent
            sigmoid_gates, (update, reset, candidate) = gates[:2], gates
            sigmoid_gates += hidden_proj[:2]
            np.tanh(sigmoid_gates, out=sigmoid_gates)
            sigmoid_gates += 1
            sigmoid_gates *= 0.5
            candidate += np.multiply(reset, hidden_proj[2], out=next_state)
            np.tanh(candidate, out=candidate)
            np.subtract(state, candidate, out=next_state)
            next_state *= update
            next_state += candidate
            yield gates, hidden_proj[2]

    def _read_out(self, states: np.ndarray, windows: np.ndarray) -> np.ndarray:
        logits_by_direction = self.readout @ states.swapaxes(-1, -2)
        scores = logits_by_direction[:, 0] + logits_by_direction[::-1, 1]
        scores += self.bias[:, None]
        scores -= scores.max(axis=1, keepdims=True)
        np.exp(scores, out=scores)
        scores *= (windows != PADDING)[:, None] / scores.sum(axis=1, keepdims=True)
        return scores.swapaxes(0, 1)


def _bidirectional_indices(windows: np.ndarray) -> np.ndarray:
    """Return the row indices into the input weights for each step, with shape (step, direction, window)."""
    return np.stack([windows, windows[::-1] + _VOCAB_SIZE], axis=1).astype(
        np.intp, order="C"
    )
