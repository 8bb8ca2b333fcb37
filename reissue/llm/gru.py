"""A bidirectional gated recurrent unit (GRU) network (Cho et al., 2014) that labels every byte of a window."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# Symbol used to right-pad windows. Its input weights stay zero, so it leaves the initial hidden state unchanged.
PADDING = 256
_N_SYMBOLS = PADDING + 1


@dataclass(frozen=True)
class ByteGru:
    """Byte-level GRU, vectorised over both directions. Gates are ordered update, reset, candidate.

    Shapes are ``inputs`` (gate, direction * symbol, unit), ``recurrent`` (gate, direction, unit, unit),
    ``readout`` (direction, label, unit) and ``bias`` (label, 1). Input is a symbol matrix with one column per window.
    """

    inputs: np.ndarray
    recurrent: np.ndarray
    readout: np.ndarray
    bias: np.ndarray

    @classmethod
    def untrained(
        cls,
        n_units: int,
        n_labels: int,
        rng: np.random.Generator,
        dtype: type = np.float32,
    ) -> ByteGru:
        def init_weights(scale: float, *shape: int) -> np.ndarray:
            return rng.normal(0, scale, shape).astype(dtype)

        inputs = init_weights(0.1, 3, 2 * _N_SYMBOLS, n_units)
        # Give the update gates a range of negative initial biases so that some units retain state for longer.
        inputs[0] -= np.linspace(0, 1.5, n_units, dtype=dtype)
        inputs[:, PADDING::_N_SYMBOLS] = 0
        scale = 0.5 / n_units**0.5
        recurrent = init_weights(scale, 3, 2, n_units, n_units)
        readout = init_weights(scale, 2, n_labels, n_units)
        return cls(inputs, recurrent, readout, np.zeros((n_labels, 1), dtype))

    @property
    def parameters(self) -> list[np.ndarray]:
        return [self.inputs, self.recurrent, self.readout, self.bias]

    def probabilities(
        self, windows: np.ndarray, trace: list | None = None
    ) -> np.ndarray:
        """Return probabilities shaped (position, label, window), 0 for padding. ``trace`` collects per-step activations."""
        state = np.zeros((2, windows.shape[1], self.inputs.shape[2]), self.inputs.dtype)
        logits = np.empty(
            (len(windows), 2, len(self.bias), windows.shape[1]), state.dtype
        )
        for position, symbols in enumerate(_stack_bidirectional(windows)):
            gates = self.inputs.take(symbols, axis=1)
            state_proj = state @ self.recurrent
            sigmoids, (update, reset, candidate) = gates[:2], gates
            sigmoids += state_proj[:2]
            np.tanh(sigmoids, out=sigmoids)
            sigmoids *= 0.5
            sigmoids += 0.5
            candidate += reset * state_proj[2]
            np.tanh(candidate, out=candidate)
            next_state = candidate - state
            next_state *= update
            next_state += state
            if trace is not None:
                trace.append((state, gates, state_proj[2], next_state))
            state = next_state
            np.matmul(self.readout, state.swapaxes(1, 2), out=logits[position])
        scores = logits[:, 0] + logits[::-1, 1] + self.bias
        exp_scores = np.exp(scores - scores.max(axis=1, keepdims=True))
        return exp_scores * ((windows != PADDING) / exp_scores.sum(axis=1))[:, None]

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Backpropagate the mean cross-entropy loss through time, using each window's label for all of its bytes."""
        trace: list = []
        d_logits = self.probabilities(windows, trace)
        valid_mask = windows != PADDING
        d_logits[:, labels, np.arange(len(labels))] -= valid_mask
        d_logits /= valid_mask.sum()
        d_logits = np.stack([d_logits, d_logits[::-1]], axis=1)
        prev_states, gates, state_proj, next_states = map(
            np.stack, zip(*trace, strict=True)
        )
        update, reset, candidate = gates.swapaxes(0, 1)

        # Local derivatives of each step's output with respect to each gate's input and hidden state projection.
        d_candidate = update * (1 - candidate * candidate)
        d_update = 2 * update * (1 - update) * (candidate - prev_states)
        d_reset = 2 * reset * (1 - reset) * state_proj * d_candidate
        d_inputs = np.stack([d_update, d_reset, d_candidate], axis=1)
        d_state_proj = np.stack([d_update, d_reset, d_candidate * reset], axis=1)

        d_state = d_logits.swapaxes(2, 3) @ self.readout
        recurrent_transposed = self.recurrent.swapaxes(2, 3).copy()
        for position in reversed(range(len(windows))):
            d_state_proj[position] *= d_state[position]
            if position:
                d_state_via_gates = (d_state_proj[position] @ recurrent_transposed).sum(
                    axis=0
                )
                d_state[position - 1] += (
                    d_state[position] * (1 - update[position]) + d_state_via_gates
                )
        d_inputs *= d_state[:, None]

        n_units = self.inputs.shape[2]
        flat_indices = (
            _stack_bidirectional(windows)[..., None] * n_units + np.arange(n_units)
        ).ravel()
        symbol_grads = [
            np.bincount(flat_indices, d_gate.ravel(), self.inputs[0].size)
            for d_gate in d_inputs.swapaxes(0, 1)
        ]
        input_grad = np.reshape(symbol_grads, self.inputs.shape).astype(
            self.inputs.dtype
        )
        input_grad[:, PADDING::_N_SYMBOLS] = 0
        recurrent_grad = (prev_states.swapaxes(2, 3)[:, None] @ d_state_proj).sum(
            axis=0
        )
        return [
            input_grad,
            recurrent_grad,
            (d_logits @ next_states).sum(axis=0),
            d_logits[:, 0].sum(axis=(0, 2))[:, None],
        ]


def extract_windows(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, width: int
) -> np.ndarray:
    """Return one column of ``width`` symbols per start offset, padding positions at or past its end offset."""
    positions = starts + np.arange(width)[:, None]
    return np.where(
        positions < ends, data.take(positions, mode="clip"), np.int16(PADDING)
    )


def _stack_bidirectional(windows: np.ndarray) -> np.ndarray:
    return np.stack([windows, windows[::-1] + _N_SYMBOLS], axis=1).astype(np.intp)
