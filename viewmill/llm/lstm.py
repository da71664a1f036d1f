"""A small bidirectional LSTM for binary sequence labelling.

A batch is a single feature matrix holding the elements of all its sequences, plus the sequence lengths. There is no
padding: each time step processes only the active sequences, so one very long sequence costs no extra memory.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from typing import Self

import numpy as np

from viewmill.llm.tasks import sizes_to_offsets

_DIRECTIONS = ("forward", "backward")


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2


def _time_steps(lengths: np.ndarray, direction: str) -> list[np.ndarray]:
    """Return the row indices for each time step, longest sequence first so that active sequences form a prefix."""
    order = np.argsort(-lengths, kind="stable")
    offsets = sizes_to_offsets(lengths)
    starts, stride = (
        (offsets[order], 1) if direction == "forward" else (offsets[order + 1] - 1, -1)
    )
    active_counts = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)))
    return [starts[:count] + stride * step for step, count in enumerate(active_counts)]


@dataclass
class BiLSTM:
    """A dense layer feeding forward and backward LSTMs, with a logistic output layer over all three."""

    weights: dict[str, np.ndarray]

    @classmethod
    def untrained(
        cls, input_size: int, hidden_size: int, rng: np.random.Generator
    ) -> Self:
        """Initialise with small random weights. Input weights are near zero, so unseen features have little effect."""
        weights = {
            "dense": rng.normal(0, 0.01, (input_size, hidden_size)),
            "dense_bias": np.full(hidden_size, 0.1),
        }
        weights |= {
            "output": rng.normal(0, hidden_size**-0.5, 3 * hidden_size),
            "output_bias": np.zeros(1),
        }
        for direction in _DIRECTIONS:
            weights[direction] = rng.normal(
                0, (2 * hidden_size) ** -0.5, (2 * hidden_size, 4 * hidden_size)
            )
            weights[f"{direction}_bias"] = np.repeat([0.0, 1.0, 0.0, 0.0], hidden_size)
        return cls(
            {name: values.astype(np.float32) for name, values in weights.items()}
        )

    def log_odds(self, features: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the log odds of the positive class for each element, given its whole sequence."""
        return (
            self._states(features, lengths) @ self.weights["output"]
            + self.weights["output_bias"]
        )

    def train(
        self,
        batches: Iterable[tuple[np.ndarray, np.ndarray, np.ndarray]],
        learning_rate: float = 0.02,
    ) -> Self:
        """Run one Adam step per (features, lengths, labels) batch, with a slowly decaying learning rate."""
        first_moment, second_moment = (
            {name: np.zeros_like(values) for name, values in self.weights.items()}
            for _ in range(2)
        )
        for step, batch in enumerate(batches, 1):
            for name, gradient in self.gradients(*batch).items():
                first_moment[name] += 0.1 * (gradient - first_moment[name])
                second_moment[name] += 0.01 * (gradient**2 - second_moment[name])
                update = (
                    first_moment[name]
                    / (1 - 0.9**step)
                    / (np.sqrt(second_moment[name] / (1 - 0.99**step)) + 1e-5)
                )
                self.weights[name] -= learning_rate / (1 + step / 100) * update
        return self

    def gradients(
        self, features: np.ndarray, lengths: np.ndarray, labels: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Compute the gradients of the mean cross-entropy loss using backpropagation through time."""
        caches = {direction: [] for direction in _DIRECTIONS}
        states = self._states(features, lengths, caches)
        d_logits = (
            _sigmoid(states @ self.weights["output"] + self.weights["output_bias"])
            - labels
        ) / len(labels)
        gradients = {
            "output": d_logits @ states,
            "output_bias": d_logits.sum(keepdims=True),
        }
        d_dense, *d_outputs = np.hsplit(np.outer(d_logits, self.weights["output"]), 3)
        for direction, d_output in zip(_DIRECTIONS, d_outputs):
            kernel = self.weights[direction]
            d_kernel = np.zeros_like(kernel)
            d_bias = np.zeros_like(kernel[0])
            d_hidden_next, d_cell_next = np.zeros(
                (2, len(lengths), d_output.shape[1]), kernel.dtype
            )
            for (
                rows,
                inputs,
                (in_gate, forget_gate, out_gate),
                candidate,
                prev_cell,
                tanh_cell,
            ) in reversed(caches[direction]):
                active = slice(len(rows))
                d_hidden = d_hidden_next[active] + d_output[rows]
                d_cell = d_cell_next[active] + d_hidden * out_gate * (1 - tanh_cell**2)
                gates = zip(
                    (d_cell * candidate, d_cell * prev_cell, d_hidden * tanh_cell),
                    (in_gate, forget_gate, out_gate),
                )
                d_preact = np.hstack(
                    [
                        *(d_gate * gate * (1 - gate) for d_gate, gate in gates),
                        d_cell * in_gate * (1 - candidate**2),
                    ]
                )
                d_kernel += inputs.T @ d_preact
                d_bias += d_preact.sum(axis=0)
                d_input, d_hidden_next[active] = np.hsplit(d_preact @ kernel.T, 2)
                d_dense[rows] += d_input
                d_cell_next[active] = d_cell * forget_gate
            gradients |= {direction: d_kernel, f"{direction}_bias": d_bias}
        d_dense = d_dense * (states[:, : d_dense.shape[1]] > 0)
        return gradients | {
            "dense": features.T @ d_dense,
            "dense_bias": d_dense.sum(axis=0),
        }

    def _states(
        self,
        features: np.ndarray,
        lengths: np.ndarray,
        caches: dict[str, list] | None = None,
    ) -> np.ndarray:
        """Return each element's dense output and both hidden states. `caches` stores activations for backprop."""
        dense = np.maximum(
            features @ self.weights["dense"] + self.weights["dense_bias"], 0
        )
        states, hidden_size = [dense], dense.shape[1]
        for direction in _DIRECTIONS:
            states.append(np.empty_like(dense))
            hidden = cell = np.zeros((len(lengths), hidden_size), dense.dtype)
            for rows in _time_steps(lengths, direction):
                inputs = np.hstack([dense[rows], hidden[: len(rows)]])
                prev_cell = cell[: len(rows)]
                preact = (
                    inputs @ self.weights[direction] + self.weights[f"{direction}_bias"]
                )
                preact = preact.reshape(len(rows), 4, hidden_size).swapaxes(0, 1)
                (in_gate, forget_gate, out_gate), candidate = _sigmoid(
                    preact[:3]
                ), np.tanh(preact[3])
                cell = forget_gate * prev_cell + in_gate * candidate
                tanh_cell = np.tanh(cell)
                states[-1][rows] = hidden = out_gate * tanh_cell
                if caches:
                    caches[direction].append(
                        (
                            rows,
                            inputs,
                            (in_gate, forget_gate, out_gate),
                            candidate,
                            prev_cell,
                            tanh_cell,
                        )
                    )
        return np.hstack(states)
