"""A small bidirectional LSTM for binary sequence labelling."""

import random
from collections.abc import Sequence
from itertools import pairwise

import numpy as np

from offblock.llm.tasks import sizes_to_offsets, concat_ranges

_EMBEDDING, _HIDDEN = 48, 24
_LEARNING_RATE, _BATCH_SEQUENCES = 0.02, 24


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


class _ForwardPass:
    """A forward pass over concatenated sequences that caches activations for backpropagation.

    Axis 0 of the cached arrays is the direction. Axis 1 is packed by time step, longest sequence
    first, so each step is a contiguous slice and no padding is needed.
    """

    def __init__(
        self, weights: dict[str, np.ndarray], inputs: np.ndarray, lengths: np.ndarray
    ):
        self.weights, self.inputs = weights, inputs
        time = concat_ranges(np.zeros_like(lengths), lengths)
        length = np.repeat(lengths, lengths)
        forward_order = np.lexsort((-length, time))
        self.rows = np.stack(
            [forward_order, forward_order + (length - 1 - 2 * time)[forward_order]]
        )
        self.steps = list(pairwise(sizes_to_offsets(np.bincount(time)).tolist()))
        self.gates = inputs[self.rows] @ weights["input"] + weights["gate_bias"]
        self.states, self.cells = np.zeros((2, 2, len(inputs), _HIDDEN), inputs.dtype)

        state = cell = np.zeros((2, len(lengths), _HIDDEN), inputs.dtype)
        for start, stop in self.steps:
            gates = self.gates[:, start:stop]
            gates += state[:, : stop - start] @ weights["state"]
            gates[:] = _sigmoid(gates)
            input_gate, forget_gate, output_gate, candidate = self._parts(gates)
            cell = forget_gate * cell[:, : stop - start] + input_gate * (
                2 * candidate - 1
            )
            state = output_gate * np.tanh(cell)
            self.cells[:, start:stop], self.states[:, start:stop] = cell, state

        logits = inputs @ weights["direct"] + weights["bias"]
        for rows, states, readout in zip(
            self.rows, self.states, weights["readout"], strict=True
        ):
            logits[rows] += states @ readout
        self.probabilities = _sigmoid(logits)

    @staticmethod
    def _parts(gates: np.ndarray) -> list[np.ndarray]:
        return [gates[..., i * _HIDDEN : (i + 1) * _HIDDEN] for i in range(4)]

    def _one_step_earlier(self, values: np.ndarray) -> np.ndarray:
        shifted = np.zeros_like(values)
        for (prev_start, _), (start, stop) in pairwise(self.steps):
            shifted[:, start:stop] = values[:, prev_start : prev_start + stop - start]
        return shifted

    def gradients(
        self, features: np.ndarray, labels: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Compute gradients of the mean cross-entropy loss by backpropagation through time."""
        weights = self.weights
        d_logits = (self.probabilities - labels) / len(labels)
        input_gate, forget_gate, output_gate, candidate = self._parts(self.gates)
        tanh_cells = np.tanh(self.cells)
        d_state_d_cell = output_gate * (1 - tanh_cells**2)
        factors = [
            2 * candidate - 1,
            self._one_step_earlier(self.cells),
            tanh_cells,
            2 * input_gate,
        ]
        d_gates = np.concatenate(factors, axis=2) * self.gates * (1 - self.gates)
        d_states = d_logits[self.rows][..., None] * weights["readout"][:, None]

        d_state_next = d_cell_next = d_states[:, :0]
        for start, stop in reversed(self.steps):
            d_state = d_states[:, start:stop]
            d_state[:, : d_state_next.shape[1]] += d_state_next
            d_cell = d_state * d_state_d_cell[:, start:stop]
            d_cell[:, : d_cell_next.shape[1]] += d_cell_next
            d_gates[:, start:stop] *= np.concatenate(
                [d_cell, d_cell, d_state, d_cell], axis=2
            )
            d_state_next = d_gates[:, start:stop] @ weights["state"].mT
            d_cell_next = d_cell * forget_gate[:, start:stop]

        d_inputs = np.outer(d_logits, weights["direct"])
        for rows, contribution in zip(
            self.rows, d_gates @ weights["input"].mT, strict=True
        ):
            d_inputs[rows] += contribution
        d_inputs *= self.inputs > 0
        return {
            "embedding": features.T @ d_inputs,
            "embedding_bias": d_inputs.sum(axis=0),
            "input": self.inputs[self.rows].mT @ d_gates,
            "state": self._one_step_earlier(self.states).mT @ d_gates,
            "gate_bias": d_gates.sum(axis=1, keepdims=True),
            "readout": np.einsum("dn,dnh->dh", d_logits[self.rows], self.states),
            "direct": d_logits @ self.inputs,
            "bias": d_logits.sum(keepdims=True),
        }


class BiLstm:
    """A dense layer, forward and backward LSTMs, and a logistic output over all three."""

    def __init__(self, num_features: int, seed: int = 0):
        shapes = {
            "embedding": (num_features, _EMBEDDING),
            "embedding_bias": (_EMBEDDING,),
            "input": (2, _EMBEDDING, 4 * _HIDDEN),
            "state": (2, _HIDDEN, 4 * _HIDDEN),
            "gate_bias": (2, 1, 4 * _HIDDEN),
            "readout": (2, _HIDDEN),
            "direct": (_EMBEDDING,),
            "bias": (1,),
        }
        normal = np.random.default_rng(seed).normal
        self.weights = {
            name: normal(0, 0.08, shape).astype("f4") for name, shape in shapes.items()
        }
        self._random = random.Random(seed)

    def embed(self, features: np.ndarray) -> np.ndarray:
        """Project each row independently to a low-dimensional embedding with the dense layer."""
        return np.maximum(
            features @ self.weights["embedding"] + self.weights["embedding_bias"], 0
        )

    def predict(self, embeddings: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return each row's positive-class probability, for sequences of the given lengths."""
        return _ForwardPass(self.weights, embeddings, lengths).probabilities

    def gradients(
        self, examples: Sequence[tuple[np.ndarray, np.ndarray]]
    ) -> dict[str, np.ndarray]:
        """Compute the loss gradients for a batch of ``(features, labels)`` sequences."""
        features, labels = (
            np.concatenate(arrays) for arrays in zip(*examples, strict=True)
        )
        lengths = np.array([len(sequence) for sequence, _ in examples])
        return _ForwardPass(self.weights, self.embed(features), lengths).gradients(
            features, labels
        )

    def fit(
        self, examples: Sequence[tuple[np.ndarray, np.ndarray]], steps: int
    ) -> None:
        """Train with Adam on random mini-batches, decaying the learning rate linearly to zero."""
        moment1 = dict.fromkeys(self.weights, 0.0)
        moment2 = dict.fromkeys(self.weights, 0.0)
        for step in range(1, steps + 1):
            batch = self._random.choices(examples, k=_BATCH_SEQUENCES)
            lr = (
                _LEARNING_RATE
                * (1 - step / steps)
                * (1 - 0.99**step) ** 0.5
                / (1 - 0.9**step)
            )
            for name, gradient in self.gradients(batch).items():
                moment1[name] = 0.9 * moment1[name] + 0.1 * gradient
                moment2[name] = 0.99 * moment2[name] + 0.01 * gradient**2
                self.weights[name] -= (
                    lr * moment1[name] / (np.sqrt(moment2[name]) + 1e-7)
                )
