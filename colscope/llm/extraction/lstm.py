"""A NumPy implementation of a bidirectional LSTM for binary sequence labelling."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

# Decay rates for Adam's first and second moment estimates (beta1 and beta2).
MOMENTUM, SCALE_MEMORY = 0.9, 0.99
# Maximum items per inference batch, including padding. A longer sequence gets its own batch.
PADDED_ITEMS = 2**12


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def pad(sequences: Sequence[np.ndarray]) -> np.ndarray:
    """Stack sequences into a time-major array, right-padding the shorter ones with zeros."""
    padded = np.zeros(
        (max(map(len, sequences)), len(sequences), *sequences[0].shape[1:]),
        sequences[0].dtype,
    )
    for index, sequence in enumerate(sequences):
        padded[: len(sequence), index] = sequence
    return padded


def _reverse_sequences(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Reverse each sequence along the time axis, keeping its padding at the end."""
    timesteps = np.arange(len(values))[:, None]
    return values[
        np.where(timesteps < lengths, lengths - 1 - timesteps, timesteps),
        np.arange(len(lengths)),
    ]


class _ForwardCache(NamedTuple):
    """Activations from a forward pass. The recurrent arrays have the axes (time, direction, sequence, unit)."""

    inputs: np.ndarray
    gates: np.ndarray
    cells: np.ndarray
    states: np.ndarray
    summary: np.ndarray
    logits: np.ndarray


@dataclass(frozen=True)
class BiLstm:
    """A dense embedding layer followed by a bidirectional LSTM and a logistic output layer.

    Each item's label is predicted from its embedding and both hidden states, so it depends on the whole sequence.
    """

    weights: dict[str, np.ndarray]

    @classmethod
    def untrained(
        cls, num_features: int, embed_dim: int, units: int, rng: np.random.Generator
    ) -> "BiLstm":
        """Create a randomly initialised model with embedding size ``embed_dim`` and ``units`` cells per direction."""

        def init_weights(*shape: int) -> np.ndarray:
            return rng.normal(0, shape[-2] ** -0.5, shape)

        # Gate order is input, forget, output, candidate. A positive forget bias preserves cell state early in training.
        gate_bias = np.tile(np.repeat([0.0, 2.0, 0.0, 0.0], units), (2, 1, 1))
        weights = {
            "embed": init_weights(num_features, embed_dim),
            "embed_bias": np.zeros(embed_dim),
            "input": init_weights(2, embed_dim, 4 * units),
            "recurrent": init_weights(2, units, 4 * units),
            "gate_bias": gate_bias,
            "output": init_weights(embed_dim + 2 * units, 1).ravel(),
            "output_bias": np.zeros(1),
        }
        return cls(
            {name: values.astype(np.float32) for name, values in weights.items()}
        )

    def label(self, sequences: Sequence[np.ndarray]) -> list[np.ndarray]:
        """Predict a boolean label for every item, without truncation. Sequences are batched by length."""
        labels = [np.zeros(0, bool)] * len(sequences)
        pending = sorted(
            (i for i in range(len(sequences)) if len(sequences[i])),
            key=lambda i: -len(sequences[i]),
        )
        while pending:
            batch_size = max(PADDED_ITEMS // len(sequences[pending[0]]), 1)
            batch_indices, pending = pending[:batch_size], pending[batch_size:]
            lengths = np.array([len(sequences[i]) for i in batch_indices])
            logits = self._forward(
                pad([sequences[i] for i in batch_indices]), lengths
            ).logits
            for column, index in enumerate(batch_indices):
                labels[index] = logits[: lengths[column], column] > 0
        return labels

    def _forward(self, features: np.ndarray, lengths: np.ndarray) -> _ForwardCache:
        weights = self.weights
        units = self.weights["recurrent"].shape[1]
        embedded = np.maximum(features @ weights["embed"] + weights["embed_bias"], 0)
        inputs = np.stack([embedded, _reverse_sequences(embedded, lengths)], axis=1)
        gates = inputs @ weights["input"] + weights["gate_bias"]
        cells, states = np.zeros(
            (2, len(features) + 1, 2, len(lengths), units), gates.dtype
        )
        in_gate, forget_gate, out_gate, candidate = np.split(gates, 4, axis=-1)
        for t, gates_t in enumerate(gates):
            gates_t += states[t] @ weights["recurrent"]
            gates_t[..., :-units], gates_t[..., -units:] = _sigmoid(
                gates_t[..., :-units]
            ), np.tanh(gates_t[..., -units:])
            cells[t + 1] = forget_gate[t] * cells[t] + in_gate[t] * candidate[t]
            states[t + 1] = out_gate[t] * np.tanh(cells[t + 1])
        encoded = np.concatenate(
            [embedded, states[1:, 0], _reverse_sequences(states[1:, 1], lengths)],
            axis=-1,
        )
        return _ForwardCache(
            inputs,
            gates,
            cells,
            states,
            encoded,
            encoded @ weights["output"] + weights["output_bias"],
        )

    def loss_and_gradients(
        self, features: np.ndarray, labels: np.ndarray, lengths: np.ndarray
    ) -> tuple[float, dict[str, np.ndarray]]:
        """Return the mean cross-entropy, excluding padding, and its gradients via backpropagation through time."""
        weights = self.weights
        cache = self._forward(features, lengths)
        embed_dim = weights["input"].shape[1]
        units = weights["recurrent"].shape[1]
        loss_weights = (
            (np.arange(len(features))[:, None] < lengths) / lengths.sum()
        ).astype(cache.logits.dtype)
        loss = float(
            (
                loss_weights * (np.logaddexp(0, cache.logits) - labels * cache.logits)
            ).sum()
        )
        d_logits = loss_weights * (_sigmoid(cache.logits) - labels)
        d_embedded, d_fwd, d_bwd = np.split(
            d_logits[..., None] * weights["output"],
            [embed_dim, embed_dim + units],
            axis=-1,
        )

        d_gates = self._through_time(
            cache, np.stack([d_fwd, _reverse_sequences(d_bwd, lengths)], axis=1)
        )
        d_inputs = d_gates @ weights["input"].swapaxes(1, 2)
        d_embedded = (
            d_embedded + d_inputs[:, 0] + _reverse_sequences(d_inputs[:, 1], lengths)
        ) * (cache.inputs[:, 0] > 0)
        return loss, {
            "embed": (features.swapaxes(1, 2) @ d_embedded).sum(axis=0),
            "embed_bias": d_embedded.sum(axis=(0, 1)),
            "input": (cache.inputs.swapaxes(2, 3) @ d_gates).sum(axis=0),
            "recurrent": (cache.states[:-1].swapaxes(2, 3) @ d_gates).sum(axis=0),
            "gate_bias": d_gates.sum(axis=(0, 2))[:, None],
            "output": (d_logits[..., None] * cache.summary).sum(axis=(0, 1)),
            "output_bias": d_logits.sum()[None],
        }

    def _through_time(self, cache: _ForwardCache, d_states: np.ndarray) -> np.ndarray:
        """Backpropagate the output layer's hidden state gradients through time to the gate pre-activations."""
        in_gate, forget_gate, out_gate, candidate = np.split(cache.gates, 4, axis=-1)
        tanh_cells = np.tanh(cache.cells[1:])
        local_grads = [
            candidate * in_gate * (1 - in_gate),
            cache.cells[:-1] * forget_gate * (1 - forget_gate),
        ]
        local_grads += [
            tanh_cells * out_gate * (1 - out_gate),
            in_gate * (1 - candidate**2),
        ]
        d_gates = np.concatenate(local_grads, axis=-1)
        cell_local_grad = out_gate * (1 - tanh_cells**2)
        recurrent_transposed = self.weights["recurrent"].swapaxes(1, 2)
        d_hidden = 0
        d_cell = 0
        for t in reversed(range(len(d_gates))):
            d_hidden = d_hidden + d_states[t]
            d_cell = d_cell + d_hidden * cell_local_grad[t]
            d_gates[t] *= np.concatenate([d_cell, d_cell, d_hidden, d_cell], axis=-1)
            d_hidden = d_gates[t] @ recurrent_transposed
            d_cell = d_cell * forget_gate[t]
        return d_gates

    def train(
        self, batches: Sequence[Sequence[tuple[np.ndarray, np.ndarray]]], lr: float
    ) -> None:
        """Run one Adam step per batch of (features, labels), decaying the learning rate ``lr`` linearly to 0."""
        first_moments = {
            name: np.zeros_like(values) for name, values in self.weights.items()
        }
        second_moments = {
            name: np.zeros_like(values) for name, values in self.weights.items()
        }
        for step, batch in enumerate(batches, 1):
            features, labels = zip(*batch)
            _, gradients = self.loss_and_gradients(
                pad(features), pad(labels), np.array(list(map(len, labels)))
            )
            step_size = (
                lr
                * (1 - (step - 1) / len(batches))
                * (1 - SCALE_MEMORY**step) ** 0.5
                / (1 - MOMENTUM**step)
            )
            for name, gradient in gradients.items():
                first_moments[name] += (1 - MOMENTUM) * (gradient - first_moments[name])
                second_moments[name] += (1 - SCALE_MEMORY) * (
                    gradient**2 - second_moments[name]
                )
                self.weights[name] -= (
                    step_size
                    * first_moments[name]
                    / (np.sqrt(second_moments[name]) + 1e-8)
                )
