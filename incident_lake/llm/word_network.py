"""A GRU language model with a class-factored softmax output layer.

Symbols are numbered by descending frequency and split into contiguous classes of increasing size. A symbol's
probability is P(class) * P(symbol | class), which replaces one large softmax with two small ones.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from heapq import heapreplace

import numpy as np

from incident_lake.llm import gru
from incident_lake.llm.batches import sizes_to_offsets, concat_ranges

_MAX_LANES = 512


@dataclass(frozen=True)
class WordNetwork:
    """Model weights, class boundaries and the EOS symbol, which also marks the start of the next document."""

    weights: gru.Weights
    class_edges: np.ndarray
    end_symbol: int

    @classmethod
    def untrained(
        cls,
        counts: np.ndarray,
        end_symbol: int,
        hidden_size: int,
        num_classes: int,
        seed: int,
    ) -> "WordNetwork":
        """Initialize a network that predicts the unigram distribution given by ``counts``."""
        rng = np.random.default_rng(seed)
        vocab_size = len(counts)
        class_edges = np.unique(
            np.ceil(np.linspace(0, 1, num_classes + 1) ** 3 * vocab_size).astype(
                np.int64
            )
        )
        weights = {
            "inputs": gru.init_normal_weights(rng, 0.3, 3, vocab_size, hidden_size),
            "recurrent": gru.init_normal_weights(
                rng, 0.5 / hidden_size**0.5, 3, hidden_size, hidden_size
            ),
            "class_output": np.zeros((len(class_edges) - 1, hidden_size), np.float32),
            "class_bias": np.log(
                np.add.reduceat(counts, class_edges[:-1]) / counts.sum()
            ).astype(np.float32),
            "symbol_output": np.zeros((vocab_size, hidden_size), np.float32),
            "symbol_bias": np.log(counts / counts.sum()).astype(np.float32),
        }
        # Stagger the gate biases so that hidden units start with different memory timescales.
        weights["inputs"][0] -= np.linspace(0, 1.5, hidden_size, dtype=np.float32)
        return cls(weights, class_edges, end_symbol)

    def window(
        self,
        inputs: np.ndarray,
        targets: np.ndarray,
        state: np.ndarray | None,
        gradients: gru.Weights | None = None,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run a forward pass over ``inputs`` of shape (time, batch), starting from the hidden ``state``.

        Returns the natural log probabilities of the targets and the final hidden state. If ``gradients`` is given,
        it is filled with the gradients of the mean loss, with backpropagation truncated at the start of the window.
        """
        weights = self.weights
        tape = None if gradients is None else []
        states = gru.forward(
            weights["inputs"],
            weights["recurrent"],
            inputs,
            state,
            self.end_symbol,
            tape,
        )
        class_sizes = np.diff(self.class_edges)
        target_classes = np.repeat(
            np.arange(len(class_sizes), dtype=np.uint16), class_sizes
        )[targets.ravel()]
        order = np.argsort(target_classes, kind="stable")
        hidden = states.reshape(targets.size, -1).take(order, axis=0)
        sorted_targets = targets.ravel()[order]
        row_offsets = sizes_to_offsets(
            np.bincount(target_classes, minlength=len(class_sizes))
        )
        softmax_groups = [("class", slice(0, None), slice(None), target_classes[order])]
        for class_id in np.flatnonzero((class_sizes > 1) & (np.diff(row_offsets) > 0)):
            output_slice = slice(*self.class_edges[class_id : class_id + 2])
            row_slice = slice(*row_offsets[class_id : class_id + 2])
            softmax_groups.append(
                ("symbol", output_slice, row_slice, sorted_targets[row_slice])
            )

        target_probs = np.ones(targets.size)
        d_hidden = np.zeros_like(hidden)
        if gradients is not None:
            gradients.update(
                {name: np.zeros_like(value) for name, value in weights.items()}
            )
        for layer, output_slice, row_slice, labels in softmax_groups:
            weight = weights[f"{layer}_output"][output_slice]
            bias = weights[f"{layer}_bias"][output_slice]
            probs = gru.softmax(weight, bias, hidden[row_slice])
            target_indices = (labels - output_slice.start, np.arange(len(labels)))
            target_probs[row_slice] *= probs[target_indices]
            if gradients is not None:
                probs[target_indices] -= 1
                gradients[f"{layer}_output"][output_slice] = (
                    probs @ hidden[row_slice] / targets.size
                )
                gradients[f"{layer}_bias"][output_slice] = (
                    probs.sum(axis=1) / targets.size
                )
                d_hidden[row_slice] += probs.T @ (weight / targets.size)
        inverse_order = np.empty_like(order)
        inverse_order[order] = np.arange(len(order))
        if gradients is not None:
            d_states = d_hidden.take(inverse_order, axis=0).reshape(states.shape)
            gru_gradients = gru.backward(
                weights["inputs"], weights["recurrent"], inputs, tape, d_states
            )
            gradients["inputs"], gradients["recurrent"] = gru_gradients
        return (
            np.log(np.maximum(target_probs, 1e-90))[inverse_order].reshape(
                targets.shape
            ),
            states[-1],
        )

    def train(
        self,
        streams: Iterable[np.ndarray],
        window_size: int,
        max_batch_size: int,
        learning_rate: float,
    ) -> int:
        """Train in place on streams of complete documents and return the number of symbols processed.

        Each stream is reshaped into a batch of sequences, wrapping around to pad the last one. Uses truncated
        backpropagation through time: the hidden state carries over between windows, but gradients do not.
        """
        optimizer, num_symbols = gru.Adam(self.weights), 0
        for stream in streams:
            shape = (
                batch_size := min(max_batch_size, -(-len(stream) // window_size))
            ), -(-len(stream) // batch_size)
            inputs, targets = (
                np.resize(values, shape).T.copy()
                for values in (np.roll(stream, 1), stream)
            )
            state = None
            gradients = {}
            num_symbols = num_symbols + len(stream)
            for start in range(0, len(targets), window_size):
                _, state = self.window(
                    inputs[start : start + window_size],
                    targets[start : start + window_size],
                    state,
                    gradients,
                )
                optimizer.step(gradients, learning_rate)
        return num_symbols

    def log_likelihoods(
        self, stream: np.ndarray, doc_offsets: np.ndarray, window_size: int
    ) -> np.ndarray:
        """Return the natural log-likelihood of each document in a stream.

        Documents are packed into a batch of sequences, and are never split across sequences.
        """
        doc_lengths = np.diff(doc_offsets)
        batch_size = min(_MAX_LANES, len(stream) // doc_lengths.max())
        length_heap = [(0, seq_index) for seq_index in range(batch_size)]
        assignments = np.empty((2, len(doc_lengths)), np.int64)
        for doc_index in np.argsort(-doc_lengths).tolist():
            seq_length, seq_index = assignments[:, doc_index] = length_heap[0]
            heapreplace(
                length_heap, (seq_length + int(doc_lengths[doc_index]), seq_index)
            )
        flat_indices = concat_ranges(
            assignments[0], doc_lengths
        ) * batch_size + np.repeat(assignments[1], doc_lengths)
        packed = np.full(
            (max(length_heap)[0] + 1, batch_size), self.end_symbol, stream.dtype
        )
        inputs, targets = packed[:-1], packed[1:]
        targets.ravel()[flat_indices] = stream
        log_probs = np.empty(targets.shape, np.float32)
        state = None
        for start in range(0, len(targets), window_size):
            time_slice = slice(start, start + window_size)
            log_probs[time_slice], state = self.window(
                inputs[time_slice], targets[time_slice], state
            )
        return np.add.reduceat(
            log_probs.ravel()[flat_indices], doc_offsets[:-1], dtype=np.float64
        )
