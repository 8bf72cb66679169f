"""Language identification with a bidirectional GRU over UTF-8 bytes.

Each text is split into consecutive windows. The hidden states of a forward and a backward layer are concatenated
to predict language probabilities for every byte, which are then mean-pooled per document.
The network is trained with backpropagation through time on a bounded sample; inference runs on the executors.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    floor,
    greatest,
    lit,
    octet_length,
    when,
)

from incident_lake.llm import gru
from incident_lake.llm.batches import (
    sizes_to_offsets,
    chunks,
    map_batches,
    concat_ranges,
    get_binary_buffers,
)
from incident_lake.llm.corpus import deterministic_uniform, select_texts

UNDETERMINED = "und"

# The padding symbol's input weights stay zero, so the backward layer reaches a text's last byte with a zero state.
_PADDING = 256
_DIRECTIONS = {"forwards": slice(None), "backwards": slice(None, None, -1)}
_CHUNK_BYTES = 1 << 20
_LANES = 512


@dataclass(frozen=True)
class LanguageSettings:
    """Network size and training hyperparameters.

    Training uses at most ``sample_documents`` labelled documents, sampled evenly from the ``max_languages`` most
    frequent languages, and reads ``excerpt_bytes`` from a random offset in each. Prediction reads every byte.
    """

    sample_documents: int = 8_000
    max_languages: int = 256
    excerpt_bytes: int = 1_024
    width: int = 8
    window: int = 64
    steps: int = 240
    windows_per_step: int = 96
    learning_rate: float = 0.03
    seed: int = 7


def _to_symbol_windows(data: np.ndarray, window_size: int) -> np.ndarray:
    """Lowercase ASCII letters and return a sliding window view with a window at every byte offset."""
    lowercased = np.frombuffer(data.tobytes().lower() + bytes(window_size), np.uint8)
    return sliding_window_view(lowercased.astype(np.int16), window_size)


def _gather_windows(
    symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Gather the windows at ``starts`` into a (step, batch) array, padding past the end of each text."""
    return np.where(
        np.arange(symbols.shape[1])[:, None] < ends - starts,
        symbols[starts].T,
        _PADDING,
    )


def _compute_hidden_states(
    weights: gru.Weights, windows: np.ndarray, tapes: dict[str, list]
) -> np.ndarray:
    """Return the concatenated forward and backward hidden states, one row per position."""
    layer_states = [
        gru.forward(
            weights[f"{name}_inputs"],
            weights[f"{name}_recurrent"],
            windows[order],
            tape=tapes.get(name),
        )[order]
        for name, order in _DIRECTIONS.items()
    ]
    return np.concatenate(layer_states, axis=2).reshape(windows.size, -1)


def predict_byte_probabilities(weights: gru.Weights, windows: np.ndarray) -> np.ndarray:
    """Return per-byte probabilities with shape (language, step, batch). Padding is masked to zero."""
    probs = gru.softmax(
        weights["output"], weights["bias"], _compute_hidden_states(weights, windows, {})
    )
    return probs.reshape(-1, *windows.shape) * (windows != _PADDING)


def compute_gradients(
    weights: gru.Weights, windows: np.ndarray, labels: np.ndarray
) -> gru.Weights:
    """Compute gradients of the mean per-byte cross-entropy, labelling each byte with its window's language."""
    tapes = {name: [] for name in _DIRECTIONS}
    states = _compute_hidden_states(weights, windows, tapes)
    valid_mask = (windows != _PADDING).ravel()
    d_logits = gru.softmax(weights["output"], weights["bias"], states)
    d_logits[np.tile(labels, len(windows)), np.arange(windows.size)] -= 1
    d_logits *= valid_mask / valid_mask.sum()
    gradients = {"output": d_logits @ states, "bias": d_logits.sum(axis=1)}
    for (name, order), output_weights in zip(
        _DIRECTIONS.items(), np.split(weights["output"], 2, axis=1)
    ):
        input_key = f"{name}_inputs"
        recurrent_key = f"{name}_recurrent"
        d_states = (d_logits.T @ output_weights).reshape(*windows.shape, -1)
        gradients[input_key], gradients[recurrent_key] = gru.backward(
            weights[input_key],
            weights[recurrent_key],
            windows[order],
            tapes[name],
            d_states[order],
        )
        gradients[input_key][:, _PADDING] = 0
    return gradients


def init_weights(
    num_languages: int, hidden_size: int, rng: np.random.Generator
) -> gru.Weights:
    """Initialise the weights of an untrained network."""
    weights = {
        "output": gru.init_normal_weights(rng, 0.1, num_languages, 2 * hidden_size),
        "bias": np.zeros(num_languages, np.float32),
    }
    for name in _DIRECTIONS:
        weights[f"{name}_recurrent"] = gru.init_normal_weights(
            rng, 0.5 / hidden_size**0.5, 3, hidden_size, hidden_size
        )
        input_weights = weights[f"{name}_inputs"] = gru.init_normal_weights(
            rng, 0.2, 3, _PADDING + 1, hidden_size
        )
        # Stagger the update gate bias so that hidden units start with different memory timescales.
        input_weights[0] -= np.linspace(0, 1.5, hidden_size, dtype=np.float32)
        input_weights[:, _PADDING] = 0
    return weights


def _train(
    excerpts: list[bytes], labels: np.ndarray, settings: LanguageSettings
) -> gru.Weights:
    rng = np.random.default_rng(settings.seed)
    sizes = np.array([len(excerpt) for excerpt in excerpts])
    offsets = sizes_to_offsets(sizes)
    symbols = _to_symbol_windows(
        np.frombuffer(b"".join(excerpts), np.uint8), settings.window
    )
    sample_weights = 1 / np.bincount(labels)[labels]
    optimiser = gru.Adam(init_weights(labels.max() + 1, settings.width, rng))
    for step in range(settings.steps):
        rows = rng.choice(
            len(labels),
            settings.windows_per_step,
            p=sample_weights / sample_weights.sum(),
        )
        starts = offsets[rows] + rng.integers(
            np.maximum(sizes[rows] - settings.window, 0) + 1
        )
        gradients = compute_gradients(
            optimiser.weights,
            _gather_windows(symbols, starts, offsets[rows + 1]),
            labels[rows],
        )
        optimiser.step(
            gradients, settings.learning_rate * min(1, 2 - 2 * step / settings.steps)
        )
    return optimiser.weights


def _mean_pool_probabilities(
    weights: gru.Weights, texts: pa.Array, window_size: int
) -> np.ndarray:
    """Average the per-byte probabilities of each text, returning shape (document, language)."""
    data, offsets = get_binary_buffers(texts)
    symbols = _to_symbol_windows(data, window_size)
    window_counts = -(-np.diff(offsets) // window_size)
    doc_indices = np.repeat(np.arange(len(texts)), window_counts)
    starts = offsets[doc_indices] + concat_ranges(0, window_counts) * window_size
    sums = np.zeros((len(texts), len(weights["bias"])))
    for batch_start in range(0, len(doc_indices), _LANES):
        batch = slice(batch_start, batch_start + _LANES)
        probs = predict_byte_probabilities(
            weights,
            _gather_windows(symbols, starts[batch], offsets[doc_indices[batch] + 1]),
        )
        np.add.at(sums, doc_indices[batch], probs.sum(axis=1).T)
    return sums / np.maximum(sums.sum(axis=1, keepdims=True), 1e-9)


@dataclass(frozen=True)
class LanguageIdentifier:
    """A trained language classifier and its language labels."""

    languages: list[str]
    weights: gru.Weights
    window: int

    @classmethod
    def fit(
        cls, docs: DataFrame, settings: LanguageSettings = LanguageSettings()
    ) -> "LanguageIdentifier":
        """Train on ``text`` and ``lang``, skipping documents with no language label or no letters."""
        labelled = select_texts(docs, col("lang").cast("string")).filter(
            col("lang").isNotNull()
        )
        lang_counts = (
            labelled.groupBy("lang")
            .count()
            .orderBy(desc("count"), "lang")
            .limit(settings.max_languages)
        )
        # Approximate a random rank within each language, so taking the lowest ranks gives a balanced sample.
        rank = deterministic_uniform("language sample") * col("count")
        start = 1 + floor(
            deterministic_uniform("excerpt")
            * greatest(octet_length("text") - settings.excerpt_bytes, lit(0))
        )
        excerpt = (
            col("text")
            .cast("binary")
            .substr(start.cast("int"), lit(settings.excerpt_bytes))
        )
        candidates = labelled.join(broadcast(lang_counts), "lang").filter(
            rank < settings.sample_documents
        )
        candidates = candidates.filter(col("text").rlike(r"\p{L}")).select(
            rank.alias("turn"), "lang", excerpt.alias("excerpt")
        )
        sample = (
            candidates.orderBy(*candidates.columns)
            .limit(settings.sample_documents)
            .collect()
        )
        if not sample:
            return cls([], {}, settings.window)
        languages, labels = np.unique([row.lang for row in sample], return_inverse=True)
        return cls(
            languages.tolist(),
            _train([row.excerpt for row in sample], labels, settings),
            settings.window,
        )

    def predict(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, the most likely language ``lang_pred`` and its mean-pooled probability ``score``.

        Only the text is used. Irregular rows are handled as described in ``corpus``. Null texts and texts with no
        letters get ``und`` with score 0, as do all texts if the model has no languages. Ties go to the language
        that sorts first.
        """
        texts = select_texts(docs)
        if not self.languages:
            return texts.select(
                "doc_id", lit(UNDETERMINED).alias("lang_pred"), lit(0.0).alias("score")
            )

        def predict_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            labels = pa.array([*self.languages, UNDETERMINED])
            for chunk in chunks(batches, _CHUNK_BYTES):
                probs = _mean_pool_probabilities(
                    self.weights, chunk["text"], self.window
                )
                predicted = labels.take(
                    np.where(
                        probs.any(axis=1), probs.argmax(axis=1), len(self.languages)
                    )
                )
                yield pa.record_batch(
                    {
                        "doc_id": chunk["doc_id"],
                        "lang_pred": predicted,
                        "score": probs.max(axis=1),
                    }
                )

        cleaned_texts = texts.withColumn(
            "text", when(col("text").rlike(r"\p{L}"), col("text")).otherwise("")
        )
        return map_batches(
            cleaned_texts,
            predict_batches,
            "doc_id bigint, lang_pred string, score double",
        )
