"""Text tokenization using a vocabulary file from the ``tokenizers`` library."""

import os
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from incident_lake.llm.batches import (
    to_binary_array,
    chunks,
    map_batches,
    get_binary_buffers,
    release_memory,
)

# One tuple per batch of documents: (doc_id column, concatenated token ids, document boundary offsets).
EncodedBatches = Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]

_CHUNK_BYTES = 1 << 20
_WORDS_PER_CALL = 64
_WORD_SEPARATOR = b" zoo"
# Lookup table of the bytes that can start a UTF-8 encoded whitespace character.
_WHITESPACE_LEAD_BYTES = np.isin(np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])
_BATCHABLE_PREFIXES = {
    bytes([lead, byte])
    for lead in b" .,"
    for byte in range(256)
    if lead in b".," or not _WHITESPACE_LEAD_BYTES[byte]
}
_ASCII_LETTERS = np.array([bytes([byte]).isalpha() for byte in range(256)])
_FOLDING = bytes(range(256)).lower().replace(b"\n", b" ")
_FIRST_COMBINING_LEAD = 0xCC


class WordCache:
    """Fixed-size cache mapping words to serialized token ids, about 45 MB by default.

    There is no eviction, as the first words seen include the frequent ones. Words and their ids are stored in one
    contiguous buffer. A lookup hashes the word to a single slot and compares bytes to detect collisions.
    """

    def __init__(self, capacity: int = 1 << 20) -> None:
        self._slots = np.zeros(3 * capacity, np.int32)
        self._edges = np.zeros(2 * capacity, np.int32)
        # Unused slots point to the first two entries, which are empty sentinels.
        self._data = np.zeros(24 * capacity, np.uint8)
        self._count = 2

    def ids_of(
        self, words: pa.Array, encode_fn: Callable[[list[bytes]], dict[bytes, bytes]]
    ) -> pa.Array:
        """Return the token ids of distinct words. Cache misses are encoded, and cached if there is room."""
        buffers = [None, pa.py_buffer(self._edges), pa.py_buffer(self._data)]
        entries = pa.Array.from_buffers(pa.binary(), self._count, buffers)
        word_bytes = words.to_numpy(False)
        slots = np.fromiter(map(hash, word_bytes), np.int64, len(words)) % len(
            self._slots
        )
        entry_indices = self._slots[slots]
        is_miss = pc.not_equal(entries.take(entry_indices), words).to_numpy(False)
        ids_by_word = encode_fn(new_words := word_bytes[is_miss].tolist())
        new_ids = pa.array(list(map(ids_by_word.get, new_words)), pa.binary())
        is_free_slot = entry_indices[is_miss] == 0
        self._keep(
            words.filter(is_miss).filter(is_free_slot),
            new_ids.filter(is_free_slot),
            slots[is_miss][is_free_slot],
        )
        return pc.replace_with_mask(entries.take(entry_indices + 1), is_miss, new_ids)

    def _keep(self, words: pa.Array, token_ids: pa.Array, slots: np.ndarray) -> None:
        start = self._count
        end = self._count + 2 * len(slots)
        used_bytes = int(self._edges[self._count])
        data, offsets = get_binary_buffers(
            pa.concat_arrays([words, token_ids]).take(
                np.arange(end - start).reshape(2, -1).T.ravel()
            )
        )
        if end < len(self._edges) and used_bytes + len(data) <= len(self._data):
            (
                self._data[used_bytes : used_bytes + len(data)],
                self._edges[start : end + 1],
            ) = (data, used_bytes + offsets)
            self._slots[slots], self._count = np.arange(start, end, 2), end


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer definition and the EOS token id appended to every document. Serialized with each Spark task.

    With ``by_words``, a worker encodes each distinct word once, including its leading space. This is equivalent to
    encoding the full text if the tokenizer never merges across the start of a word or merges a letter with a full
    stop or comma, as with byte-level and end-of-word BPE. Disable it for other tokenizers.
    """

    definition: str = field(repr=False)
    size: int
    end_id: int
    by_words: bool = True

    @classmethod
    def load(
        cls,
        file_name: str,
        tokenizer_dir: str | None = None,
        end_id: int = 2,
        by_words: bool = True,
    ) -> "Vocabulary":
        """Load a tokenizer file from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
        definition = Path(
            tokenizer_dir or os.environ["TOKENIZER_DIR"], file_name
        ).read_text(encoding="utf-8")
        return cls(
            definition,
            max(Tokenizer.from_str(definition).get_vocab_size(), end_id + 1),
            end_id,
            by_words,
        )

    @property
    def id_type(self) -> str:
        """The narrowest little-endian NumPy dtype (uint16 or uint32) that fits every token id."""
        return "<u2" if self.size <= 1 << 16 else "<u4"

    def apply(
        self,
        texts: DataFrame,
        transform_fn: Callable[[EncodedBatches], Iterator[pa.RecordBatch]],
        schema: str,
    ) -> DataFrame:
        """Tokenize each partition of ``doc_id`` and ``text``, and apply ``transform_fn`` to the encoded batches."""
        # Workers reuse their copy of a broadcast value, so the tokenizer and word cache persist across tasks.
        worker_state = texts.sparkSession.sparkContext.broadcast([])

        def tokenize_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            if not worker_state.value:
                worker_state.value.extend([self.tokenizer(), WordCache()])
            return transform_fn(self.encode(batches, *worker_state.value))

        return map_batches(texts, tokenize_partition, schema)

    def tokenizer(self) -> Tokenizer:
        """Build the tokenizer without truncation or padding. It is single-threaded, as a Spark task has one core."""
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        release_memory()
        return tokenizer

    def encode(
        self, batches: Iterable[pa.RecordBatch], tokenizer: Tokenizer, cache: WordCache
    ) -> EncodedBatches:
        """Tokenize batches of ``doc_id`` and ``text``, appending the EOS token to each document."""
        id_dtype = np.dtype(self.id_type)
        for chunk in chunks(batches, _CHUNK_BYTES):
            data, doc_offsets = get_binary_buffers(chunk["text"])
            data = _normalize_bytes(data, tokenizer) if self.by_words else data
            boundaries = (
                _find_word_boundaries(data, doc_offsets)
                if self.by_words
                else np.unique(doc_offsets)
            )
            dict_encoded = to_binary_array(data, boundaries).dictionary_encode()
            serialized_ids = cache.ids_of(
                dict_encoded.dictionary,
                lambda words: _encode_words(tokenizer, words, id_dtype),
            )
            id_bytes, word_offsets = get_binary_buffers(
                serialized_ids.take(dict_encoded.indices)
            )
            token_offsets = (
                word_offsets[np.searchsorted(boundaries, doc_offsets)]
                // id_dtype.itemsize
            )
            ids_with_eos = np.insert(
                id_bytes.view(id_dtype), token_offsets[1:], self.end_id
            )
            yield chunk["doc_id"], ids_with_eos, token_offsets + np.arange(
                len(doc_offsets)
            )


def _encode_words(
    tokenizer: Tokenizer, words: list[bytes], id_dtype: np.dtype
) -> dict[bytes, bytes]:
    """Map each word to its serialized token ids.

    Per-call overhead dominates, so words that can safely follow a separator are batched into one tokenizer call.
    """

    def encode(text: bytes) -> np.ndarray:
        return np.array(
            tokenizer.encode_batch_fast([text.decode()], add_special_tokens=False)[
                0
            ].ids,
            id_dtype,
        )

    ids_by_word = {}
    separator_ids = encode(_WORD_SEPARATOR)
    for batch in batched(
        (word for word in words if word[:2] in _BATCHABLE_PREFIXES), _WORDS_PER_CALL
    ):
        token_ids = encode(_WORD_SEPARATOR.join(batch))
        id_bytes, end_offsets = (
            token_ids.tobytes(),
            np.flatnonzero(token_ids == separator_ids[0]) * id_dtype.itemsize,
        )
        if len(separator_ids) == 1 and len(end_offsets) == len(batch) - 1:
            spans = map(
                slice,
                [0, *(end_offsets + id_dtype.itemsize).tolist()],
                [*end_offsets.tolist(), None],
            )
            ids_by_word.update(zip(batch, (id_bytes[span] for span in spans)))
    return ids_by_word | {
        word: encode(word).tobytes() for word in words if word not in ids_by_word
    }


def _normalize_bytes(data: np.ndarray, tokenizer: Tokenizer) -> np.ndarray:
    """Lowercase ASCII and replace newlines with spaces if the tokenizer does so anyway, to reduce word cardinality.

    Bytes before a possible combining mark are preserved. The input is returned unchanged if the normalized text
    would contain one of the tokenizer's added tokens.
    """
    if not tokenizer.normalizer or tokenizer.normalizer.normalize_str("A\nZ") != "a z":
        return data
    normalized = bytearray(data).translate(_FOLDING)
    base_char_positions = np.flatnonzero(data[1:] >= _FIRST_COMBINING_LEAD)
    if any(
        token.content.encode() in normalized
        for token in tokenizer.get_added_tokens_decoder().values()
    ):
        return data
    result = np.frombuffer(normalized, np.uint8)
    result[base_char_positions] = data[base_char_positions]
    return result


def _find_word_boundaries(data: np.ndarray, doc_offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets at which to split text into words.

    These are document boundaries, spaces not followed by whitespace, and full stops or commas after an ASCII letter.
    """
    spaces = np.flatnonzero(data[:-1] == ord(" "))
    punctuation = np.flatnonzero((data == ord(".")) | (data == ord(",")))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[spaces], is_boundary[punctuation] = ~_WHITESPACE_LEAD_BYTES.take(
        data.take(spaces + 1)
    ), _ASCII_LETTERS.take(data.take(punctuation - 1))
    is_boundary[doc_offsets - 1] = False
    is_boundary[doc_offsets] = True
    return np.flatnonzero(is_boundary)
