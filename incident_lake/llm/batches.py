"""Helpers for processing Arrow batches of text in chunks of bounded size."""

import ctypes
import sys
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

_MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def release_memory() -> None:
    """Release this process's freed memory to the operating system."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Run ``mapInArrow`` on document-sized rows while limiting executor memory overhead.

    Batches are limited to 8 MiB unless the session already sets a limit. Python workers are reused across tasks,
    so freed memory is released to the operating system after each task.
    """
    if df.sparkSession.conf.get(_MAX_BATCH_BYTES_KEY, None) is None:
        df.sparkSession.conf.set(_MAX_BATCH_BYTES_KEY, "8m")

    def apply_and_release(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from func(batches)
        release_memory()

    return df.mapInArrow(apply_and_release, schema)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert item sizes to start offsets, followed by the end offset of the last item."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start .. start + size - 1`` into one array."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def find_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(values))


def chunk_by_size(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Split items into consecutive slices. A slice may exceed ``target_size`` by less than its last item's size."""
    starts, _ = find_runs(sizes_to_offsets(sizes)[:-1] // target_size)
    return (slice(*bounds) for bounds in pairwise([*starts.tolist(), len(sizes)]))


def chunks(
    batches: Iterable[pa.RecordBatch], target_bytes: int, column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into chunks holding about ``target_bytes`` of ``column``."""
    for batch in batches:
        for row_slice in chunk_by_size(
            pc.binary_length(batch[column]).to_numpy(), target_bytes
        ):
            yield batch[row_slice]


def get_binary_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer (zero-copy) and offsets of a string or binary array that has no nulls."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array by splitting a flat array at the given element offsets."""
    offsets_buffer = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, pa.py_buffer(values)]
    )


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace and return the flattened non-empty words and each text's offsets."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    empty_indices = np.flatnonzero(pc.binary_length(words).to_numpy() == 0)
    offsets = word_lists.offsets.to_numpy().astype(np.int64)
    if len(empty_indices):
        words = words.filter(pc.not_equal(words, ""))
    return words, offsets - np.searchsorted(empty_indices, offsets)
