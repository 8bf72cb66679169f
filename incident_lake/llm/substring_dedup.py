"""Remove substrings that already occur in an earlier document, using a distributed suffix array.

A *window* is the first ``length`` bytes of a suffix. Equal windows must reach the same task, but shuffling each one
would multiply the corpus size by the window length. Windows are therefore partitioned by their *anchor* (minimizer),
the 12-byte substring with the smallest hash. About twenty consecutive windows share an anchor and are shuffled as one
*segment*, and the segments that one input slice sends to one bucket form a *block*. Each bucket's suffixes are sorted
by ``suffix_sort``; among suffixes of equal rank, those outside the earliest document are duplicates.

Skew from hot keys is mitigated in two ways. A segment that occurs in an earlier document of the same slice is shuffled
without its text, and windows with very frequent anchors are partitioned individually by a hash of the whole window.
"""

from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    desc,
    get,
    lit,
    octet_length,
    sort_array,
)

from incident_lake.llm.batches import (
    to_binary_array,
    sizes_to_offsets,
    chunks,
    map_batches,
    chunk_by_size,
    concat_ranges,
    get_binary_buffers,
    find_runs,
)
from incident_lake.llm.corpus import (
    deterministic_uniform,
    materialize_with_broadcast_hint,
    select_texts,
)
from incident_lake.llm.suffix_sort import rank_suffixes, word_offsets, view_as_words
from incident_lake.operators.skew import BROADCAST_ROWS, choose_task_count

_ANCHOR_BYTES = 12
# A segment's document and byte offset, its window count, and the anchor's offset within the segment.
_SEGMENT_DTYPE = np.dtype(
    [("doc_id", "<i8"), ("offset", "<i4"), ("windows", "<i2"), ("anchor", "<i2")]
)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SLICE_BYTES = 4 << 20
_SCAN_BYTES = 1 << 15
_SORT_SUFFIXES = 1 << 17
# Fraction of documents sampled to detect frequent anchors. These affect only partitioning, never results.
_SAMPLE_FRACTION = 1 / 64
# Blocks shrink as the bucket count grows. Below this many segments, compressing a block costs more than sorting it.
_MIN_SEGMENTS_TO_PACK = 32
_SEGMENT_BLOCK_SCHEMA = pa.schema(
    {
        "bucket": pa.int64(),
        "packed": pa.bool_(),
        "segments": pa.binary(),
        "text": pa.binary(),
    }
)


class _SegmentBlock(NamedTuple):
    """A deserialized block of segments in one bucket. Blocks of known duplicates have no text."""

    bucket: int
    segments: np.ndarray
    text: np.ndarray | None


def _hash_windows(
    data: np.ndarray, starts: np.ndarray | slice, length: int
) -> np.ndarray:
    """Hash the ``length`` bytes at each start position."""
    words = view_as_words(data).view(np.uint64)
    hashes = np.uint64(length)
    for offset in word_offsets(length):
        hashes = (hashes ^ hashes >> 32 ^ words[offset:][starts]) * _HASH_MULTIPLIER
    return hashes


def _iter_slices(
    batches: Iterable[pa.RecordBatch], length: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Split the concatenated texts into slices of bounded size, each with the segments that start in it.

    Yields the slice's bytes and its ``_SEGMENT_DTYPE`` rows, extended with each segment's ``start`` in those bytes.
    """
    for chunk in chunks(batches, _SLICE_BYTES):
        buffer, doc_offsets = get_binary_buffers(chunk["text"])
        for slice_start in range(0, len(buffer) - length + 1, 2 * _SLICE_BYTES):
            data = buffer[slice_start : slice_start + 2 * _SLICE_BYTES + length - 1]
            starts, counts, anchors = _find_anchor_runs(
                data, doc_offsets - slice_start, length
            )
            doc_indices = (
                np.searchsorted(doc_offsets, slice_start + starts, side="right") - 1
            )
            segments = np.empty(len(starts), [*_SEGMENT_DTYPE.descr, ("start", "<i8")])
            segments["doc_id"], segments["offset"] = (
                chunk["doc_id"].to_numpy()[doc_indices],
                slice_start + starts - doc_offsets[doc_indices],
            )
            segments["windows"], segments["anchor"], segments["start"] = (
                counts,
                anchors - starts,
                starts,
            )
            yield np.pad(data, (0, 2 * length)), segments[
                slice_start + starts + length <= doc_offsets[doc_indices + 1]
            ]


def _find_anchor_runs(
    data: np.ndarray, doc_offsets: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start, size and anchor position of each run of windows that share an anchor.

    Windows that cross a document boundary form separate runs.
    """
    num_windows = len(data) - length + 1
    anchors_per_window = length - _ANCHOR_BYTES + 1
    anchors = np.empty(num_windows, np.uint32)
    for scan_start in range(0, num_windows, _SCAN_BYTES):
        positions = slice(
            scan_start,
            min(scan_start + _SCAN_BYTES, num_windows) + anchors_per_window - 1,
        )
        minima = _hash_windows(data, positions, _ANCHOR_BYTES) >> 32 << 32 | np.arange(
            positions.start, positions.stop, dtype=np.uint64
        )
        covered = 1
        while covered < anchors_per_window:
            step = min(covered, anchors_per_window - covered)
            minima = np.minimum(minima[:-step], minima[step:])
            covered = covered + step
        anchors[scan_start : scan_start + _SCAN_BYTES] = minima
    is_run_start = np.concatenate([[True], anchors[1:] != anchors[:-1]])
    boundaries = np.concatenate([doc_offsets, doc_offsets - length + 1])
    is_run_start[boundaries[(boundaries >= 0) & (boundaries < num_windows)]] = True
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=num_windows), anchors[starts]


def _find_frequent_anchors(
    texts: DataFrame, length: int, bucket_bytes: int
) -> np.ndarray:
    """Return the hashes of anchors whose segments alone would fill a quarter of a bucket, estimated from a sample."""

    def count_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for data, segments in _iter_slices(batches, length):
            anchors = _hash_windows(
                data, segments["start"] + segments["anchor"], _ANCHOR_BYTES
            ).view(np.int64)
            yield pa.record_batch(
                list(np.unique(anchors, return_counts=True)), ["anchor", "segments"]
            )

    counts = map_batches(
        texts.filter(deterministic_uniform("anchors") < _SAMPLE_FRACTION),
        count_anchors,
        "anchor bigint, segments bigint",
    )
    totals = counts.groupBy("anchor").agg(F.sum("segments").alias("segments"))
    frequent_anchors = totals.filter(
        col("segments") * length > bucket_bytes * _SAMPLE_FRACTION
    )
    top_anchors = (
        frequent_anchors.orderBy(desc("segments"), "anchor")
        .limit(BROADCAST_ROWS)
        .collect()
    )
    return np.array([row.anchor for row in top_anchors], np.int64).view(np.uint64)


def _gather_segment_bytes(
    data: np.ndarray, segments: np.ndarray, length: int
) -> np.ndarray:
    """Return the concatenated bytes of the given segments."""
    rows = sliding_window_view(data, 2 * length)
    parts = [data[:0]]
    sizes = segments["windows"] + (length - 1)
    for chunk in chunk_by_size(sizes, _SLICE_BYTES):
        parts.append(
            rows[segments["start"][chunk]][
                np.arange(2 * length, dtype=np.int16) < sizes[chunk, None]
            ]
        )
    return np.concatenate(parts)


def _find_duplicates_in_slice(
    data: np.ndarray, segments: np.ndarray, length: int
) -> np.ndarray:
    """Return a mask of the segments that exactly duplicate one from an earlier document in the same slice."""
    fingerprints = _hash_windows(data, segments["start"], length) + segments[
        "windows"
    ].astype(np.uint64)
    order = np.argsort(fingerprints)
    _, sizes = find_runs(fingerprints[order])
    order = order[np.repeat(sizes > 1, sizes)]
    order = order[np.lexsort((segments["doc_id"][order], fingerprints[order]))]
    run_starts, sizes = find_runs(fingerprints[order])
    candidates = segments[order]
    originals = segments[np.repeat(order[run_starts], sizes)]
    to_verify = np.flatnonzero(
        (candidates["doc_id"] > originals["doc_id"])
        & (candidates["windows"] == originals["windows"])
    )
    is_duplicate = np.zeros(len(segments), bool)
    sizes = candidates["windows"][to_verify] + (length - 1)
    for chunk in chunk_by_size(sizes, _SLICE_BYTES):
        bytes_equal = _gather_segment_bytes(
            data, candidates[to_verify[chunk]], length
        ) == _gather_segment_bytes(data, originals[to_verify[chunk]], length)
        is_duplicate[order[to_verify[chunk]]] = np.logical_and.reduceat(
            bytes_equal, sizes_to_offsets(sizes[chunk])[:-1]
        )
    return is_duplicate


def _rows(segments: np.ndarray) -> np.ndarray:
    return segments[list(_SEGMENT_DTYPE.names)].astype(_SEGMENT_DTYPE)


def _pack(segments: np.ndarray) -> bytes:
    """Compress segment rows, delta-encoding ``doc_id`` and transposing into byte planes for the best compression ratio."""
    rows = _rows(segments)
    rows["doc_id"] = np.diff(rows["doc_id"], prepend=0)
    planes = rows.view(np.uint8).reshape(len(rows), _SEGMENT_DTYPE.itemsize).T
    codec = zstandard.ZstdCompressor(1).compressobj(planes.size)
    compressed_planes = (
        codec.compress(plane.tobytes()) + codec.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        for plane in planes
    )
    return b"".join(compressed_planes) + codec.flush()


def _unpack(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(
        _SEGMENT_DTYPE.itemsize, -1
    )
    rows = planes.T.copy().view(_SEGMENT_DTYPE).ravel()
    rows["doc_id"] = np.cumsum(rows["doc_id"])
    return rows


def _serialize_blocks(
    data: np.ndarray, segments: np.ndarray, bucket_ids: np.ndarray, length: int
) -> pa.RecordBatch:
    """Serialize one block per run of equal bucket ids. Small blocks are sliced in bulk from uncompressed flat arrays."""
    run_starts, sizes = find_runs(bucket_ids)
    if should_pack := len(segments) >= _MIN_SEGMENTS_TO_PACK * len(run_starts):
        codec = zstandard.ZstdCompressor(1)
        groups = np.split(segments, run_starts[1:])
        rows = [_pack(group) for group in groups]
        texts = [
            codec.compress(_gather_segment_bytes(data, group, length).tobytes())
            for group in groups
        ]
    else:
        offsets = sizes_to_offsets(sizes)
        rows = to_binary_array(_rows(segments), offsets)
        texts = to_binary_array(
            _gather_segment_bytes(data, segments, length),
            sizes_to_offsets(segments["windows"] + (length - 1))[offsets],
        )
    columns = [
        bucket_ids[run_starts].astype(np.int64),
        np.full(len(run_starts), should_pack),
        rows,
        texts,
    ]
    return pa.record_batch(columns, schema=_SEGMENT_BLOCK_SCHEMA)


def _deserialize_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[_SegmentBlock]:
    """Deserialize blocks from batches sorted by bucket, merging each batch's uncompressed blocks per bucket."""
    for batch in batches:
        bucket_ids = batch["bucket"].to_numpy()
        for start, size in zip(*find_runs(bucket_ids)):
            blocks = batch.slice(start, size)
            for block in blocks.filter(blocks["packed"]).to_pylist():
                text = block["text"] and np.frombuffer(
                    zstandard.decompress(block["text"]), np.uint8
                )
                yield _SegmentBlock(bucket_ids[start], _unpack(block["segments"]), text)
            if len(uncompressed := blocks.filter(pc.invert(blocks["packed"]))):
                rows, text = (
                    get_binary_buffers(uncompressed[name])[0]
                    for name in ("segments", "text")
                )
                yield _SegmentBlock(bucket_ids[start], rows.view(_SEGMENT_DTYPE), text)


def _partition_segments(
    data: np.ndarray,
    segments: np.ndarray,
    length: int,
    num_buckets: int,
    frequent_anchors: np.ndarray,
) -> Iterator[pa.RecordBatch]:
    """Partition one slice's segments into buckets. Known duplicates are emitted without their text."""
    is_duplicate = _find_duplicates_in_slice(data, segments, length)
    if is_duplicate.any():
        duplicates = {
            "bucket": int(segments["doc_id"][0] % num_buckets),
            "packed": True,
            "segments": _pack(segments[is_duplicate]),
        }
        yield pa.RecordBatch.from_pylist([duplicates], _SEGMENT_BLOCK_SCHEMA)
    segments = segments[~is_duplicate]
    partition_keys = _hash_windows(
        data, segments["start"] + segments["anchor"], _ANCHOR_BYTES
    )
    is_hot = np.isin(partition_keys, frequent_anchors)
    exploded = np.repeat(segments[is_hot], segments["windows"][is_hot])
    shifts = concat_ranges(0, segments["windows"][is_hot])
    exploded["start"], exploded["offset"] = (
        exploded["start"] + shifts,
        exploded["offset"] + shifts,
    )
    exploded["windows"], exploded["anchor"] = 1, exploded["anchor"] - shifts
    segments = np.concatenate([segments[~is_hot], exploded])
    partition_keys = np.concatenate(
        [partition_keys[~is_hot], _hash_windows(data, exploded["start"], length)]
    )
    bucket_ids = ((partition_keys >> 16) % num_buckets).astype(
        np.min_scalar_type(num_buckets)
    )
    order = np.argsort(bucket_ids, kind="stable")
    for chunk in chunk_by_size(segments["windows"][order] + (length - 1), _SLICE_BYTES):
        yield _serialize_blocks(
            data, segments[order[chunk]], bucket_ids[order[chunk]], length
        )


def _mark_repeated_windows(
    text: np.ndarray, segments: np.ndarray, length: int
) -> np.ndarray:
    """Return a mask over a bucket's text marking the start of each window that also occurs in an earlier document.

    Every window contains its anchor, with at least half of its remaining bytes on one side. If that flank occurs
    in only one document, the window cannot match another document, so its suffix is excluded from the sort.
    """
    starts = sizes_to_offsets(segments["windows"] + (length - 1))[:-1]
    flank_length = (length - _ANCHOR_BYTES) // 2
    anchors = starts + segments["anchor"]
    left_counts = np.clip(segments["anchor"] - flank_length + 1, 0, segments["windows"])
    is_repeated = np.zeros(len(text), bool)
    sides = (anchors - flank_length, starts, left_counts), (
        anchors,
        starts + left_counts,
        segments["windows"] - left_counts,
    )
    for flank_starts, window_starts, counts in sides:
        rows = np.flatnonzero(counts)
        flank_hashes = _hash_windows(
            text, flank_starts[rows], flank_length + _ANCHOR_BYTES
        )
        order = np.argsort(flank_hashes)
        rows, (run_starts, sizes) = rows[order], find_runs(flank_hashes[order])
        flank_doc_ids = segments["doc_id"][rows]
        is_shared = np.minimum.reduceat(
            flank_doc_ids, run_starts
        ) < np.maximum.reduceat(flank_doc_ids, run_starts)
        rows = rows[np.repeat(is_shared, sizes)]
        offsets = sizes_to_offsets(sizes[is_shared])
        for groups in chunk_by_size(
            np.diff(sizes_to_offsets(counts[rows])[offsets]), _SORT_SUFFIXES
        ):
            chunk = rows[offsets[groups.start] : offsets[groups.stop]]
            suffixes = concat_ranges(window_starts[chunk], counts[chunk])
            doc_ids = np.repeat(segments["doc_id"][chunk], counts[chunk])
            ranks = rank_suffixes(text, suffixes, length)
            min_doc_ids = np.full(len(suffixes), doc_ids.max())
            np.minimum.at(min_doc_ids, ranks, doc_ids)
            is_repeated[suffixes] = doc_ids > min_doc_ids[ranks]
    return is_repeated


def _build_span_batch(
    segments: np.ndarray,
    relative_starts: np.ndarray | int,
    window_counts: np.ndarray,
    length: int,
) -> pa.RecordBatch:
    starts = (segments["offset"] + relative_starts).astype(np.int32)
    ends = (starts + window_counts + (length - 1)).astype(np.int32)
    return pa.record_batch(
        {"doc_id": segments["doc_id"].copy(), "start": starts, "end": ends}
    )


def _find_bucket_spans(
    blocks: Iterator[_SegmentBlock], length: int, memory_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield the repeated spans in one bucket.

    An oversized bucket is sorted in multiple passes, carrying over only the segments that contain a first occurrence.
    """
    text_parts = []
    segment_parts = []
    remaining_bytes = memory_bytes
    block = next(blocks)
    while block:
        if block.text is None:
            yield _build_span_batch(
                block.segments, 0, block.segments["windows"], length
            )
        else:
            text_parts.append(block.text)
            segment_parts.append(block.segments)
            remaining_bytes -= len(block.text)
        block = next(blocks, None)
        if segment_parts and (remaining_bytes < 0 or not block):
            text = np.concatenate(text_parts)
            segments = np.concatenate(segment_parts)
            sizes = segments["windows"] + (length - 1)
            is_repeated = _mark_repeated_windows(text, segments, length)
            offsets = sizes_to_offsets(sizes)
            boundaries = np.flatnonzero(np.diff(is_repeated, prepend=False))
            segment_indices = (
                np.searchsorted(offsets, boundaries[::2], side="right") - 1
            )
            counts = boundaries[1::2] - boundaries[::2]
            yield _build_span_batch(
                segments[segment_indices],
                boundaries[::2] - offsets[segment_indices],
                counts,
                length,
            )
            has_first_occurrence = (
                np.bincount(segment_indices, counts, len(segments))
                < segments["windows"]
            )
            text_parts = [text[np.repeat(has_first_occurrence, sizes)]]
            segment_parts = [segments[has_first_occurrence]]
            remaining_bytes = max(memory_bytes, len(text_parts[0]))


def find_repeated_spans(
    docs: DataFrame, length: int = 50, bucket_bytes: int = 4 << 20
) -> DataFrame:
    """Return ``doc_id`` and the ``starts`` and ``ends`` of the maximal repeated byte spans, for documents that have any.

    A byte of the UTF-8 text is repeated if a ``length``-byte window covering it also occurs in a document with a smaller
    ``doc_id``. Repeats within one document are ignored. Each bucket holds the suffixes of ``bucket_bytes`` of text.
    """
    if not _ANCHOR_BYTES <= length <= 10_000:
        raise ValueError(f"length must be from {_ANCHOR_BYTES} to 10000")
    spark = docs.sparkSession
    texts = select_texts(docs)
    total_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    num_buckets = max(
        total_bytes // bucket_bytes, 4 * spark.sparkContext.defaultParallelism
    )
    frequent_anchors = _find_frequent_anchors(texts, length, bucket_bytes)

    def assign_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for data, segments in _iter_slices(batches, length):
            yield from _partition_segments(
                data, segments, length, num_buckets, frequent_anchors
            )

    def find_partition_spans(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for _, bucket_blocks in groupby(
            _deserialize_blocks(batches), attrgetter("bucket")
        ):
            yield from _find_bucket_spans(bucket_blocks, length, 8 * bucket_bytes)

    # Sort for determinism, so that a retried task produces the same slices as the attempt whose output was lost.
    sorted_texts = texts.sortWithinPartitions("doc_id")
    blocks = map_batches(
        sorted_texts,
        assign_buckets,
        "bucket bigint, packed boolean, segments binary, text binary",
    )
    partitioned = blocks.repartition(
        choose_task_count(spark, num_buckets // 2), "bucket"
    ).sortWithinPartitions("bucket")
    spans = (
        map_batches(
            partitioned, find_partition_spans, "doc_id bigint, start int, end int"
        )
        .groupBy("doc_id")
        .agg(
            *(
                sort_array(collect_list(name)).alias(f"all_{name}s")
                for name in ("start", "end")
            )
        )
    )
    # With starts and ends sorted independently, a merged span ends wherever starts[i + 1] > ends[i].
    starts = col("all_starts")
    ends = col("all_ends")
    merged = spans.select(
        "doc_id",
        F.filter(starts, lambda start, i: (i == 0) | (start > get(ends, i - 1))).alias(
            "starts"
        ),
        F.filter(
            ends, lambda end, i: coalesce(get(starts, i + 1) > end, lit(True))
        ).alias("ends"),
    )
    return materialize_with_broadcast_hint(merged, 64 + 8 * F.size("starts"))


def remove_repeated_spans(
    docs: DataFrame, length: int = 50, bucket_bytes: int = 4 << 20
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_bytes``, the ``starts`` and ``ends`` of removed spans, and the ``kept`` bytes.

    Spans come from ``find_repeated_spans`` and may end inside a multi-byte character. Edge-case rows are handled as
    in ``corpus``, and a text shorter than ``length`` bytes, including a null or empty one, is always kept.
    """

    def remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches, _SLICE_BYTES):
            deduplicated = [
                b"".join(
                    text[start:end]
                    for start, end in zip([0, *ends], [*starts, len(text)])
                )
                for text, starts, ends in zip(
                    *(chunk[name].to_pylist() for name in ("text", "starts", "ends"))
                )
            ]
            yield chunk.drop_columns("text").append_column(
                "kept", pa.array(deduplicated, pa.binary())
            )

    texts_with_spans = (
        select_texts(docs)
        .join(find_repeated_spans(docs, length, bucket_bytes), "doc_id", "left")
        .select(
            "doc_id",
            octet_length("text").cast("bigint").alias("n_bytes"),
            *(
                coalesce(name, array().cast("array<int>")).alias(name)
                for name in ("starts", "ends")
            ),
            col("text").cast("binary"),
        )
    )
    return map_batches(
        texts_with_spans,
        remove_spans,
        "doc_id bigint, n_bytes bigint, starts array<int>, ends array<int>, kept binary",
    )
