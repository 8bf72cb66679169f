"""On-disk token id storage: one Zstandard frame per document, compressed with a shared dictionary.

Separate frames allow random access to individual documents, while the dictionary keeps compression effective
for short ones. A store is a directory containing:

* ``dictionary.zdict``: the compression dictionary, trained on serialized token id arrays;
* ``shards/*.tok``: frames in ascending ``doc_id`` order, then an index entry for each (doc_id, byte offset, bytes,
  tokens), then a footer (magic, bytes per id, entry count, dictionary SHA-256). All numbers are little-endian;
* ``manifest``: a Parquet table of the shards, written last. It excludes files left by failed task attempts.
"""

import hashlib
import struct
import uuid
from collections.abc import Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, substring

from incident_lake.llm.batches import (
    to_binary_array,
    sizes_to_offsets,
    map_batches,
    chunk_by_size,
)
from incident_lake.llm.corpus import deterministic_uniform, select_texts
from incident_lake.llm.tokens import EncodedBatches, Vocabulary
from incident_lake.operators.skew import choose_task_count
from incident_lake.sources.object_store import resolve_arrow_path
from incident_lake.sources.scratch import spool
from incident_lake.sources.versions import exists, qualify_path

_MAGIC = b"ZTK1"
_FOOTER_FORMAT = "<4sIQ32s"
_INDEX_ENTRY_DTYPE = np.dtype(
    [("doc_id", "<i8"), ("offset", "<i8"), ("bytes", "<u4"), ("tokens", "<u4")]
)
_MANIFEST_SCHEMA = "file string, first_doc_id bigint, last_doc_id bigint, documents bigint, tokens bigint, bytes bigint"
_SAMPLE_BYTES = 4_096
_TOKENS_PER_READ = 2 << 20


def train_dictionary(
    texts: DataFrame, vocabulary: Vocabulary, dictionary_bytes: int, sample_size: int
) -> bytes:
    """Train a Zstandard dictionary on up to 4 KiB of token ids from each of at most ``sample_size`` documents.

    The dictionary affects only the compression ratio.
    """

    def serialize(encoded_batches: EncodedBatches) -> Iterator[pa.RecordBatch]:
        for doc_ids, token_ids, offsets in encoded_batches:
            yield pa.record_batch(
                {"doc_id": doc_ids, "ids": to_binary_array(token_ids, offsets)}
            )

    sampled = texts.filter(
        deterministic_uniform("dictionary") * texts.count() < sample_size
    )
    tokenized = vocabulary.apply(
        sampled.repartition(1 + sample_size // 1_000),
        serialize,
        "doc_id bigint, ids binary",
    )
    truncated = tokenized.select(
        "doc_id", substring("ids", 1, _SAMPLE_BYTES).alias("ids")
    )
    samples = [
        bytes(row.ids)
        for row in truncated.orderBy("doc_id").limit(sample_size).collect()
    ]
    try:
        return zstandard.train_dictionary(
            dictionary_bytes, samples, k=256, d=6
        ).as_bytes()
    except zstandard.ZstdError:
        # Not enough training data; fall back to using the raw samples as the dictionary.
        return b"".join(samples)[:dictionary_bytes].rjust(8, b"\0")


def write_token_store(
    docs: DataFrame,
    vocabulary: Vocabulary,
    store_dir: str,
    shard_bytes: int = 128 << 20,
    dictionary_bytes: int = 64 << 10,
    sample_size: int = 2_000,
    compression_level: int = 3,
) -> DataFrame:
    """Tokenize all documents, write them to a new store and return its manifest.

    Irregular input rows are handled as described in ``corpus``: null or empty text is stored as a single EOS token,
    and an empty DataFrame produces a store with no shards. Documents are range-partitioned by ``doc_id``, and each
    task streams its partition into shards of about ``shard_bytes``.
    """
    spark = docs.sparkSession
    texts = select_texts(docs)
    root = qualify_path(spark, store_dir)
    if exists(spark, f"{root}/manifest"):
        raise FileExistsError(f"{store_dir} already holds a token store")
    dictionary = train_dictionary(texts, vocabulary, dictionary_bytes, sample_size)
    digest = hashlib.sha256(dictionary).digest()
    bytes_per_id = np.dtype(vocabulary.id_type).itemsize
    fs, path = resolve_arrow_path(root)
    fs.create_dir(f"{path}/shards")
    with fs.open_output_stream(f"{path}/dictionary.zdict", compression=None) as sink:
        sink.write(dictionary)

    def write_shard(frames: Iterator[tuple[int, int, bytes]]) -> pa.RecordBatch:
        fs, path = resolve_arrow_path(root)
        file_name = f"{uuid.uuid4().hex}.tok"
        index_buffer = bytearray()
        offset = 0
        with fs.open_output_stream(
            f"{path}/shards/{file_name}", compression=None, buffer_size=1 << 20
        ) as sink:
            for doc_id, num_tokens, frame in frames:
                index_buffer += np.array(
                    (doc_id, offset, len(frame), num_tokens), _INDEX_ENTRY_DTYPE
                ).tobytes()
                offset += sink.write(frame)
                if offset + len(index_buffer) >= shard_bytes:
                    break
            index = np.frombuffer(index_buffer, _INDEX_ENTRY_DTYPE)
            file_size = offset + sink.write(
                index_buffer
                + struct.pack(_FOOTER_FORMAT, _MAGIC, bytes_per_id, len(index), digest)
            )
        first_doc_id, last_doc_id = index["doc_id"][[0, -1]].tolist()
        stats = {
            "documents": len(index),
            "tokens": int(index["tokens"].sum()),
            "bytes": file_size,
        }
        return pa.RecordBatch.from_pylist(
            [
                {
                    "file": file_name,
                    "first_doc_id": first_doc_id,
                    "last_doc_id": last_doc_id,
                }
                | stats
            ]
        )

    def write_partition(encoded_batches: EncodedBatches) -> Iterator[pa.RecordBatch]:
        compression_dict = zstandard.ZstdCompressionDict(dictionary)
        compressor = zstandard.ZstdCompressor(
            compression_level,
            compression_dict,
            write_checksum=True,
            write_dict_id=False,
        )
        frames = (
            (doc_id, end - start, compressor.compress(token_ids[start:end].tobytes()))
            for doc_ids, token_ids, offsets in encoded_batches
            for doc_id, start, end in zip(doc_ids.to_pylist(), offsets, offsets[1:])
        )
        for first_frame in frames:
            yield write_shard(chain([first_frame], frames))

    partitioned = texts.repartitionByRange(
        choose_task_count(spark, texts.rdd.getNumPartitions()), "doc_id"
    )
    shards = spool(
        vocabulary.apply(
            partitioned.sortWithinPartitions("doc_id"),
            write_partition,
            _MANIFEST_SCHEMA,
        )
    )
    # The unpartitioned window sees only one row per shard, regardless of document count.
    start_offset = F.sum("tokens").over(Window.orderBy("first_doc_id")) - col("tokens")
    shards.withColumns(
        {"start": start_offset, "dictionary_sha256": lit(digest.hex())}
    ).write.parquet(f"{root}/manifest")
    return spark.read.parquet(f"{root}/manifest")


def read_token_store(
    spark: SparkSession, store_dir: str, doc_ids: Sequence[int] | None = None
) -> DataFrame:
    """Read a token store as ``doc_id``, ``start`` (global token offset) and ``ids`` (little-endian uint32 values).

    If ``doc_ids`` is given, only the relevant shard indexes and frames are read; unknown ids are ignored.
    Reading fails if a shard was written with a different dictionary.
    """
    root = qualify_path(spark, store_dir)
    requested_ids = None if doc_ids is None else np.array(doc_ids, np.int64)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = resolve_arrow_path(root)
        with fs.open_input_file(f"{path}/dictionary.zdict") as source:
            dictionary = source.read()
        for shard in chain.from_iterable(batch.to_pylist() for batch in batches):
            if (
                requested_ids is None
                or (
                    (shard["first_doc_id"] <= requested_ids)
                    & (requested_ids <= shard["last_doc_id"])
                ).any()
            ):
                with fs.open_input_file(f"{path}/shards/{shard['file']}") as source:
                    yield from _read_shard(
                        source, dictionary, shard["start"], requested_ids
                    )

    manifest = spark.read.parquet(f"{root}/manifest")
    partitioned = manifest.repartitionByRange(
        choose_task_count(spark, manifest.count()), "first_doc_id"
    )
    return map_batches(
        partitioned, read_partition, "doc_id bigint, start bigint, ids binary"
    )


def _read_shard(
    source: pa.NativeFile,
    dictionary: bytes,
    start_offset: int,
    requested_ids: np.ndarray | None,
) -> Iterator[pa.RecordBatch]:
    footer_offset = source.size() - struct.calcsize(_FOOTER_FORMAT)
    magic, bytes_per_id, num_entries, digest = struct.unpack(
        _FOOTER_FORMAT, source.read_at(struct.calcsize(_FOOTER_FORMAT), footer_offset)
    )
    if magic != _MAGIC or digest != hashlib.sha256(dictionary).digest():
        raise ValueError("a shard is damaged or was written with another dictionary")
    index = np.frombuffer(
        source.read_at(
            num_entries * _INDEX_ENTRY_DTYPE.itemsize,
            footer_offset - num_entries * _INDEX_ENTRY_DTYPE.itemsize,
        ),
        _INDEX_ENTRY_DTYPE,
    )
    token_offsets = start_offset + sizes_to_offsets(index["tokens"])[:-1]
    decompressor = zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dictionary))
    if requested_ids is None:
        row_slices = chunk_by_size(index["tokens"], _TOKENS_PER_READ)
    else:
        row_slices = (
            slice(row, row + 1)
            for row in np.flatnonzero(np.isin(index["doc_id"], requested_ids))
        )
    for row_slice in row_slices:
        entries = index[row_slice]
        frame_offsets = sizes_to_offsets(entries["bytes"]).tolist()
        compressed = source.read_at(frame_offsets[-1], entries["offset"][0])
        decompressed = b"".join(
            decompressor.decompress(compressed[start:end])
            for start, end in zip(frame_offsets, frame_offsets[1:])
        )
        token_ids = to_binary_array(
            np.frombuffer(decompressed, f"<u{bytes_per_id}").astype("<u4"),
            sizes_to_offsets(entries["tokens"]),
        )
        yield pa.record_batch(
            {
                "doc_id": entries["doc_id"].copy(),
                "start": token_offsets[row_slice],
                "ids": token_ids,
            }
        )
