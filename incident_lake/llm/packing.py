"""Pack lexically similar documents together into training sequences.

Documents are partitioned into shards of bounded size, so that those sharing high-weight tokens tend to be co-located.
Each shard gets a BM25 inverted index over token ids, weighted by corpus-wide document frequencies. A seed document
starts a sequence and serves as the query; unused documents are appended in descending score order until the sequence
is full. A document that does not fit is split, and its remainder seeds the next sequence, so only the last sequence
of a shard needs padding.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from incident_lake.functions.numbers import integer_divide, sum_or_zero
from incident_lake.llm.batches import (
    to_binary_array,
    sizes_to_offsets,
    chunks,
    map_batches,
    concat_ranges,
    find_runs,
)
from incident_lake.llm.corpus import (
    deterministic_uniform,
    materialize_with_broadcast_hint,
    select_texts,
)
from incident_lake.llm.tokens import EncodedBatches, Vocabulary
from incident_lake.operators.ordering import with_running_totals
from incident_lake.operators.skew import choose_task_count
from incident_lake.sources.scratch import spool

_SATURATION, _LENGTH_WEIGHT = 1.2, 0.75
# For terms in at least this fraction of a shard's documents, adding a dense row is cheaper than scanning postings.
_DENSE_TERM_THRESHOLD = 1 / 8
_CHUNK_BYTES = 1 << 19
_TOPIC_COLUMNS = [f"topic_{level}" for level in range(8)]
_PLACEMENT_COLUMNS = (
    "doc_id",
    "start",
    "length",
    "doc_tokens",
    "sequence_id",
    "offset",
)


def _count_terms(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    sorted_ids = np.sort(ids, kind="stable")
    run_starts, counts = find_runs(sorted_ids)
    return sorted_ids[run_starts], counts.astype(np.float32)


@dataclass(frozen=True)
class CorpusStatistics:
    """Corpus-wide BM25 statistics: each token's inverse document frequency (``rarity``) and the mean document length."""

    rarity: np.ndarray
    mean_length: float


def _compute_bm25_weights(
    documents: list[np.ndarray], statistics: CorpusStatistics
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the concatenated distinct terms of each document, their BM25 weights, and the document offsets."""
    terms, counts = zip(*map(_count_terms, documents))
    sizes = np.array([len(doc_terms) for doc_terms in terms])
    terms, counts = np.concatenate(terms), np.concatenate(counts)
    relative_lengths = (
        np.array([len(ids) for ids in documents], np.float32) / statistics.mean_length
    )
    length_norm = np.repeat(
        _SATURATION * (1 - _LENGTH_WEIGHT + _LENGTH_WEIGHT * relative_lengths), sizes
    )
    return (
        terms,
        statistics.rarity.take(terms)
        * counts
        * (_SATURATION + 1)
        / (counts + length_norm),
        sizes_to_offsets(sizes),
    )


class InvertedIndex:
    """BM25 inverted index over one shard's documents. Frequent terms also store their weights as a ``dense`` row."""

    def __init__(
        self, documents: list[np.ndarray], statistics: CorpusStatistics
    ) -> None:
        self.terms, self.weights, self.edges = _compute_bm25_weights(
            documents, statistics
        )
        doc_indices = np.repeat(
            np.arange(len(documents), dtype=np.int32), np.diff(self.edges)
        )
        order = np.argsort(self.terms, kind="stable")
        self.posted_documents, self.posted_weights = (
            doc_indices[order],
            self.weights[order],
        )
        self.posting_counts = np.bincount(self.terms)
        self.posting_starts = sizes_to_offsets(self.posting_counts)
        frequent_terms = np.flatnonzero(
            self.posting_counts >= max(_DENSE_TERM_THRESHOLD * len(documents), 2)
        )
        self.rows = np.full(len(self.posting_counts), -1)
        self.dense = np.zeros((len(frequent_terms), len(documents)), self.weights.dtype)
        for row, term in enumerate(frequent_terms):
            postings = slice(*self.posting_starts[term : term + 2])
            self.rows[term], self.dense[row, self.posted_documents[postings]] = (
                row,
                self.posted_weights[postings],
            )

    def scores(self, seed_index: int) -> np.ndarray:
        """Return every document's BM25 score, using the seed document's distinct terms as the query."""
        query = self.terms[slice(*self.edges[seed_index : seed_index + 2])]
        rows = self.rows.take(query)
        postings = concat_ranges(
            self.posting_starts.take(query[rows < 0]),
            self.posting_counts.take(query[rows < 0]),
        )
        documents = self.posted_documents.take(postings)
        weights = self.posted_weights.take(postings)
        return np.bincount(documents, weights, len(self.edges) - 1) + self.dense[
            rows[rows >= 0]
        ].sum(axis=0)


def _pack_shard(
    documents: list[np.ndarray], index: InvertedIndex, window: int
) -> Iterator[tuple[int, int, int, int]]:
    """Pack a shard, yielding each fragment's document index, start in the document, length and shard token offset."""
    used = np.zeros(len(documents), bool)
    position = 0
    scores = np.zeros(len(documents))
    for _ in documents:
        doc_index, start = int(scores.argmax()), 0
        size, used[doc_index] = len(documents[doc_index]), True
        while start < size:
            length = min(size - start, window - position % window)
            yield doc_index, start, length, position
            is_seed = position % window == 0
            start = start + length
            position = position + length
        scores = np.where(used, -1, index.scores(doc_index) if is_seed else scores)


def _encode_documents(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize each document and return its token ``ids`` and token count."""

    def to_record_batches(batches: EncodedBatches) -> Iterator[pa.RecordBatch]:
        for doc_ids, ids, offsets in batches:
            yield pa.record_batch(
                [doc_ids, np.diff(offsets), to_binary_array(ids, offsets)],
                ["doc_id", "n_tokens", "ids"],
            )

    return spool(
        vocabulary.apply(
            select_texts(docs),
            to_record_batches,
            "doc_id bigint, n_tokens bigint, ids binary",
        )
    )


def _compute_corpus_statistics(
    encoded: DataFrame, vocab_size: int, id_type: str, documents: int, total_tokens: int
) -> CorpusStatistics:
    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_freqs = np.zeros(vocab_size, np.int64)
        for batch in batches:
            for ids in batch["ids"]:
                # NumPy increments a repeated index only once, so each term counts once per document.
                doc_freqs[np.frombuffer(ids.as_buffer(), id_type).astype(np.intp)] += 1
        yield pa.record_batch(
            {"term": np.flatnonzero(doc_freqs), "holders": doc_freqs[doc_freqs > 0]}
        )

    partial_counts = map_batches(
        encoded.select("ids"), count_doc_freqs, "term bigint, holders bigint"
    )
    totals = (
        partial_counts.groupBy("term").agg(F.sum("holders").alias("holders")).toArrow()
    )
    doc_freqs = np.bincount(
        totals["term"].to_numpy(), totals["holders"].to_numpy(), vocab_size
    )
    idf = np.log1p((documents - doc_freqs + 0.5) / (doc_freqs + 0.5))
    return CorpusStatistics(idf.astype(np.float32), total_tokens / max(documents, 1))


def _compute_weighted_minhashes(
    documents: list[np.ndarray], statistics: CorpusStatistics, variates: np.ndarray
) -> Iterator[np.ndarray]:
    """For each row of exponential ``variates``, sample one term per document in proportion to its BM25 weight."""
    terms, weights, offsets = _compute_bm25_weights(documents, statistics)
    terms = terms.astype(np.int64)
    sizes = np.diff(offsets)
    for row in variates:
        sampling_keys = row.take(terms) / weights
        min_indices = np.flatnonzero(
            sampling_keys
            == np.repeat(np.minimum.reduceat(sampling_keys, offsets[:-1]), sizes)
        )
        yield terms[min_indices[np.searchsorted(min_indices, offsets[:-1])]]


def _assign_shards(
    encoded: DataFrame, statistics: CorpusStatistics, id_type: str, shard_tokens: int
) -> DataFrame:
    """Add a ``shard`` column by sorting documents by their weighted MinHashes and splitting on the running token count.

    Each MinHash subdivides the topics of the previous one. A deterministic random value breaks ties only when all
    MinHashes match, so duplicates are separated only at a shard boundary.
    """

    def compute_topics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        variates = (
            np.random.default_rng(0)
            .exponential(size=(len(_TOPIC_COLUMNS), len(statistics.rarity)))
            .astype(np.float32)
        )
        for chunk in chunks(batches, _CHUNK_BYTES, "ids"):
            topics = _compute_weighted_minhashes(
                [np.frombuffer(ids, id_type) for ids in chunk["ids"].to_pylist()],
                statistics,
                variates,
            )
            yield pa.record_batch(
                [chunk["doc_id"], chunk["n_tokens"], *topics], columns
            )

    columns = ["doc_id", "n_tokens", *_TOPIC_COLUMNS]
    doc_topics = spool(
        map_batches(
            encoded, compute_topics, ", ".join(f"{name} bigint" for name in columns)
        )
    )
    running_totals = with_running_totals(
        doc_topics,
        [*_TOPIC_COLUMNS, deterministic_uniform("shard"), "doc_id"],
        {"end": col("n_tokens")},
    )
    shards = running_totals.select(
        "doc_id",
        integer_divide(col("end") - col("n_tokens"), shard_tokens).alias("shard"),
    )
    return encoded.join(materialize_with_broadcast_hint(shards), "doc_id").select(
        "shard", "doc_id", "ids"
    )


def pack_sequences(
    docs: DataFrame,
    vocabulary: Vocabulary,
    window: int = 4_096,
    shard_windows: int = 512,
) -> DataFrame:
    """Pack documents into sequences of at most ``window`` tokens and return one row per document fragment.

    Every token is in exactly one fragment. A fragment holds ``length`` token ``ids`` (little-endian uint32) from
    position ``start`` of ``doc_id``, which has ``doc_tokens`` tokens including its end-of-text token. It is placed at
    ``offset`` in ``sequence_id``, whose upper 32 bits identify the shard. A shard holds about ``shard_windows``
    sequences. Edge-case rows are handled as in ``corpus``: a null or empty text yields a fragment with only the
    end-of-text token. Score ties are broken by the smaller ``doc_id``.
    """
    encoded = _encode_documents(docs, vocabulary)
    id_type = vocabulary.id_type
    num_documents, total_tokens = encoded.agg(
        count("*"), sum_or_zero(col("n_tokens"))
    ).first()
    statistics = _compute_corpus_statistics(
        encoded, vocabulary.size, id_type, num_documents, total_tokens
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, rows in groupby(
            (row for batch in batches for row in batch.to_pylist()), itemgetter("shard")
        ):
            doc_ids, ids = zip(
                *((row["doc_id"], np.frombuffer(row["ids"], id_type)) for row in rows)
            )
            layout = list(_pack_shard(ids, InvertedIndex(ids, statistics), window))
            doc_indices, starts, lengths, positions = np.array(layout).T.copy()
            packed_ids = np.concatenate(
                [
                    ids[doc_index][start : start + length]
                    for doc_index, start, length, _ in layout
                ]
            )
            sizes = np.array([len(token_ids) for token_ids in ids])
            sequence_ids = (shard << 32) + positions // window
            placements = (
                np.array(doc_ids)[doc_indices],
                starts,
                lengths,
                sizes[doc_indices],
                sequence_ids,
                positions % window,
            )
            fragments = to_binary_array(
                packed_ids.astype("<u4"), sizes_to_offsets(lengths)
            )
            yield pa.record_batch(
                [*placements, fragments], [*_PLACEMENT_COLUMNS, "ids"]
            )

    shard_tokens = window * shard_windows
    num_partitions = choose_task_count(
        docs.sparkSession, total_tokens // shard_tokens // 2
    )
    sharded = _assign_shards(encoded, statistics, id_type, shard_tokens)
    partitioned = sharded.repartition(num_partitions, "shard").sortWithinPartitions(
        "shard", "doc_id"
    )
    return map_batches(
        partitioned,
        pack_partition,
        ", ".join(f"{name} bigint" for name in _PLACEMENT_COLUMNS) + ", ids binary",
    )
