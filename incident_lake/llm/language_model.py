"""Document scoring with a GRU language model trained on the corpus itself.

Texts are tokenised on ASCII whitespace with ASCII letters lowercased, and an end token is appended to each document.
The model has two parts, both fitted on all training documents:

* exact token counts, which stay in a DataFrame regardless of vocabulary size;
* a ``WordNetwork`` over a shortlist of the most frequent tokens, plus frequency buckets for the rest: one for each
  doubling of the count, and one for the rarest and unseen tokens. Tokens in a bucket share its symbol's probability
  in proportion to their add-one smoothed counts, so every text has a valid probability.

The network is trained by parameter averaging. After a warm-up on a bounded sample provides shared initial weights,
one replica per shard runs truncated backpropagation, and the replicas are averaged, weighted by tokens seen. Hashes
of ``doc_id`` determine the shards and their row order, so the weights are independent of file layout and core count.
"""

import math
from collections.abc import Iterable, Iterator
from copy import deepcopy
from dataclasses import dataclass, replace
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, explode, floor, length, log10, when

from incident_lake.functions.numbers import deterministic_sum, sum_or_zero
from incident_lake.llm.batches import (
    sizes_to_offsets,
    chunks,
    map_batches,
    find_runs,
    split_words,
)
from incident_lake.llm.corpus import deterministic_uniform, select_texts
from incident_lake.llm.word_network import WordNetwork
from incident_lake.operators.skew import BROADCAST_ROWS, choose_task_count
from incident_lake.sources.scratch import spool

# Words are never empty, so the empty string is a safe end-of-document token.
_END_TOKEN = ""
_CHUNK_BYTES = 8 << 20
_WORD_COUNT_BATCH_SIZE = 1 << 20
_WARM_UP_LANES = 32
# Words below this relative frequency go in the rarest bucket, so the remaining vocabulary fits in a task's memory.
_MIN_RELATIVE_FREQUENCY = 1e-6


@dataclass(frozen=True)
class ModelSettings:
    """Network size and training hyperparameters.

    Counts for the ``common_words`` most frequent tokens are shipped in the task closure. Only rarer tokens are joined
    with the counts table, which avoids skew from hot keys without changing results. The number of training shards
    is chosen to keep their mean size within ``shard_tokens``.
    """

    shortlist: int = 1_024
    classes: int = 16
    width: int = 12
    steps: int = 32
    lanes: int = 256
    learning_rate: float = 0.005
    warm_up_tokens: int = 200_000
    warm_up_rate: float = 0.02
    common_words: int = BROADCAST_ROWS
    seed: int = 11
    shard_tokens: int = 1 << 22


def _count_tokens(texts: DataFrame) -> DataFrame:
    def merge_counts(tables: list[pa.Table]) -> pa.Table:
        sums = (
            pa.concat_tables(tables)
            .group_by("word", use_threads=False)
            .aggregate([("count", "sum")])
        )
        return pa.table({"word": sums["word"], "count": sums["count_sum"]})

    def count_partition_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for chunk in chunks(batches, _CHUNK_BYTES):
            counts = pc.value_counts(
                split_words(pc.ascii_lower(chunk["text"]))[0]
            ).flatten()
            buffer += [
                pa.table(counts, ["word", "count"]),
                pa.table({"word": [_END_TOKEN], "count": [len(chunk)]}),
            ]
            if sum(map(len, buffer)) > _WORD_COUNT_BATCH_SIZE:
                yield from merge_counts(buffer).to_batches()
                buffer = []
        if buffer:
            yield from merge_counts(buffer).to_batches()

    partial_counts = map_batches(
        texts, count_partition_tokens, "word string, count bigint"
    )
    return spool(partial_counts.groupBy("word").agg(F.sum("count").alias("count")))


@dataclass(frozen=True)
class _Lexicon:
    """Common words by descending count. ``counts`` and ``symbols`` have an extra entry for out-of-vocabulary words.

    ``masses`` holds, for each symbol, the sum of the add-one smoothed counts of the words mapped to it.
    """

    words: pa.Array
    counts: np.ndarray
    symbols: np.ndarray
    masses: np.ndarray

    @property
    def end(self) -> int:
        return self.words.index(_END_TOKEN).as_py()

    def read(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
        """Tokenise ``texts`` and return the token IDs, document offsets and out-of-vocabulary words."""
        words, offsets = split_words(pc.ascii_lower(texts))
        indices = pc.index_in(words, self.words)
        token_ids = np.insert(
            indices.fill_null(len(self.words)).to_numpy(), offsets[1:], self.end
        )
        return (
            token_ids,
            offsets + np.arange(len(offsets)),
            words.filter(indices.is_null()),
        )

    def streams(self, batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
        """Yield one symbol array per ``shard``, regardless of batch boundaries."""
        slices = (
            chunk.slice(start, size)
            for chunk in chunks(batches, _CHUNK_BYTES)
            for start, size in zip(*find_runs(chunk["shard"].to_numpy()))
        )
        for _, shard in groupby(slices, lambda part: part["shard"][0].as_py()):
            yield np.concatenate(
                [self.symbols[self.read(part["text"])[0]] for part in shard]
            )


def _shard_texts(texts: DataFrame, num_shards: int) -> DataFrame:
    """Partition texts by ``shard`` and sort each shard in a pseudorandom order determined by ``doc_id``."""
    sharded = texts.withColumn(
        "shard", floor(deterministic_uniform("shard") * num_shards)
    )
    partitioned = sharded.repartition(
        choose_task_count(texts.sparkSession, num_shards), "shard"
    )
    return partitioned.sortWithinPartitions(
        "shard", deterministic_uniform("order"), "doc_id"
    )


def _train_and_average(
    network: WordNetwork, lexicon: _Lexicon, sharded: DataFrame, train_fn
) -> WordNetwork:
    """Train one replica per shard with ``train_fn`` and average their parameters, weighted by tokens seen."""

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for stream in lexicon.streams(batches):
            replica = deepcopy(network)
            num_tokens = train_fn(replica, stream)
            params = np.concatenate(
                [value.ravel() for value in replica.weights.values()]
            ).astype(np.float64)
            yield pa.record_batch(
                {
                    "place": np.arange(len(params)),
                    "sum": params * num_tokens,
                    "seen": np.full(len(params), num_tokens),
                }
            )

    replica_params = map_batches(
        sharded, train_partition, "place bigint, sum double, seen bigint"
    )
    means = (
        replica_params.groupBy("place")
        .agg((deterministic_sum(col("sum")) / F.sum("seen")).alias("mean"))
        .toArrow()
    )
    if not len(means):
        return network
    params = means.sort_by("place")["mean"].to_numpy().astype(np.float32)
    parts = np.split(
        params, np.cumsum([value.size for value in network.weights.values()])
    )
    weights = {
        name: part.reshape(value.shape)
        for (name, value), part in zip(network.weights.items(), parts)
    }
    return replace(network, weights=weights)


@dataclass(frozen=True)
class LanguageModel:
    """A trained language model. ``tokens`` and ``distinct`` are the total and distinct token counts in ``counts``."""

    counts: DataFrame
    tokens: int
    distinct: int
    lexicon: _Lexicon
    network: WordNetwork
    settings: ModelSettings

    @classmethod
    def fit(
        cls, docs: DataFrame, settings: ModelSettings = ModelSettings()
    ) -> "LanguageModel":
        """Train on all given documents. With empty input, the vocabulary has only the end and unknown tokens."""
        texts = select_texts(docs)
        counts = _count_tokens(texts)
        end_count = when(col("word") == _END_TOKEN, col("count"))
        num_tokens, num_distinct, num_docs = counts.agg(
            sum_or_zero(col("count")), count("*"), sum_or_zero(end_count)
        ).first()
        # Words seen once always go in the rarest bucket, so the network learns a probability for unseen words.
        min_count = max(math.ceil(num_tokens * _MIN_RELATIVE_FREQUENCY), 2)
        top_k = max(
            settings.common_words,
            settings.shortlist,
            counts.filter(col("count") >= min_count).count(),
        )
        top_words = _get_top_words(counts.filter(col("word") != _END_TOKEN), top_k)
        vocab_counts = np.concatenate([[num_docs], top_words["count"].to_numpy(), [0]])

        # The shortlist starts with the end token. The rarest bucket also covers uncommon tokens and one unseen token.
        shortlist_size = min(settings.shortlist, len(vocab_counts) - 1)
        _, buckets = np.unique(
            np.frexp(vocab_counts[shortlist_size:] // min_count)[1], return_inverse=True
        )
        group_ids = np.concatenate(
            [np.arange(shortlist_size), shortlist_size + buckets]
        )
        mass = np.bincount(group_ids, vocab_counts + 1)
        mass[group_ids[-1]] += max(num_tokens + num_distinct + 1 - mass.sum(), 0)
        order = np.argsort(-mass, kind="stable")
        symbols = np.argsort(order)[group_ids].astype(np.int32)
        lexicon = _Lexicon(
            pa.concat_arrays([pa.array([_END_TOKEN]), *top_words["word"].chunks]),
            vocab_counts,
            symbols,
            mass[order],
        )
        network = WordNetwork.untrained(
            mass[order], symbols[0], settings.width, settings.classes, settings.seed
        )

        def warm_up(replica: WordNetwork, stream: np.ndarray) -> int:
            return replica.train(
                [stream], settings.steps, _WARM_UP_LANES, settings.warm_up_rate
            )

        def train_shard(replica: WordNetwork, stream: np.ndarray) -> int:
            return replica.train(
                [stream], settings.steps, settings.lanes, settings.learning_rate
            )

        sample = texts.filter(
            deterministic_uniform("warm-up") * num_tokens < settings.warm_up_tokens
        )
        network = _train_and_average(network, lexicon, _shard_texts(sample, 1), warm_up)
        network = _train_and_average(
            network,
            lexicon,
            _shard_texts(texts, -(-num_tokens // settings.shard_tokens)),
            train_shard,
        )
        return cls(counts, num_tokens, num_distinct, lexicon, network, settings)

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` for every document.

        ``n_known`` counts the tokens seen in training. ``score`` is the model's log10 probability of the whole text,
        and ``base_score`` is that of a unigram model with add-one smoothing. Irregular rows are handled as described
        in ``corpus``: a null or empty text consists of only the end token.
        """
        lexicon = self.lexicon
        network = self.network
        steps = self.settings.steps
        smoothed_total = self.tokens + self.distinct + 1

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            log_counts = np.log10(lexicon.counts + 1)
            log_emissions = log_counts - np.log10(lexicon.masses)[lexicon.symbols]
            for chunk in chunks(batches, _CHUNK_BYTES):
                token_ids, offsets, rare_words = lexicon.read(chunk["text"])
                num_known, num_rare, log_count_sums, log_emission_sums = (
                    np.add.reduceat(values[token_ids], offsets[:-1])
                    for values in (
                        np.sign(lexicon.counts),
                        np.arange(len(log_counts)) // len(lexicon.words),
                        log_counts,
                        log_emissions,
                    )
                )
                symbol_log_probs = network.log_likelihoods(
                    lexicon.symbols[token_ids], offsets, 4 * steps
                ) / math.log(10)
                yield pa.record_batch(
                    {
                        "doc_id": chunk["doc_id"],
                        "n_tokens": np.diff(offsets),
                        "n_known": num_known,
                        "base_score": log_count_sums
                        - np.diff(offsets) * math.log10(smoothed_total),
                        "score": symbol_log_probs + log_emission_sums,
                        "rare_words": pa.ListArray.from_arrays(
                            sizes_to_offsets(num_rare).astype(np.int32), rare_words
                        ),
                    }
                )

        score_schema = "n_tokens bigint, n_known bigint, base_score double, score double, rare_words array<string>"
        partial_scores = spool(
            map_batches(
                select_texts(docs), score_batches, f"doc_id bigint, {score_schema}"
            )
        )
        rare_counts = partial_scores.select(
            "doc_id", explode("rare_words").alias("word")
        ).join(self.counts.hint("merge"), "word")
        adjustments = rare_counts.groupBy("doc_id").agg(
            count("*").alias("known"), F.sum(log10(col("count") + 1)).alias("logs")
        )
        return (
            partial_scores.join(adjustments, "doc_id", "left")
            .fillna(0, ["known", "logs"])
            .select(
                "doc_id",
                "n_tokens",
                (col("n_known") + col("known")).alias("n_known"),
                *(
                    (col(name) + col("logs")).alias(name)
                    for name in ("base_score", "score")
                ),
            )
        )


def _get_top_words(counts: DataFrame, top_k: int) -> pa.Table:
    """Return the ``top_k`` most frequent words, using a log2 histogram of the counts to prune rows before sorting."""
    histogram = counts.groupBy(length(F.bin("count")).alias("bits")).count().collect()
    cutoffs = [
        min_bits
        for min_bits, _ in histogram
        if sum(size for bits, size in histogram if bits >= min_bits) >= top_k
    ]
    candidates = counts.filter(col("count") >= 2 ** (max(cutoffs, default=1) - 1))
    return candidates.orderBy(desc("count"), "word").limit(top_k).toArrow()
