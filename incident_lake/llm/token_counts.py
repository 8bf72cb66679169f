"""Token count statistics computed from an exact histogram of tokenized document lengths.

Each task shuffles only one count per length. A corpus of T tokens has fewer than sqrt(2T) distinct lengths,
and suffix sums over them are enough to derive totals, quantiles and truncation statistics.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, when

from incident_lake.llm.corpus import select_texts
from incident_lake.llm.tokens import EncodedBatches, Vocabulary
from incident_lake.operators.ordering import with_running_totals
from incident_lake.sources.scratch import spool


def document_lengths(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return ``doc_id`` and ``n_tokens``. The count includes the EOS token, so null or empty text has length 1."""

    def count_tokens(encoded_batches: EncodedBatches) -> Iterator[pa.RecordBatch]:
        for doc_ids, _, offsets in encoded_batches:
            yield pa.record_batch({"doc_id": doc_ids, "n_tokens": np.diff(offsets)})

    return vocabulary.apply(
        select_texts(docs), count_tokens, "doc_id bigint, n_tokens bigint"
    )


def length_histogram(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return a histogram with one row per distinct document length ``n_tokens``.

    Irregular input rows are handled as described in ``corpus``; empty text has length 1. The other columns are:

    * ``documents``: number of documents of exactly this length.
    * ``documents_from``, ``tokens_from``: number of documents of at least this length, and their token count.
    * ``truncated_tokens``: tokens remaining if every document is truncated to this length.
    * ``quantile``: fraction of documents unaffected by that truncation.
    * ``total_documents``, ``total_tokens``: corpus totals, repeated on every row.
    """
    length = col("n_tokens")
    doc_count = col("documents")
    counts = spool(
        document_lengths(docs, vocabulary)
        .groupBy("n_tokens")
        .agg(count("*").alias("documents"))
    )
    suffix_sums = with_running_totals(
        counts,
        [length.desc()],
        {"documents_from": doc_count, "tokens_from": doc_count * length},
    )
    suffix_sums = suffix_sums.withColumnsRenamed(
        {"documents_from_total": "total_documents", "tokens_from_total": "total_tokens"}
    )
    return suffix_sums.select(
        "n_tokens",
        "documents",
        "documents_from",
        "tokens_from",
        (
            col("total_tokens") - col("tokens_from") + length * col("documents_from")
        ).alias("truncated_tokens"),
        (
            (col("total_documents") - col("documents_from") + doc_count)
            / col("total_documents")
        ).alias("quantile"),
        "total_documents",
        "total_tokens",
    )


def length_quantiles(histogram: DataFrame, probabilities: Sequence[float]) -> DataFrame:
    """For each probability (``share``), return the smallest ``n_tokens`` that covers that fraction of documents."""
    exploded = histogram.withColumn(
        "share", explode(lit([float(probability) for probability in probabilities]))
    )
    return (
        exploded.filter(col("quantile") >= col("share"))
        .groupBy("share")
        .agg(F.min("n_tokens").alias("n_tokens"))
    )


def truncated_totals(histogram: DataFrame, context_limits: Sequence[int]) -> DataFrame:
    """Return ``documents_cut``, ``tokens_lost`` and ``tokens_kept`` for truncation at each ``context_limit``."""
    limit = col("context_limit")
    exploded = histogram.withColumn(
        "context_limit", explode(lit(list(context_limits)).cast("array<bigint>"))
    )
    long_doc_count, long_doc_tokens = (
        F.max(when(col("n_tokens") > limit, col(name)).otherwise(0))
        for name in ("documents_from", "tokens_from")
    )
    dropped_tokens = long_doc_tokens - limit * long_doc_count
    return exploded.groupBy("context_limit").agg(
        long_doc_count.alias("documents_cut"),
        dropped_tokens.alias("tokens_lost"),
        (F.max("total_tokens") - dropped_tokens).alias("tokens_kept"),
    )
