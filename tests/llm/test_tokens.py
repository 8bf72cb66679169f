"""Test encoding, the token store, token counts and sequence packing against full-text tokenization."""

import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import PythonException

from incident_lake.llm import queries
from incident_lake.llm.packing import InvertedIndex, CorpusStatistics, pack_sequences
from incident_lake.llm.queries import BYTE_LEVEL_VOCABULARY, WORD_END_VOCABULARY
from incident_lake.llm.token_counts import (
    length_histogram,
    length_quantiles,
    truncated_totals,
)
from incident_lake.llm.token_store import read_token_store, write_token_store
from incident_lake.llm.tokens import Vocabulary, WordCache
from tests.helpers import assert_rows, collect_rows
from tests.llm.corpora import make_documents_df, encode_reference_tokens, generate_text


def serialize_token_ids(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


@pytest.mark.parametrize("by_words", [True, False])
@pytest.mark.parametrize("name", [BYTE_LEVEL_VOCABULARY, WORD_END_VOCABULARY])
def test_per_word_encoding_matches_full_text_encoding(name, by_words):
    rng = random.Random(2)
    vocabulary = Vocabulary.load(name, by_words=by_words)
    fragments = [*"    \n\t\r\x1c\x85\xa0\u2003\u3000aZé1.,!'\u0301Σ😀漢"]
    fragments += ["'s", "'LL", "J\u030c", "the", "<|endoftext|>", "<|ENDOFTEXT|>"]
    texts = {
        n: "".join(
            rng.choices(fragments[: -2 if n > 999 else None], k=rng.randint(0, 14))
        )
        for n in range(6_000)
    }
    texts |= {7: "a zoo of zoos"} | dict.fromkeys(range(6_000, 6_300), "")
    batches = pa.table(
        {"doc_id": list(texts), "text": list(texts.values())}
    ).to_batches(300)
    actual = {
        doc_id: ids[start:end].tolist()
        for doc_ids, ids, offsets in vocabulary.encode(
            batches, vocabulary.tokenizer(), WordCache(2_000)
        )
        for doc_id, (start, end) in zip(doc_ids.to_pylist(), pairwise(offsets))
    }
    assert actual == encode_reference_tokens(texts, name)


def test_token_store_round_trip(spark, corpus, tmp_path):
    encoded = encode_reference_tokens(corpus.texts, BYTE_LEVEL_VOCABULARY)
    expected = [
        {
            "doc_id": doc_id,
            "start": start,
            "ids": serialize_token_ids(ids),
            "n_tokens": len(ids),
        }
        for (doc_id, ids), start in zip(
            encoded.items(), accumulate(map(len, encoded.values()), initial=0)
        )
    ]
    manifest_df = write_token_store(
        corpus.docs,
        Vocabulary.load(BYTE_LEVEL_VOCABULARY),
        str(tmp_path),
        shard_bytes=9_000,
    )
    assert_rows(read_token_store(spark, str(tmp_path)), expected)
    assert all(
        (tmp_path / "shards" / row.file).stat().st_size == row.bytes
        for row in manifest_df.collect()
    )
    expected_with_checksums = (
        row | {"ids_crc32": zlib.crc32(row["ids"])} for row in expected
    )
    assert_rows(queries.stored_token_ids(spark, corpus.folder), expected_with_checksums)


def test_short_documents_are_compressed_and_support_random_access(spark, tmp_path):
    rng = random.Random(3)
    vocabulary = Vocabulary.load(BYTE_LEVEL_VOCABULARY)
    phrases = [generate_text(rng, 6) for _ in range(60)]
    texts = {n: " ".join(rng.sample(phrases, 4)) for n in range(600)}
    encoded = encode_reference_tokens(texts, BYTE_LEVEL_VOCABULARY)
    manifest_df = write_token_store(
        make_documents_df(spark, texts),
        vocabulary,
        str(tmp_path),
        dictionary_bytes=8_192,
    )
    assert sum(row.bytes for row in manifest_df.collect()) < 0.6 * 2 * sum(
        map(len, encoded.values())
    )
    subset_df = read_token_store(spark, str(tmp_path), [7, 420, 9_999]).drop("start")
    assert_rows(
        subset_df,
        ({"doc_id": n, "ids": serialize_token_ids(encoded[n])} for n in (7, 420)),
    )
    with pytest.raises(FileExistsError):
        write_token_store(make_documents_df(spark, texts), vocabulary, str(tmp_path))
    # Deliberately corrupt the compression dictionary.
    (tmp_path / "dictionary.zdict").write_bytes(b"another dictionary")
    with pytest.raises(PythonException, match="another dictionary"):
        read_token_store(spark, str(tmp_path)).collect()


def test_length_histogram_totals_quantiles_and_truncation(corpus):
    lengths = sorted(
        map(len, encode_reference_tokens(corpus.texts, BYTE_LEVEL_VOCABULARY).values())
    )
    histogram_df = length_histogram(corpus.docs, Vocabulary.load(BYTE_LEVEL_VOCABULARY))
    assert_rows(
        histogram_df,
        (
            {
                "n_tokens": length,
                "documents": count,
                "total_documents": len(lengths),
                "total_tokens": sum(lengths),
                "documents_from": sum(n >= length for n in lengths),
                "tokens_from": sum(n for n in lengths if n >= length),
                "truncated_tokens": sum(min(n, length) for n in lengths),
                "quantile": sum(n <= length for n in lengths) / len(lengths),
            }
            for length, count in Counter(lengths).items()
        ),
    )
    quantiles = [0, 0.25, 0.5, 0.99, 1]
    context_limits = [0, 1, 100, 2_048, 10**7]
    assert_rows(
        length_quantiles(histogram_df, quantiles),
        (
            {
                "share": float(quantile),
                "n_tokens": int(np.quantile(lengths, quantile, method="inverted_cdf")),
            }
            for quantile in quantiles
            if lengths
        ),
    )
    assert_rows(
        truncated_totals(histogram_df, context_limits),
        (
            {
                "context_limit": limit,
                "documents_cut": sum(n > limit for n in lengths),
                "tokens_lost": sum(max(n - limit, 0) for n in lengths),
                "tokens_kept": sum(min(n, limit) for n in lengths),
            }
            for limit in context_limits
            if lengths
        ),
    )


def validate_and_count_sequence_tokens(
    segments: list[dict], encoded: dict[int, list[int]]
) -> Counter:
    """Assert that segments cover documents and sequences without gaps or overlaps; return token counts per sequence."""
    doc_lengths = Counter()
    sequence_lengths = Counter()
    for segment in sorted(segments, key=lambda segment: segment["start"]):
        assert (segment["start"], segment["doc_tokens"]) == (
            doc_lengths[segment["doc_id"]],
            len(encoded[segment["doc_id"]]),
        )
        doc_lengths[segment["doc_id"]] += segment["length"]
    for segment in sorted(segments, key=lambda segment: segment["offset"]):
        assert (
            segment["offset"] == sequence_lengths[segment["sequence_id"]]
            and segment["length"] > 0
        )
        sequence_lengths[segment["sequence_id"]] += segment["length"]
    assert doc_lengths == {doc_id: len(ids) for doc_id, ids in encoded.items()}
    return sequence_lengths


def ids_of(segment: dict, encoded: dict[int, list[int]]) -> bytes:
    return serialize_token_ids(
        encoded[segment["doc_id"]][
            segment["start"] : segment["start"] + segment["length"]
        ]
    )


def test_packing_emits_each_token_once_and_pads_one_sequence_per_shard(corpus):
    encoded = encode_reference_tokens(corpus.texts, WORD_END_VOCABULARY)
    segments = collect_rows(
        pack_sequences(
            corpus.docs,
            Vocabulary.load(WORD_END_VOCABULARY),
            window=512,
            shard_windows=16,
        )
    )
    sequence_lengths = validate_and_count_sequence_tokens(segments, encoded)
    assert all(segment["ids"] == ids_of(segment, encoded) for segment in segments)
    assert all(
        size == 512 or (size < 512 and sequence_id + 1 not in sequence_lengths)
        for sequence_id, size in sequence_lengths.items()
    )


def test_packing_query_reports_checksums(spark, corpus):
    encoded = encode_reference_tokens(corpus.texts, WORD_END_VOCABULARY)
    segments = collect_rows(queries.packed_sequences(spark, corpus.folder))
    assert len(validate_and_count_sequence_tokens(segments, encoded)) == -(
        -sum(map(len, encoded.values())) // 4_096
    )
    assert all(
        segment["ids_crc32"] == zlib.crc32(ids_of(segment, encoded))
        for segment in segments
    )


def test_packing_groups_documents_by_topic(spark):
    rng = random.Random(4)
    topics = [
        "cat dog cow sheep goat",
        "red green blue grey pink",
        "bread rice soup cake pie",
        "car bus tram ship van",
    ]
    texts = {
        n: " ".join(rng.choices([*topics[n % 4].split(), "the", "and"], k=20))
        for n in range(200)
    }
    topics_by_sequence = defaultdict(set)
    for segment in collect_rows(
        pack_sequences(
            make_documents_df(spark, texts),
            Vocabulary.load(WORD_END_VOCABULARY),
            window=128,
        )
    ):
        topics_by_sequence[segment["sequence_id"]].add(segment["doc_id"] % 4)
    assert (
        sum(len(topic_ids) > 1 for topic_ids in topics_by_sequence.values())
        <= 3
        < len(topics_by_sequence) / 5
    )


def test_duplicates_share_a_shard_despite_corpus_wide_common_words(spark):
    rng = random.Random(5)
    common_text = generate_text(rng, 300)
    originals = [
        f"{common_text} {generate_text(rng, 6, 'de')} {generate_text(rng, 6, 'es')}"
        for _ in range(100)
    ]
    docs_df = make_documents_df(spark, dict(enumerate(originals * 2)))
    shards_by_original = defaultdict(set)
    for segment in collect_rows(
        pack_sequences(
            docs_df, Vocabulary.load(WORD_END_VOCABULARY), window=512, shard_windows=24
        )
    ):
        shards_by_original[segment["doc_id"] % 100].add(segment["sequence_id"] >> 32)
    num_shards = len(set().union(*shards_by_original.values()))
    assert (
        num_shards > 5
        and sum(len(shard_ids) > 1 for shard_ids in shards_by_original.values())
        < num_shards
    )


def test_index_scores_match_bm25():
    documents = [np.array(ids, "<u2") for ids in ([1, 1, 2], [1, 3], [2, 2, 2, 4], [5])]
    idf = np.array([0, 1, 2, 3, 4, 5], np.float32)

    def score_term(term: int, ids: np.ndarray) -> float:
        term_freq = (ids == term).sum()
        return (
            idf[term]
            * term_freq
            * 2.2
            / (term_freq + 1.2 * (0.25 + 0.75 * len(ids) / 2.5))
        )

    expected = [score_term(1, ids) + score_term(2, ids) for ids in documents]
    assert InvertedIndex(documents, CorpusStatistics(idf, 2.5)).scores(
        0
    ) == pytest.approx(expected)


def test_index_scores_include_every_term_of_long_seed_document():
    idf = np.linspace(2, 1, 200, dtype=np.float32)
    documents = [
        np.arange(200),
        np.arange(10),
        np.arange(100, 200),
        *[np.arange(195, 200)] * 30,
    ]
    expected = [
        idf[ids].sum() * 2.2 / (1 + 1.2 * (0.25 + 0.75 * len(ids) / 50))
        for ids in documents
    ]
    assert InvertedIndex(documents, CorpusStatistics(idf, 50)).scores(
        0
    ) == pytest.approx(expected, rel=1e-5)
