"""Tests for exact deduplication and its extendible hash index."""

import hashlib
from collections import defaultdict

import duckdb
from pyspark.sql import functions as F

from incident_lake.llm import queries, queries_sql
from incident_lake.llm.exact_dedup import HashIndex, find_exact_duplicates
from tests.helpers import assert_rows, collect_rows
from tests.llm.corpora import make_documents_df


def expected_exact_dedup(texts: dict[int, str]) -> list[dict]:
    groups = defaultdict(list)
    for doc_id, text in texts.items():
        groups[text.encode().lower()].append(doc_id)
    return [
        {
            "doc_id": doc_id,
            "keep_id": max(ids),
            "group_size": len(ids),
            "kept": doc_id == max(ids),
        }
        | {"text_sha256": hashlib.sha256(text).hexdigest()}
        for text, ids in groups.items()
        for doc_id in ids
    ]


def test_duplicate_groups_match_reference(corpus):
    assert_rows(find_exact_duplicates(corpus.docs), expected_exact_dedup(corpus.texts))


def test_query_matches_reference_sql(spark, sample_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = (
            connection.sql(queries_sql.EXACT_DUPLICATE_GROUPS).df().to_dict("records")
        )
    assert_rows(queries.exact_duplicate_groups(spark, sample_dir), expected)


def test_handles_hash_collisions_and_skew(spark, tmp_path):
    texts = {n: "Hot" if n % 3 == 0 else f"text {n % 400}" for n in range(900)}
    assert_rows(
        find_exact_duplicates(
            make_documents_df(spark, texts), str(tmp_path), capacity=4, key_bits=6
        ),
        expected_exact_dedup(texts),
    )
    index = HashIndex.open(spark, str(tmp_path))
    max_link, max_lane = index.pages.agg(F.max("link"), F.max("lane")).first()
    assert max_link > 1 and max_lane > 10
    probe_df = make_documents_df(spark, {1: "HOT", 2: "TEXT 1", 3: "unseen"})
    assert_rows(
        index.look_up(probe_df),
        [{"doc_id": 1, "keep_id": 897}, {"doc_id": 2, "keep_id": 401}],
    )
    assert_rows(
        index.look_up(make_documents_df(spark, texts), copies_per_task=20),
        expected_exact_dedup(texts),
    )


def test_splits_only_buckets_over_capacity(spark, tmp_path):
    index = HashIndex.build(
        make_documents_df(spark, {n: str(n) for n in range(500)}),
        str(tmp_path),
        capacity=8,
    )
    slots = collect_rows(index.directory)
    bucket_sizes = dict(index.pages.groupBy("bucket").count().collect())
    local_depths = {slot["bucket"]: slot["local_depth"] for slot in slots}
    assert sorted(slot["slot"] for slot in slots) == list(range(1 << slots[0]["depth"]))
    assert max(bucket_sizes.values()) <= 8 and len(set(local_depths.values())) > 1
    for bucket, depth in local_depths.items():
        assert (
            sum(
                size
                for other, size in bucket_sizes.items()
                if (other ^ bucket) >> (63 - depth) == 0
            )
            > 8
        )
