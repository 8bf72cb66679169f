"""Test deep-shallow suffix sorting and substring deduplication against brute-force reference implementations."""

import hashlib
import random
from bisect import bisect_left

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from incident_lake.llm import queries
from incident_lake.llm.substring_dedup import (
    _deserialize_blocks,
    _partition_segments,
    _iter_slices,
    remove_repeated_spans,
)
from incident_lake.llm.suffix_sort import rank_suffixes
from tests.helpers import assert_rows
from tests.llm.corpora import apply_random_edits, make_documents_df, generate_text


def expected_substring_dedup(texts: dict[int, str], length: int = 50) -> list[dict]:
    seen, rows = set(), []
    for doc_id, text in texts.items():
        data = text.encode()
        windows = [
            data[offset : offset + length] for offset in range(len(data) - length + 1)
        ]
        removed_mask = np.zeros(len(data), bool)
        for offset, window in enumerate(windows):
            if window in seen:
                removed_mask[offset : offset + length] = True
        seen.update(windows)
        boundaries = np.flatnonzero(
            np.diff(removed_mask, prepend=False, append=False)
        ).tolist()
        deduped_bytes = np.frombuffer(data, np.uint8)[~removed_mask].tobytes()
        rows.append(
            {
                "doc_id": doc_id,
                "n_bytes": len(data),
                "starts": boundaries[::2],
                "ends": boundaries[1::2],
                "kept": deduped_bytes,
                "n_removed": int(removed_mask.sum()),
                "n_spans": len(boundaries) // 2,
                "kept_sha256": hashlib.sha256(deduped_bytes).hexdigest(),
            }
        )
    return rows


@settings(deadline=None, max_examples=150)
@given(
    st.lists(
        st.sampled_from([b"\0", b"a", b"\xff", b"a" * 19, b"abc" * 9]), min_size=60
    ),
    st.integers(8, 60),
)
def test_suffix_ranks_match_naive_sort(parts, depth):
    text = b"".join(parts)
    suffixes = [
        text[offset : offset + depth] for offset in range(len(text) - depth + 1)
    ]
    sorted_suffixes = sorted(suffixes)
    ranks = rank_suffixes(
        np.frombuffer(text, np.uint8), np.arange(len(suffixes)), depth
    )
    assert ranks.tolist() == [
        bisect_left(sorted_suffixes, suffix) for suffix in suffixes
    ]


def test_span_removal_matches_brute_force(spark, corpus):
    expected = expected_substring_dedup(corpus.texts)
    assert_rows(remove_repeated_spans(corpus.docs), expected)
    assert_rows(queries.repeated_passages(spark, corpus.folder), expected)


@pytest.mark.parametrize("length", [12, 21, 50])
def test_span_removal_handles_skew_sliced_texts_and_oversized_buckets(
    spark, length, monkeypatch
):
    monkeypatch.setattr("incident_lake.llm.substring_dedup._SLICE_BYTES", 600)
    rng = random.Random(length)
    passage = generate_text(rng, 40, "de")
    texts = {
        n: f"{generate_text(rng, 5 if n % 50 else 400)} {apply_random_edits(rng, passage, n % 3)}"
        * (1 + n % 2)
        for n in range(400)
    }
    assert_rows(
        remove_repeated_spans(
            make_documents_df(spark, texts), length, bucket_bytes=1_000
        ),
        expected_substring_dedup(texts, length),
    )


@pytest.mark.parametrize("buckets", [1, 40, 10**7])
def test_partitioning_emits_each_window_once_for_any_block_size(buckets):
    rng = random.Random(buckets)
    texts = [generate_text(rng, 4_000).encode(), generate_text(rng, 30).encode()]
    slices = _iter_slices(pa.table({"doc_id": [0, 1], "text": texts}).to_batches(1), 50)
    batches = [
        batch
        for text_slice in slices
        for batch in _partition_segments(
            *text_slice, 50, buckets, np.array([], np.uint64)
        )
    ]
    window_positions = []
    for _, segments, text in _deserialize_blocks(
        pa.Table.from_batches(batches).sort_by("bucket").to_batches(7)
    ):
        spans = segments[["doc_id", "offset", "windows"]].tolist()
        assert text.tobytes() == b"".join(
            texts[doc_id][offset : offset + num_windows + 49]
            for doc_id, offset, num_windows in spans
        )
        window_positions += [
            (doc_id, offset + i)
            for doc_id, offset, num_windows in spans
            for i in range(num_windows)
        ]
    assert sorted(window_positions) == [
        (doc_id, offset)
        for doc_id, text in enumerate(texts)
        for offset in range(len(text) - 49)
    ]
    assert [batch["packed"][0].as_py() for batch in batches] == [buckets <= 40, False]
