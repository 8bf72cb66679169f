"""Test the Jaccard similarity join and connected components against brute-force reference implementations."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from incident_lake.llm.components import connected_components
from incident_lake.llm.jaccard_join import cluster_by_similarity
from incident_lake.llm.shingles import (
    LshForestSettings,
    find_similar_pairs,
    build_shingle_sets,
    compute_minhash_signatures,
)
from tests.helpers import assert_rows
from tests.llm.corpora import make_documents_df, generate_text


def find_connected_components(nodes, edges: list[tuple[int, int]]) -> dict[int, int]:
    roots = {node: node for node in nodes}
    while unmerged_edges := [
        (src, dst) for src, dst in edges if roots[src] != roots[dst]
    ]:
        for src, dst in unmerged_edges:
            roots[src] = roots[dst] = min(roots[src], roots[dst])
    return roots


def expected_jaccard_clusters(texts: dict[int, str]) -> list[dict]:
    shingles = {}
    for doc_id, text in texts.items():
        words = text.lower().encode().split()
        shingles[doc_id] = {
            tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))
        }
    edges = [
        (a, b)
        for a, b in combinations(shingles, 2)
        if 5 * len(shingles[a] & shingles[b]) >= 4 * len(shingles[a] | shingles[b])
    ]
    roots = find_connected_components(shingles, edges)
    degrees = Counter(doc_id for edge in edges for doc_id in edge)
    return [
        {"doc_id": doc_id, "class_id": roots[doc_id], "n_links": degrees[doc_id]}
        for doc_id in shingles
    ]


def mutate_words(rng: random.Random, text: str, num_changes: int) -> str:
    words = text.split()
    for i in rng.sample(range(len(words)), num_changes):
        words[i] = generate_text(rng, 1, "de")
    return " ".join(words)


def test_clusters_and_link_counts_match_brute_force(corpus):
    assert_rows(
        cluster_by_similarity(corpus.docs), expected_jaccard_clusters(corpus.texts)
    )


@pytest.mark.parametrize("block_weight", [20_000, 500_000])
def test_large_cluster_and_chain_at_threshold_match_brute_force(spark, block_weight):
    rng = random.Random(6)
    original = generate_text(rng, 110)
    chain_words = generate_text(rng, 600).split()
    texts = [mutate_words(rng, original, rng.randint(0, 3)) for _ in range(200)]
    texts += [" ".join(chain_words[start : start + 94]) for start in range(0, 500, 10)]
    rng.shuffle(texts)
    texts = dict(enumerate(texts))
    assert_rows(
        cluster_by_similarity(
            make_documents_df(spark, texts), block_weight=block_weight
        ),
        expected_jaccard_clusters(texts),
    )


def test_lower_target_recall_stops_at_longer_prefixes():
    rng = random.Random(7)
    originals = [generate_text(rng, 100) for _ in range(200)]
    shingles = build_shingle_sets(
        pa.array(originals + [mutate_words(rng, text, 2) for text in originals]), 5
    )
    pair_mask = np.triu(np.ones((400, 400), bool), 1)
    pair_counts = [
        find_similar_pairs(
            shingles,
            compute_minhash_signatures(shingles, settings),
            pair_mask,
            settings,
        ).sum()
        for settings in (
            LshForestSettings(trees=4, target_recall=recall)
            for recall in (0.6, 0.9, 0.99)
        )
    ]
    assert (
        0.55 * 200 < pair_counts[0] < pair_counts[1] < pair_counts[2]
        and pair_counts[1] > 0.85 * 200
        and pair_counts[2] > 0.97 * 200
    )
    with pytest.raises(ValueError, match="more trees"):
        find_similar_pairs(
            shingles,
            compute_minhash_signatures(shingles, LshForestSettings(trees=2)),
            pair_mask,
            LshForestSettings(trees=2),
        )


def test_finds_pair_at_threshold_among_many_high_similarity_pairs():
    settings = LshForestSettings()
    shingles = [
        np.append(np.arange(400), 1_000 + n).astype(np.uint64) for n in range(60)
    ]
    shingles += [
        np.arange(start, start + 90, dtype=np.uint64) for start in (2_000, 2_010)
    ]
    # The last two sets have a Jaccard similarity of 0.8, and their signatures share only the shortest prefix.
    signatures = np.zeros((62, settings.trees, settings.depth), "<u2")
    signatures[60:] = 1
    signatures[61, :, settings.shortest_prefix :] = 2
    adjacency = find_similar_pairs(
        shingles, signatures, np.triu(np.ones((62, 62), bool), 1), settings
    )
    assert adjacency[60, 61] and adjacency.sum() == 60 * 59 // 2 + 1


def test_connected_components_on_path_and_star_graphs(spark):
    rng = random.Random(8)
    path = rng.sample(range(100), 100)
    edges = [
        *zip(path, path[1:]),
        *((500, n) for n in range(400, 600)),
        (700, 701),
        (701, 700),
    ]
    roots = find_connected_components({node for edge in edges for node in edge}, edges)
    components_df = connected_components(
        spark.createDataFrame(edges, "one bigint, other bigint")
    )
    assert_rows(
        components_df,
        ({"node": node, "root": root} for node, root in roots.items() if node != root),
    )
