"""Jaccard similarity self-join on word shingles, using a MinHash LSH forest (Bawa et al., 2005).

1. Compute a MinHash signature per document. Deduplicate identical shingle sets, keeping the lowest ``doc_id``.
2. Partition each tree at the shortest prefix a search can need. The lowest ``doc_id`` under each such node is its
   *leader*. Documents that share no node with another document need no comparisons.
3. Shuffle each text to its distinct leaders. There are few, since near-duplicates collide in most trees. Split
   large leader groups into blocks, so that each pair of blocks forms a *tile* of bounded size.
4. Rebuild each tile's part of the tries and search it with ``shingles.find_similar_pairs``. To count a pair only
   once, assign it to the leader of the first tree where it collides. Tasks emit only counts and a spanning forest.
5. Compute the clusters as the connected components of those forests.
"""

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    map_from_entries,
    posexplode,
    sequence,
    struct,
)

from incident_lake.functions.numbers import integer_divide
from incident_lake.llm.batches import chunks, map_batches
from incident_lake.llm.components import connected_components
from incident_lake.llm.corpus import materialize_with_broadcast_hint, select_texts
from incident_lake.llm.shingles import (
    LshForestSettings,
    find_similar_pairs,
    compute_prefix_hashes,
    build_shingle_sets,
    compute_minhash_signatures,
)
from incident_lake.operators.ordering import with_running_totals
from incident_lake.operators.skew import (
    MAX_BROADCAST_IDS,
    lookup_join,
    choose_task_count,
)
from incident_lake.sources.scratch import spool

_CHUNK_BYTES = 1 << 20
_TILE_KEYS = ["leader", "first_block", "second_block"]
# Added to a document's shingle count to get its weight, so the number of documents per block is bounded too.
_DOCUMENT_WEIGHT = 512
_WEIGHT_PER_TASK = 2_000_000


def _compute_signatures(texts: DataFrame, settings: LshForestSettings) -> DataFrame:
    """Compute each document's shingle set digest, shingle count and shortest-prefix hash for every tree."""

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches, _CHUNK_BYTES):
            shingle_sets = build_shingle_sets(chunk["text"], settings.shingle_words)
            nodes = compute_prefix_hashes(
                compute_minhash_signatures(shingle_sets, settings),
                settings.shortest_prefix,
            )
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "digest": [
                        xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets
                    ],
                    "shingles": [len(shingles) for shingles in shingle_sets],
                    "nodes": list(nodes),
                }
            )

    return spool(
        map_batches(
            texts,
            hash_batches,
            "doc_id bigint, digest binary, shingles bigint, nodes array<bigint>",
        )
    )


def _find_leaders(unique_docs: DataFrame, settings: LshForestSettings) -> DataFrame:
    """Return per-tree ``leaders`` for documents that share any node. Unshared nodes use the document's own ID."""
    doc_nodes = unique_docs.select("doc_id", posexplode("nodes").alias("tree", "node"))
    nodes = doc_nodes.groupBy("node").agg(
        F.min("doc_id").alias("leader"), count("*").alias("size")
    )
    shared_nodes = nodes.filter(col("size") > 1).drop("size")
    matched = lookup_join(
        doc_nodes, shared_nodes, "node", "doc_id", 2, MAX_BROADCAST_IDS
    ).dropna(subset="leader")
    by_tree = matched.groupBy("doc_id").agg(
        map_from_entries(collect_list(struct("tree", "leader"))).alias("found")
    )
    leaders = array(
        *(coalesce(col("found")[tree], "doc_id") for tree in range(settings.trees))
    )
    return by_tree.select("doc_id", leaders.alias("leaders"))


def _assign_tiles(candidates: DataFrame, block_weight: int) -> DataFrame:
    """Assign each document to its ``tiles``, recording its ``block`` in each."""
    weight = col("shingles") + _DOCUMENT_WEIGHT
    members = candidates.select(
        "doc_id", "shingles", explode(array_distinct("leaders")).alias("leader")
    )
    members = with_running_totals(
        members, ["doc_id"], {"load": least(weight, lit(block_weight))}, by=["leader"]
    )
    block, last_block = (
        integer_divide(col(name) - 1, block_weight) for name in ("load", "load_total")
    )
    non_singletons = members.filter(
        col("load_total") > least(weight, lit(block_weight))
    )
    block_pairs = non_singletons.withColumn(
        "other", explode(sequence(lit(0), last_block))
    )
    tile_coords = least(block, "other").alias("first_block"), greatest(
        block, "other"
    ).alias("second_block")
    tiles = collect_list(struct("leader", *tile_coords, block.alias("block"))).alias(
        "tiles"
    )
    return spool(
        block_pairs.groupBy("doc_id").agg(tiles, F.sum(weight).alias("weight"))
    )


def _search_tile(rows: list[dict], settings: LshForestSettings) -> pa.RecordBatch:
    """Return each linked document's component ``root`` and link count within one tile."""
    doc_ids, copies, blocks, leaders, signatures = (
        np.array([row[name] for row in rows])
        for name in ("doc_id", "copies", "block", "leaders", "labels")
    )
    order_keys = (
        doc_ids if rows[0]["first_block"] == rows[0]["second_block"] else blocks
    )
    unassigned = order_keys[:, None] < order_keys
    owned = np.zeros_like(unassigned)
    for tree_leaders in leaders.T:
        collisions = unassigned & (tree_leaders[:, None] == tree_leaders)
        owned |= collisions & (tree_leaders == rows[0]["leader"])
        unassigned ^= collisions
    links = (
        find_similar_pairs(
            [row["shingles"] for row in rows], signatures, owned, settings
        )
        if owned.any()
        else owned
    )
    links = links | links.T
    roots = np.arange(len(rows), dtype=np.int16)
    while (
        (min_roots := np.where(links, roots, roots[:, None]).min(axis=1)) < roots
    ).any():
        roots = min_roots[min_roots]
    linked = links.any(axis=1)
    return pa.record_batch(
        {
            "doc_id": doc_ids[linked],
            "root": doc_ids[roots[linked]],
            "links": links[linked] @ copies,
        }
    )


def _search_tiles(
    texts: DataFrame,
    candidates: DataFrame,
    settings: LshForestSettings,
    block_weight: int,
) -> DataFrame:
    def iter_shingled_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for chunk in chunks(batches, _CHUNK_BYTES):
            shingle_sets = build_shingle_sets(chunk["text"], settings.shingle_words)
            leaders = (
                chunk["leaders"].flatten().to_numpy().reshape(len(chunk), -1).copy()
            )
            rows = chunk.drop_columns(["text", "leaders"]).to_pylist()
            for row, *values in zip(
                rows,
                shingle_sets,
                leaders,
                compute_minhash_signatures(shingle_sets, settings),
            ):
                yield row | dict(zip(("shingles", "leaders", "labels"), values))

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, rows in groupby(
            iter_shingled_rows(batches), lambda row: [row[name] for name in _TILE_KEYS]
        ):
            yield _search_tile(list(rows), settings)

    tiles = _assign_tiles(candidates, block_weight)
    total_weight = tiles.agg(F.sum("weight")).first()[0] or 0
    candidate_texts = texts.join(
        materialize_with_broadcast_hint(tiles.select("doc_id")), "doc_id", "left_semi"
    )
    tile_rows = candidate_texts.join(
        candidates.join(tiles, "doc_id").hint("merge"), "doc_id"
    )
    tile_rows = tile_rows.select("doc_id", "copies", "leaders", "text", inline("tiles"))
    partitioned = tile_rows.repartition(
        choose_task_count(texts.sparkSession, total_weight // _WEIGHT_PER_TASK),
        *_TILE_KEYS,
    )
    return spool(
        map_batches(
            partitioned.sortWithinPartitions(_TILE_KEYS),
            search_partition,
            "doc_id bigint, root bigint, links bigint",
        )
    )


def cluster_by_similarity(
    docs: DataFrame,
    settings: LshForestSettings = LshForestSettings(),
    block_weight: int = 500_000,
) -> DataFrame:
    """Cluster near-duplicates, returning ``doc_id``, ``class_id`` and ``n_links`` for every document.

    Two documents are linked if the Jaccard similarity of their shingle sets is at least the threshold. Words are split
    on ASCII whitespace and lowercased. A cluster is a connected component of the links, identified by its lowest
    ``doc_id``. Irregular rows are handled as described in ``corpus``. A text with fewer words than a shingle is linked
    only to texts with the same words, so null, empty and blank texts form one cluster.

    Exact duplicates cost one row each. Counting the links among m distinct near-duplicates takes O(m^2) comparisons,
    which are distributed over tiles of about ``2 * block_weight`` shingles.
    """
    texts = select_texts(docs)
    signatures = _compute_signatures(texts, settings)
    earliest = F.min(struct("doc_id", "shingles", "nodes")).alias("earliest")
    digest_groups = signatures.groupBy("digest").agg(
        earliest, count("*").alias("copies")
    )
    unique_docs = spool(digest_groups.select("digest", "copies", "earliest.*"))
    candidates = spool(
        unique_docs.drop("digest", "nodes").join(
            _find_leaders(unique_docs, settings), "doc_id"
        )
    )
    tile_results = _search_tiles(texts, candidates, settings, block_weight)

    roots = connected_components(
        tile_results.select("doc_id", "root")
    ).withColumnRenamed("node", "doc_id")
    link_counts = tile_results.groupBy("doc_id").agg(F.sum("links").alias("links"))
    clusters = (
        unique_docs.join(roots, "doc_id", "left")
        .join(link_counts, "doc_id", "left")
        .select(
            "digest",
            coalesce("root", "doc_id").alias("class_id"),
            (col("copies") - 1 + coalesce("links", lit(0))).alias("n_links"),
        )
    )
    all_docs = lookup_join(
        signatures.select("doc_id", "digest"),
        clusters.filter(col("n_links") > 0),
        "digest",
        "doc_id",
    )
    return all_docs.select(
        "doc_id",
        coalesce("class_id", "doc_id").alias("class_id"),
        coalesce("n_links", lit(0)).alias("n_links"),
    )
