"""Word shingle sets, their MinHash signatures, and the LSH Forest prefix tries that index them."""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from incident_lake.llm.batches import sizes_to_offsets, split_words

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_WORD_BATCH_SIZE = 1 << 20


@dataclass(frozen=True)
class LshForestSettings:
    """Similarity criteria and LSH Forest parameters for finding similar pairs.

    A signature has one label of ``depth`` MinHash values for each of the ``trees``. ``target_recall`` is the
    minimum probability of finding a similar pair, even one exactly at the threshold.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    target_recall: float = 0.99999
    trees: int = 32
    depth: int = 8
    seed: int = 5

    def recall(self, similarity: float | np.ndarray, prefix: int) -> float | np.ndarray:
        """Return the probability that two sets share a prefix of the given length in at least one tree."""
        return 1 - (1 - similarity**prefix) ** self.trees

    @property
    def shortest_prefix(self) -> int:
        """The prefix length at which the search stops: the longest that meets the target recall at the threshold."""
        valid_lengths = [
            size
            for size in range(1, self.depth + 1)
            if self.recall(self.threshold, size) >= self.target_recall
        ]
        if not valid_lengths:
            raise ValueError("the target recall needs more trees at this threshold")
        return valid_lengths[-1]


def build_shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """Return each text's sorted, distinct 64-bit shingle hashes. A text shorter than ``size`` words is one shingle."""
    words, text_offsets = split_words(pc.utf8_lower(texts))
    encoded = words.cast(pa.binary()).dictionary_encode()
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, encoded.dictionary.to_numpy(False)), np.uint64
    )
    # Zero-pad each text so that its shingles do not extend into the next text.
    padded = np.insert(
        hashes[encoded.indices.to_numpy()], np.repeat(text_offsets[1:], size), 0
    )
    shingles = np.zeros(len(padded) - size + 1, np.uint64)
    for offset in range(size):
        shingles = (
            shingles ^ shingles >> 29 ^ padded[offset : offset + len(shingles)]
        ) * _HASH_MULTIPLIER
    starts = text_offsets[:-1] + size * np.arange(len(texts))
    counts = np.maximum(np.diff(text_offsets) - size + 1, 1)
    sorted_shingles = (
        np.sort(shingles[start : start + count])
        for start, count in zip(starts.tolist(), counts.tolist())
    )
    return [
        values[np.concatenate([[True], values[1:] != values[:-1]])]
        for values in sorted_shingles
    ]


def compute_minhash_signatures(
    sets: list[np.ndarray], settings: LshForestSettings
) -> np.ndarray:
    """Return MinHash signatures, reduced to 16 bits per value, with shape (set, tree, level)."""
    values = (np.concatenate(sets) >> 32).astype(np.uint32)
    set_starts = sizes_to_offsets(np.array([len(shingles) for shingles in sets]))[:-1]
    shape = settings.trees, settings.depth
    multipliers = (
        np.random.default_rng(settings.seed).integers(
            1 << 32, size=math.prod(shape), dtype=np.uint32
        )
        | 1
    )
    minhashes = np.empty((len(multipliers), len(sets)), np.uint32)
    permuted = np.empty_like(values)
    for row, multiplier in zip(minhashes, multipliers):
        np.minimum.reduceat(
            np.multiply(values, multiplier, out=permuted), set_starts, out=row
        )
    return (
        (minhashes.T * _HASH_MULTIPLIER >> 48)
        .astype("<u2", order="C")
        .reshape(len(sets), *shape)
    )


def compute_prefix_hashes(signatures: np.ndarray, length: int) -> np.ndarray:
    """For each (set, tree), hash the tree index together with the first ``length`` values of the set's label."""
    hashes = np.arange(signatures.shape[1], dtype=np.uint64) * _HASH_MULTIPLIER
    for level in range(length):
        hashes = (hashes ^ hashes >> 29 ^ signatures[:, :, level]) * _HASH_MULTIPLIER
    return hashes.view(np.int64)


def _number_trie_nodes(signatures: np.ndarray) -> np.ndarray:
    """For each (level, tree, set), return the id of the trie node on the path of the set's label.

    A trie is represented by its sorted labels, where a node is a run of labels with a common prefix.
    """
    levels = signatures.T
    order = np.lexsort(levels[::-1])[None]
    sorted_labels = np.take_along_axis(levels, order, axis=2)
    is_node_start = np.logical_or.accumulate(
        sorted_labels != np.roll(sorted_labels, 1, axis=2), axis=0
    )
    nodes = np.empty(levels.shape, np.int16)
    np.put_along_axis(nodes, order, is_node_start.cumsum(axis=2), axis=2)
    return nodes


def _to_bitsets(sets: list[np.ndarray]) -> np.ndarray:
    """Encode each set as a bitset row, with one bit for every shingle that occurs in more than one set."""
    _, codes, counts = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    # Shingles unique to one set map to bit 0, which is cleared below.
    columns = (np.cumsum(counts > 1) * (counts > 1))[codes]
    rows = np.repeat(np.arange(len(sets)), [len(shingles) for shingles in sets])
    bitsets = np.zeros((len(sets), columns.max() // 64 + 1), np.uint64)
    np.bitwise_or.at(
        bitsets, (rows, columns >> 6), np.uint64(1) << (columns & 63).astype(np.uint64)
    )
    bitsets[:, 0] &= ~np.uint64(1)
    return bitsets


def find_similar_pairs(
    sets: list[np.ndarray],
    signatures: np.ndarray,
    candidate_mask: np.ndarray,
    settings: LshForestSettings,
) -> np.ndarray:
    """Return a mask of the pairs in the square matrix ``candidate_mask`` found to meet the similarity threshold.

    The search starts at the leaves of all tries and shortens the matched prefix level by level, verifying the exact
    Jaccard similarity of each level's new collisions. It stops when no candidates remain, or at the prefix length that
    meets the target recall at the threshold. The probability of finding a pair is therefore independent of other pairs.
    """
    sizes = np.array([len(shingles) for shingles in sets])
    nodes = _number_trie_nodes(signatures)
    bitsets = _to_bitsets(sets)
    pending = candidate_mask & (
        np.minimum.outer(sizes, sizes) / np.maximum.outer(sizes, sizes)
        >= settings.threshold
    )
    is_similar = np.zeros_like(candidate_mask)
    for prefix in range(settings.depth, settings.shortest_prefix - 1, -1):
        collisions = np.zeros_like(pending)
        for tree in nodes[prefix - 1]:
            collisions |= tree[:, None] == tree
        pairs, pending = np.argwhere(collisions & pending), pending & ~collisions
        for left, right in (
            batch.T
            for batch in np.array_split(
                pairs, 1 + len(pairs) * bitsets.shape[1] // _WORD_BATCH_SIZE
            )
        ):
            overlap = np.bitwise_count(
                bitsets.take(left, axis=0) & bitsets.take(right, axis=0)
            ).sum(axis=1, dtype=np.int64)
            similarity = overlap / (sizes[left] + sizes[right] - overlap)
            is_similar[left, right] = similarity >= settings.threshold
        if not pending.any():
            break
    return is_similar
