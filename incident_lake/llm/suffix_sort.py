"""Deep-shallow suffix sorting (Manzini and Ferragina, 2004) within a single task.

Suffixes are bucketed into groups by their first two bytes. Multikey quicksort then partitions the groups on
eight-byte keys, down to a shallow depth. Suffixes still tied at that depth have long common prefixes, on which
quicksort is slow, so each such group is sorted with a blind trie. Every step is vectorized across all groups.
"""

import numpy as np

from incident_lake.llm.batches import sizes_to_offsets, concat_ranges, find_runs

WORD_BYTES = 8
# Maximum group size for a blind trie. Larger groups continue with quicksort until they are small enough.
_TRIE_SUFFIXES = 32


def view_as_words(text: np.ndarray) -> np.ndarray:
    """View the eight bytes at every position as a big-endian integer, which preserves lexicographic order."""
    return np.ndarray(len(text) - WORD_BYTES + 1, ">u8", text, strides=(1,))


def word_offsets(length: int) -> np.ndarray:
    """Return the offsets of the words that cover ``length`` bytes. The last word may overlap the previous one."""
    return np.array([*range(0, length - WORD_BYTES, WORD_BYTES), length - WORD_BYTES])


def rank_suffixes(
    text: np.ndarray, starts: np.ndarray, depth: int, shallow_depth: int = 16
) -> np.ndarray:
    """Return the inverse suffix array to ``depth`` bytes: for each given suffix, how many of the others sort before it.

    Suffixes share a rank if and only if their first ``depth`` bytes are equal. Those bytes must all lie within the text.
    """
    words = view_as_words(text)
    offsets = word_offsets(depth)
    shallow_levels = min(shallow_depth // WORD_BYTES, len(offsets) - 1)
    prefixes = text[starts].astype(np.uint16) << 8 | text[starts + 1]
    suffix_ids = np.argsort(prefixes, kind="stable")
    base_ranks, sizes = find_runs(prefixes[suffix_ids])
    levels = np.zeros_like(sizes)
    keys = words[starts[suffix_ids]].astype(np.uint64)
    ranks = np.empty(len(starts), np.int64)
    deep_suffix_ids = [suffix_ids[:0]]
    deep_sizes = [sizes[:0]]
    while len(sizes):
        group_starts = sizes_to_offsets(sizes)[:-1]
        first = keys[group_starts]
        middle = keys[group_starts + sizes // 2]
        last = keys[group_starts + sizes - 1]
        pivots = np.repeat(
            np.maximum(
                np.minimum(first, middle), np.minimum(np.maximum(first, middle), last)
            ),
            sizes,
        )
        less, greater = keys < pivots, keys > pivots
        num_less, num_greater = (
            np.add.reduceat(mask, group_starts, dtype=np.int64)
            for mask in (less, greater)
        )
        order = np.concatenate(
            [np.flatnonzero(mask) for mask in (less, greater, less == greater)]
        )
        base_ranks = np.concatenate(
            [base_ranks, base_ranks + sizes - num_greater, base_ranks + num_less]
        )
        levels = np.concatenate([levels, levels, levels + 1])
        sizes = np.concatenate([num_less, num_greater, sizes - num_less - num_greater])
        group_starts = sizes_to_offsets(sizes)[:-1]

        is_sorted = (sizes <= 1) | (levels == len(offsets))
        is_deep = ~is_sorted & (levels >= shallow_levels) & (sizes <= _TRIE_SUFFIXES)
        done = is_sorted | is_deep
        ranks[suffix_ids[order[concat_ranges(group_starts[done], sizes[done])]]] = (
            np.repeat(base_ranks[done], sizes[done])
        )
        deep_suffix_ids.append(
            suffix_ids[order[concat_ranges(group_starts[is_deep], sizes[is_deep])]]
        )
        deep_sizes.append(sizes[is_deep])

        order = order[np.repeat(~done, sizes)]
        first_equal_group = np.count_nonzero(~done[: 2 * len(num_less)])
        suffix_ids = suffix_ids[order]
        keys = keys[order]
        base_ranks = base_ranks[~done]
        levels = levels[~done]
        sizes = sizes[~done]
        # Suffixes whose key equals the pivot come last and advance to their next key.
        equal = slice(sizes[:first_equal_group].sum(), None)
        keys[equal] = words[
            starts[suffix_ids[equal]]
            + np.repeat(offsets[levels[first_equal_group:]], sizes[first_equal_group:])
        ]
    suffix_ids = np.concatenate(deep_suffix_ids)
    deep_keys = words[starts[suffix_ids, None] + offsets[shallow_levels:]].astype(
        np.uint64
    )
    ranks[suffix_ids] += _rank_with_blind_tries(deep_keys, np.concatenate(deep_sizes))
    return ranks


def _count_leading_zeros(values: np.ndarray) -> np.ndarray:
    for shift in (1, 2, 4, 8, 16, 32):
        values = values | values >> shift
    return 64 - np.bitwise_count(values).astype(np.int64)


def _rank_with_blind_tries(keys: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Rank the rows of ``keys`` within consecutive groups, using one binary blind trie per group.

    A node stores only the bit position it branches on. A new row follows those bits to a leaf, is compared in full
    with that leaf only, and branches off at the first differing bit. Inserting row r creates leaf r and node r.
    ``pointers`` holds every node's two children followed by every group's root, with node r encoded as ``~r``.
    """
    num_rows = len(keys)
    group_starts = sizes_to_offsets(sizes)[:-1]
    pointers = np.concatenate([np.zeros(2 * num_rows, np.int64), group_starts])
    branch_bits = np.zeros(num_rows, np.int64)
    leaf_by_row = np.arange(num_rows)

    def get_bits(rows: np.ndarray, bit_indices: np.ndarray) -> np.ndarray:
        return (
            keys[rows, bit_indices >> 6].view(np.int64) >> (63 - (bit_indices & 63)) & 1
        )

    def descend(
        rows: np.ndarray, groups: np.ndarray, bit_limits: np.ndarray
    ) -> np.ndarray:
        """Return the pointer slot where each row reaches a leaf, or a node that branches at or after its bit limit."""
        slots = 2 * num_rows + groups
        active = np.arange(len(rows))
        while len(active):
            nodes = ~pointers[slots[active]]
            can_descend = (nodes >= 0) & (branch_bits[nodes] < bit_limits[active])
            active = active[can_descend]
            nodes = nodes[can_descend]
            slots[active] = 2 * nodes + get_bits(rows[active], branch_bits[nodes])
        return slots

    groups = np.arange(len(sizes))
    for row_offset in range(1, sizes.max(initial=0)):
        groups = groups[sizes[groups] > row_offset]
        rows = group_starts[groups] + row_offset
        leaves = pointers[descend(rows, groups, np.full(len(rows), 64 * keys.shape[1]))]
        differences = keys.take(rows, axis=0) ^ keys.take(leaves, axis=0)
        is_new_key = differences.any(axis=1)
        leaf_by_row[rows[~is_new_key]] = leaves[~is_new_key]
        rows, differences = rows[is_new_key], differences[is_new_key]
        word_indices = (differences != 0).argmax(axis=1)
        bit_indices = 64 * word_indices + _count_leading_zeros(
            differences[np.arange(len(rows)), word_indices]
        )
        slots, sides = descend(rows, groups[is_new_key], bit_indices), get_bits(
            rows, bit_indices
        )
        (
            branch_bits[rows],
            pointers[2 * rows + sides],
            pointers[2 * rows + 1 - sides],
        ) = (bit_indices, rows, pointers[slots])
        pointers[slots] = ~rows

    # Traverse all tries from left to right by replacing internal nodes with their children until only leaves remain.
    frontier = pointers[2 * num_rows :]
    while (is_internal := frontier < 0).any():
        nodes, slots = ~frontier[is_internal], np.flatnonzero(is_internal) + np.arange(
            is_internal.sum()
        )
        frontier = np.repeat(frontier, 1 + is_internal)
        frontier[slots], frontier[slots + 1] = (
            pointers[2 * nodes],
            pointers[2 * nodes + 1],
        )
    leaf_ranks = np.empty(num_rows, np.int64)
    leaf_ranks[frontier] = sizes_to_offsets(
        np.bincount(leaf_by_row, minlength=num_rows)[frontier]
    )[:-1]
    return leaf_ranks[leaf_by_row] - np.repeat(group_starts, sizes)
