"""Myers' bit-parallel algorithm (1999) for the minimum edit distance between a pattern and any substring of a text.

Each column of the distance matrix is encoded as bit vectors of positive and negative vertical deltas (``vp``,
``vn``), with one bit per pattern position, so the next column takes only a few word operations to compute.
"""

import numpy as np


def _advance_column[Bits: (int, np.ndarray)](
    matches: Bits, vp: Bits, vn: Bits
) -> tuple[Bits, Bits, Bits, Bits]:
    """Return the next column's positive and negative vertical deltas, then its horizontal deltas (``hp``, ``hn``)."""
    diagonal_zero = (((matches & vp) + vp) ^ vp) | matches | vn
    hp = vn | ~(diagonal_zero | vp)
    hn = vp & diagonal_zero
    return hn << 1 | ~(diagonal_zero | hp << 1), hp << 1 & diagonal_zero, hp, hn


def min_edit_distance(pattern: str, text: str) -> int:
    """Return the minimum edit distance between a pattern of any length and any substring of ``text``."""
    masks: dict[str, int] = {}
    for position, character in enumerate(pattern):
        masks[character] = masks.get(character, 0) | 1 << position
    full_mask = (1 << len(pattern)) - 1
    last_bit = len(pattern) - 1
    vp = full_mask
    vn = 0
    distance = len(pattern)
    min_distance = len(pattern)
    for character in text:
        vp, vn, hp, hn = _advance_column(
            masks.get(character, 0), vp & full_mask, vn & full_mask
        )
        distance += (hp >> last_bit & 1) - (hn >> last_bit & 1)
        min_distance = min(min_distance, distance)
    return min_distance


def min_edit_distances(
    masks: np.ndarray,
    lengths: np.ndarray,
    patterns: np.ndarray,
    text: np.ndarray,
    starts: np.ndarray,
    window_size: int,
) -> np.ndarray:
    """Return the minimum edit distance of each pattern within ``window_size`` symbols of its start, vectorised.

    Patterns have at most 64 symbols; ``masks[pattern, symbol]`` has a bit set for each position of that symbol.
    """
    row_offsets = patterns * masks.shape[1]
    last_bit_mask = np.uint64(1) << (lengths[patterns] - 1).astype(np.uint64)
    vn = np.zeros(len(patterns), np.uint64)
    distances = lengths[patterns].astype(np.int8)
    vp, min_distances = ~vn, distances.copy()
    for step in range(window_size):
        matches = masks.take(row_offsets + text.take(starts + step, mode="clip"))
        vp, vn, hp, hn = _advance_column(matches, vp, vn)
        distances += (hp & last_bit_mask) != 0
        distances -= (hn & last_bit_mask) != 0
        np.minimum(min_distances, distances, out=min_distances)
    return min_distances
