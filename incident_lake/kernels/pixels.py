"""Pre-aggregate an image into histograms so that Spark processes colour counts instead of individual pixels."""

import numpy as np

# Width and height that images are resampled to for the severity model.
MODEL_INPUT_SIZE = 256
_GREY_LEVELS = 8


def grey(planes: np.ndarray) -> np.ndarray:
    """Convert RGB planes to integer greyscale values from 0 to 255."""
    red, green, blue = planes.astype(np.int32)
    return ((299 * red + 587 * green + 114 * blue + 500) // 1000).astype(np.int16)


def _pack_rgb(planes: np.ndarray) -> np.ndarray:
    """Pack each pixel's colour into a single 0xRRGGBB integer."""
    packed = planes[0].astype(np.int32)
    for plane in planes[1:]:
        packed <<= 8
        packed |= plane
    return packed


def _unpack_rgb(packed: np.ndarray) -> list[np.ndarray]:
    return [packed >> 16, packed >> 8 & 255, packed & 255]


def _count_colours(packed: np.ndarray) -> np.ndarray:
    colours, counts = np.unique(packed, return_counts=True)
    return np.column_stack([*_unpack_rgb(colours), counts])


def colour_totals(planes: np.ndarray) -> np.ndarray:
    """Return (r, g, b, pixel count) rows. Faster than ``colour_counts`` when runs are short, as in JPEG files."""
    return _count_colours(_pack_rgb(planes))


def colour_counts(planes: np.ndarray) -> np.ndarray:
    """Return (r, g, b, pixel count, first x, first y) rows.

    Uses run-length encoding because maps have long runs of a single colour.
    """
    packed = _pack_rgb(planes).ravel()
    starts = np.flatnonzero(np.append(True, packed[1:] != packed[:-1]))
    # Put the colour in the high bits and the run index in the low bits, so one sort groups runs and keeps their order.
    keys = np.sort(packed[starts].astype(np.int64) << 32 | np.arange(len(starts)))
    runs = keys & 0xFFFFFFFF
    groups = np.flatnonzero(np.diff(keys >> 32, prepend=-1) != 0)
    counts = np.add.reduceat(np.diff(starts, append=packed.size)[runs], groups)
    first_idx = starts[runs[groups]]
    y, x = np.divmod(first_idx, planes.shape[2])
    return np.column_stack([*_unpack_rgb(packed[first_idx]), counts, x, y])


def _get_interpolation_weights(size: int, side: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each output position's lower source index and the next pixel's weight, scaled by ``2 * side``."""
    lower, weight = np.divmod(
        np.clip((2 * np.arange(side) + 1) * size - side, 0, (size - 1) * 2 * side),
        2 * side,
    )
    return lower, weight.astype(np.int32)


def resampled_colour_counts(
    planes: np.ndarray, side: int = MODEL_INPUT_SIZE
) -> np.ndarray:
    """Return (r, g, b, pixel count) rows after bilinear resampling to a square.

    Uses integer arithmetic and rounds only at the end. Most output pixels lie between four source pixels of the
    same colour, so only the rest are interpolated.
    """
    packed, scale = _pack_rgb(planes), 2 * side
    (rows, y_weight), (columns, x_weight) = (
        _get_interpolation_weights(size, side) for size in packed.shape
    )
    lines = (packed.take(rows + step, 0, mode="clip") for step in (0, 1))
    resampled, *neighbours = (
        line.take(columns + step, 1, mode="clip").ravel()
        for line in lines
        for step in (0, 1)
    )
    mixed = np.flatnonzero(
        (resampled != neighbours[0])
        | (resampled != neighbours[1])
        | (resampled != neighbours[2])
    )
    y_weight, x_weight = y_weight.repeat(side).take(mixed), np.tile(
        x_weight, side
    ).take(mixed)
    weights = (
        wy * wx
        for wy in (scale - y_weight, y_weight)
        for wx in (scale - x_weight, x_weight)
    )
    weighted_sums = np.full((3, len(mixed)), scale * scale // 2, np.int32)
    for corner, weight in zip((resampled, *neighbours), weights):
        for total, channel in zip(weighted_sums, _unpack_rgb(corner.take(mixed))):
            total += channel * weight
    resampled[mixed] = _pack_rgb(weighted_sums // (scale * scale))
    return _count_colours(resampled)


def grey_pair_counts(planes: np.ndarray) -> np.ndarray:
    """Return the symmetric, horizontal grey-level co-occurrence matrix as (level, neighbour level, count) rows."""
    levels = grey(planes) // (256 // _GREY_LEVELS)
    pairs = (levels[:, :-1] * _GREY_LEVELS + levels[:, 1:]).ravel()
    directed_counts = np.bincount(pairs, minlength=_GREY_LEVELS**2).reshape(
        _GREY_LEVELS, _GREY_LEVELS
    )
    counts = directed_counts + directed_counts.T
    return np.column_stack([*counts.nonzero(), counts[counts > 0]])
