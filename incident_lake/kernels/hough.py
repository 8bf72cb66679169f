"""Deterministic Hough transform for detecting straight lines in an image's edge pixels."""

import numpy as np

# Minimum votes per line, minimum segment length, and maximum gap within a segment (both in pixels).
MIN_VOTES, MIN_LENGTH, MAX_GAP = 40, 25, 15
# Lines within these angle and distance tolerances are treated as the same road.
SAME_ROAD_DEGREES, SAME_ROAD_PIXELS = 12, 20

# Allow one pixel of edge jitter plus half a pixel of rounding error in rho.
_LINE_HALF_WIDTH = 1.5
_THETA = np.deg2rad(np.arange(180))
_NORMALS = np.column_stack([np.cos(_THETA), np.sin(_THETA)])


def _rho(normals: np.ndarray, points: np.ndarray) -> np.ndarray:
    return np.floor(normals @ points + 0.500000001).astype(np.intp)


def _build_accumulator(points: np.ndarray) -> tuple[np.ndarray, int]:
    """Return the Hough accumulator, indexed by integer degree and ``rho + offset``, and the offset."""
    offset = int(np.hypot(*points.max(axis=1, initial=0))) + 1
    votes = [
        np.bincount(_rho(normal, points) + offset, minlength=2 * offset + 1)
        for normal in _NORMALS
    ]
    return np.array(votes, np.int32), offset


def _sliding_maximum(values: np.ndarray, radius: int) -> np.ndarray:
    """Compute the sliding maximum over ``radius`` rows on either side by repeatedly doubling the window."""
    maxima = np.pad(values, ((radius, radius), (0, 0)))
    span = 1
    while span < 2 * radius + 1:
        step = min(span, 2 * radius + 1 - span)
        maxima = np.maximum(maxima[:-step], maxima[step:])
        span = span + step
    return maxima


def find_peaks(edges: np.ndarray) -> np.ndarray:
    """Return (theta, rho, votes) rows for lines that are local maxima within the same-road tolerances."""
    votes, offset = _build_accumulator(edges.astype(float))
    theta, rho_bin = np.nonzero(votes >= MIN_VOTES)
    # Rank candidate cells by votes, breaking ties by smaller theta and then smaller rho.
    order = np.argsort(-votes[theta, rho_bin], kind="stable")
    theta, rho_bin = theta[order], rho_bin[order]
    scores = np.zeros(votes.shape, np.min_scalar_type(len(order)))
    scores[theta, rho_bin] = np.arange(len(order), 0, -1)
    local_max = _sliding_maximum(
        _sliding_maximum(scores, SAME_ROAD_DEGREES).T, SAME_ROAD_PIXELS
    ).T
    candidates = np.column_stack([theta, rho_bin - offset, votes[theta, rho_bin]])
    return candidates[scores[theta, rho_bin] == local_max[theta, rho_bin]]


def segments(edges: np.ndarray) -> np.ndarray:
    """Return line segments as (x1, y1, x2, y2, line votes) rows, strongest line first.

    Each iteration splits the highest-voted line at its gaps. Pixels in segments that meet the minimum length
    are then removed from the accumulator, so no pixel is assigned to two segments.
    """
    points = edges.astype(float)
    votes, offset = _build_accumulator(points)
    flat_votes = votes.ravel()
    zero_rho_idx = np.arange(180)[:, None] * votes.shape[1] + offset
    results = []
    while (peak_votes := flat_votes[peak_idx := flat_votes.argmax()]) >= MIN_VOTES:
        flat_votes[peak_idx] = 0
        theta, rho_bin = divmod(peak_idx, votes.shape[1])
        cos, sin = _NORMALS[theta]
        inliers = np.flatnonzero(
            np.abs(_NORMALS[theta] @ points - (rho_bin - offset)) < _LINE_HALF_WIDTH
        )
        projections = points[1, inliers] * cos - points[0, inliers] * sin
        order = np.argsort(projections, kind="stable")
        splits = np.flatnonzero(np.diff(projections[order]) > MAX_GAP + 1 + 1e-9) + 1
        starts = np.append(0, splits)
        stops = np.append(splits, len(order))
        line = points[:, inliers[order]]
        first, last = line[:, starts], line[:, stops - 1]
        long_enough = np.hypot(*(last - first)) >= MIN_LENGTH
        results += [
            (*endpoints, peak_votes)
            for endpoints in np.vstack([first, last]).T[long_enough].tolist()
        ]
        assigned = inliers[order[np.repeat(long_enough, stops - starts)]]
        np.subtract.at(
            flat_votes,
            (_rho(_NORMALS, points[:, assigned]) + zero_rho_idx).ravel(),
            np.int32(1),
        )
        points[:, assigned] = np.nan
    return np.array(results, np.int64).reshape(-1, 5)
