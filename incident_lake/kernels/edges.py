"""Canny edge detection for a single image: Sobel gradients, non-maximum suppression and hysteresis thresholding.

Pixels are addressed by flat index into the image padded by one pixel, so each neighbour is at a fixed offset.
"""

import numpy as np

from incident_lake.kernels.pixels import grey

# Low and high gradient thresholds, for integer greyscale values and for smoothed brightness in [0, 1] respectively.
EDGE_THRESHOLDS = (50, 150)
SMOOTHED_EDGE_THRESHOLDS = (0.1, 0.2)
# RGB luminance weights, scaled by 10,000.
BRIGHTNESS_WEIGHTS = (2125, 7154, 721)


def _sobel(image: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the x and y Sobel gradients, zero-padded and flattened. Input border pixels are replicated."""
    padded = np.pad(image, 1, mode="edge")
    dx = padded[:, 2:] - padded[:, :-2]
    dy = padded[2:] - padded[:-2]
    gx = dx[:-2] + 2 * dx[1:-1] + dx[2:]
    gy = dy[:, :-2] + 2 * dy[:, 1:-1] + dy[:, 2:]
    return np.pad(gx, 1).ravel(), np.pad(gy, 1).ravel()


def _apply_hysteresis(
    candidates: np.ndarray, is_strong: np.ndarray, shape: tuple[int, int]
) -> np.ndarray:
    """Return the x and y coordinates of candidates connected to a strong pixel through any number of candidates."""
    stride = shape[1] + 2
    offsets = np.array(
        [-stride - 1, -stride, -stride + 1, -1, 1, stride - 1, stride, stride + 1]
    )
    unvisited = np.zeros((shape[0] + 2) * stride, bool)
    unvisited[candidates[~is_strong]] = True
    frontier = candidates[is_strong]
    while frontier.size:
        neighbours = (frontier[:, None] + offsets).ravel()
        frontier = np.unique(neighbours[unvisited[neighbours]])
        unvisited[frontier] = False
    y, x = np.divmod(candidates[~unvisited[candidates]], stride)
    return np.stack([x - 1, y - 1])


def detect_edges(planes: np.ndarray) -> tuple[np.ndarray, int]:
    """Return the x and y coordinates of edge pixels in the unsmoothed image, and the number of strong ones."""
    stride = planes.shape[2] + 2
    gx, gy = _sobel(grey(planes))
    magnitude = np.abs(gx) + np.abs(gy)
    pixels = np.flatnonzero(magnitude > EDGE_THRESHOLDS[0])
    gx = gx[pixels].astype(np.int64)
    gy = gy[pixels].astype(np.int64)
    centre = magnitude[pixels]
    is_horizontal = np.abs(gy) < np.abs(gx) * np.tan(np.pi / 8)
    is_vertical = np.abs(gy) > np.abs(gx) * np.tan(3 * np.pi / 8)
    offset = np.select(
        [is_horizontal, is_vertical, gx * gy > 0], [1, stride, stride + 1], stride - 1
    )
    before = magnitude[pixels - offset]
    after = magnitude[pixels + offset]
    is_peak = (centre > before) & np.where(
        is_horizontal | is_vertical, centre >= after, centre > after
    )
    is_strong = centre[is_peak] > EDGE_THRESHOLDS[1]
    return _apply_hysteresis(pixels[is_peak], is_strong, planes.shape[1:]), int(
        is_strong.sum()
    )


def _gaussian_blur_columns(image: np.ndarray) -> np.ndarray:
    """Apply a Gaussian blur (sigma 1) to each column, renormalised to avoid darkening the borders."""
    kernel = np.exp(-0.5 * np.arange(-4, 5) ** 2).astype(np.float32)
    height = len(image)
    padded = np.pad(image, ((4, 4), (0, 0)))
    weight_sums = np.convolve(np.ones(height, np.float32), kernel)[4:-4, None]
    return (
        sum(
            weight * padded[shift : shift + height]
            for shift, weight in enumerate(kernel)
        )
        / weight_sums
    )


def detect_smoothed_edges(planes: np.ndarray) -> np.ndarray:
    """Return the x and y coordinates of edge pixels after Gaussian smoothing.

    Non-maximum suppression interpolates along the exact gradient direction.
    """
    height, width = planes.shape[1:]
    stride = width + 2
    brightness = sum(
        plane * np.float32(weight / 2_550_000)
        for plane, weight in zip(planes, BRIGHTNESS_WEIGHTS)
    )
    gx, gy = _sobel(_gaussian_blur_columns(_gaussian_blur_columns(brightness).T).T)
    magnitude = np.sqrt(gx * gx + gy * gy)
    pixels = np.flatnonzero(magnitude >= SMOOTHED_EDGE_THRESHOLDS[0])
    y, x = np.divmod(pixels, stride)
    pixels = pixels[(x > 1) & (x < width) & (y > 1) & (y < height)]
    gx = gx[pixels]
    gy = gy[pixels]
    centre = magnitude[pixels]
    x_offset = np.where(gx < 0, -1, 1)
    y_offset = np.where(gy < 0, -stride, stride)
    axis_offset = np.where(np.abs(gx) >= np.abs(gy), x_offset, y_offset)
    diagonal_offset = x_offset + y_offset
    ratio = np.minimum(np.abs(gx), np.abs(gy)) / np.maximum(np.abs(gx), np.abs(gy))
    before = (1 - ratio) * magnitude[pixels - axis_offset] + ratio * magnitude[
        pixels - diagonal_offset
    ]
    after = (1 - ratio) * magnitude[pixels + axis_offset] + ratio * magnitude[
        pixels + diagonal_offset
    ]
    is_peak = (centre > before) & (centre >= after)
    return _apply_hysteresis(
        pixels[is_peak], centre[is_peak] >= SMOOTHED_EDGE_THRESHOLDS[1], (height, width)
    )
