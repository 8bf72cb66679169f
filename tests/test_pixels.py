"""Colour counts match a per-pixel reference implementation."""

import numpy as np
import pytest

from incident_lake.kernels import pixels


def _interpolation_weights(input_size, output_size):
    positions = (np.arange(output_size) + 0.5) * input_size / output_size - 0.5
    return np.array(
        [
            np.interp(positions, np.arange(input_size), basis)
            for basis in np.eye(input_size)
        ]
    )


@pytest.mark.parametrize("shape", [(1, 1), (24, 1), (7, 5), (60, 80)])
@pytest.mark.parametrize("patch", [1, 5])
def test_resampled_colour_counts_match_full_bilinear_interpolation(shape, patch):
    planes = (
        np.random.default_rng(1)
        .integers(256, size=(3, *shape), dtype=np.uint8)
        .repeat(patch, 1)
        .repeat(patch, 2)
    )
    y_weights, x_weights = (
        _interpolation_weights(size, pixels.MODEL_INPUT_SIZE)
        for size in planes.shape[1:]
    )
    resampled = np.floor(y_weights.T @ planes @ x_weights + 0.5).reshape(3, -1).T
    expected = np.column_stack(np.unique(resampled, axis=0, return_counts=True))
    assert np.array_equal(pixels.resampled_colour_counts(planes), expected)
