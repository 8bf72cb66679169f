"""Shared job settings, with defaults and range validation."""

import hashlib
import math
from dataclasses import dataclass

import numpy as np

# Object store prefixes and image directories.
LANDING_PREFIX = "raw/airflow"
IMAGE_PREFIX = "mapbox/static-images"
INCIDENT_IMAGE_DIR = "mapas"
LOCATION_IMAGE_DIR = "image_lab/raw"

MIB = 1 << 20
SEED = 42
# Minimum predicted probability of casualties at which help is dispatched.
DISPATCH_THRESHOLD = 0.37
MAX_TREE_DEPTH = 40
# Caps model size: a forest has fewer than two nodes per sampled row, and every scoring task receives all of it.
_MAX_DRAWS = 5_000_000


def require_between(
    name: str, value: float, low: float, high: float = math.inf
) -> None:
    """Raise ValueError if a setting is outside its inclusive range."""
    if not low <= value <= high:
        raise ValueError(f"{name} must lie between {low} and {high}, not {value}")


@dataclass(frozen=True)
class Rendering:
    """Map image rendering options. Each configuration has its own requests in the ledger."""

    style: str = "mapbox/streets-v12"
    zoom: float = 17.0
    width: int = 400
    height: int = 300

    def __post_init__(self) -> None:
        if "/" not in self.style:
            raise ValueError(f"style must read 'owner/name', not {self.style!r}")
        require_between("zoom", self.zoom, 0, 22)
        require_between("width", self.width, 1, 1280)
        require_between("height", self.height, 1, 1280)

    @property
    def signature(self) -> str:
        """The string that identifies these settings in the ledger."""
        return f"style={self.style}|zoom={self.zoom:.2f}|width={self.width}|height={self.height}|bearing=0|pitch=0"

    @property
    def tag(self) -> str:
        """A short hash of the signature that prevents file name collisions between configurations."""
        return hashlib.sha256(self.signature.encode()).hexdigest()[:10]


@dataclass(frozen=True)
class FetchPolicy:
    """Limits for fetching images. A ``run_size`` of None processes the entire queue in one run."""

    rendering: Rendering = Rendering()
    max_attempts: int = 3
    run_size: int | None = 500
    requests_per_minute: int = 300
    picture_prefix: str = IMAGE_PREFIX

    def __post_init__(self) -> None:
        require_between("max_attempts", self.max_attempts, 1, 20)
        require_between("requests_per_minute", self.requests_per_minute, 1, 1250)
        if self.run_size is not None:
            require_between("run_size", self.run_size, 1)


@dataclass(frozen=True)
class ForestSettings:
    """Random forest hyperparameters.

    ``features_tried`` is 'sqrt', 'log2', 'all', a count or a fraction. Features are sampled at each node, or
    once per tree if ``subset_per_tree`` is set.

    ``rows_per_tree`` limits the labelled rows used for training, and therefore the model size: each bootstrap
    sample is as large as the training set, up to this limit. Without ``bootstrap``, a single tree is trained
    on all rows.
    """

    trees: int = 300
    max_depth: int = 30
    min_split_rows: int = 5
    min_leaf_rows: int = 2
    features_tried: str | int | float = "sqrt"
    subset_per_tree: bool = False
    bootstrap: bool = True
    rows_per_tree: int = 3_000
    seed: int = SEED

    def __post_init__(self) -> None:
        require_between("trees", self.trees, 1, 8000 if self.bootstrap else 1)
        require_between(
            "rows_per_tree", self.rows_per_tree, 1, _MAX_DRAWS // self.trees
        )
        require_between("max_depth", self.max_depth, 0, MAX_TREE_DEPTH)
        require_between("min_split_rows", self.min_split_rows, 2)
        require_between("min_leaf_rows", self.min_leaf_rows, 1)
        if isinstance(self.features_tried, str) and self.features_tried not in (
            "sqrt",
            "log2",
            "all",
        ):
            raise ValueError(f"unknown feature rule {self.features_tried!r}")

    def sample_size(self, rows: int) -> int:
        """Return the number of training rows per tree."""
        return min(rows, self.rows_per_tree) if self.bootstrap else rows

    def may_split(
        self, paths: np.ndarray, rows: np.ndarray, positives: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the impure nodes whose depth and row count allow a split."""
        return (
            (paths >> self.max_depth == 0)
            & (rows >= self.min_split_rows)
            & (0 < positives)
            & (positives < rows)
        )

    def subset_size(self, num_features: int) -> int:
        """Return the number of candidate features to sample out of ``num_features``."""
        strategy = self.features_tried
        if isinstance(strategy, str):
            size = {
                "sqrt": math.isqrt(num_features),
                "log2": num_features.bit_length() - 1,
                "all": num_features,
            }[strategy]
        else:
            size = (
                strategy if isinstance(strategy, int) else int(strategy * num_features)
            )
        return min(max(size, 1), num_features)
