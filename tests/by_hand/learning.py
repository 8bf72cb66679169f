"""Reference implementations of decision trees, nearest neighbours and incident features."""

from fractions import Fraction
from itertools import pairwise

import numpy as np

from incident_lake.functions.text import MISSING_MARKERS
from tests.by_hand import pictures
from tests.helpers import read_rows


def tree(
    vectors: np.ndarray,
    labels: np.ndarray,
    path: str = "T",
    select_features=None,
    max_depth: int = 30,
) -> list[dict]:
    """Recursively build a Gini tree's nodes using exact fractions. ``select_features(path)`` may limit the features."""

    def weighted_impurity(mask: np.ndarray) -> Fraction:
        return Fraction(
            int(labels[mask].sum()) * int((1 - labels[mask]).sum()), int(mask.sum())
        )

    positives, splits = int(labels.sum()), []
    if len(path) <= max_depth and len(labels) >= 5 and 0 < positives < len(labels):
        for feature_rank, feature in enumerate(
            select_features(path) if select_features else range(vectors.shape[1])
        ):
            for low, high in pairwise(np.unique(vectors[:, feature]).tolist()):
                left_mask = vectors[:, feature] <= low
                if 2 <= left_mask.sum() <= len(labels) - 2:
                    splits.append(
                        (
                            weighted_impurity(left_mask)
                            + weighted_impurity(~left_mask),
                            feature_rank,
                            (low + high) / 2,
                            feature,
                        )
                    )
    *_, threshold, feature = min(splits, default=(None, None))
    nodes = [
        {
            "node_path": path,
            "feature_index": feature,
            "threshold": threshold,
            "negatives": len(labels) - positives,
            "positives": positives,
            "prediction": int(2 * positives > len(labels)),
        }
    ]
    if splits:
        for branch, mask in (
            ("L", vectors[:, feature] <= threshold),
            ("R", vectors[:, feature] > threshold),
        ):
            nodes += tree(
                vectors[mask], labels[mask], path + branch, select_features, max_depth
            )
    return nodes


def find_nearest_neighbours(
    ids: list[int], vectors: np.ndarray, k: int = 5
) -> list[dict]:
    neighbours = []
    for row_id, vector in zip(ids, vectors):
        distances = np.sqrt(((vectors - vector) ** 2).sum(axis=1))
        nearest_indices = [
            i for i in np.lexsort((ids, distances))[: k + 1] if ids[i] != row_id
        ]
        neighbours += [
            {
                "row_id": row_id,
                "neighbour_rank": rank,
                "neighbour_id": ids[i],
                "distance": float(distances[i]),
            }
            for rank, i in enumerate(nearest_indices[:k], 1)
        ]
    return neighbours


def compute_roc_auc(rows: list[dict], score_col: str = "probability") -> float:
    positives, negatives = (
        np.array([row[score_col] for row in rows if row["label"] == label])
        for label in (1, 0)
    )
    return (
        float(np.mean(np.sign(positives[:, None] - negatives)) + 1) / 2
        if len(positives) and len(negatives)
        else 0.5
    )


def get_incident_images(data_dir: str) -> dict[int, dict]:
    """Return each incident with its image path and road and vegetation proportions, keyed by source row."""
    stored_paths = {row["file_path"] for row in read_rows(data_dir, "map_images")}
    features = pictures.features(data_dir)
    enriched = {}
    for row in read_rows(data_dir, "incidents"):
        explicit_path = (
            ""
            if row["caminho_imagem"] in (None, *MISSING_MARKERS)
            else row["caminho_imagem"].strip()
        )
        path = explicit_path or (
            "" if row["id"] is None else f"mapas/mapa_{row['id']}.png"
        )
        proportions = {
            name: features.get(path, {}).get(name, 0.0)
            for name in ("prop_via_principal", "prop_vegetacao")
        }
        enriched[row["source_row"]] = (
            row
            | {"image_path": path, "image_found": path in stored_paths}
            | proportions
        )
    return enriched
