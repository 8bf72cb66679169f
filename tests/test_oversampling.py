"""Nearest neighbours are checked against an exact search, and synthetic rows interpolate between real neighbours."""

from collections import Counter

import numpy as np
import pytest
from hypothesis import settings
from incident_lake.plans import learning
from incident_lake.sources.tables import read_table
from incident_lake.sources.versions import Output
from tests.by_hand.learning import find_nearest_neighbours
from tests.helpers import to_arrow_table, assert_rows, collect_rows, read_rows


def _expected_neighbours(rows):
    return find_nearest_neighbours(
        [row["row_id"] for row in rows], np.array([row["features"] for row in rows])
    )


def _make_training_df(spark, labels):
    rows = [
        {"row_id": i, "label": label, "features": [float(i), 0.0]}
        for i, label in enumerate(labels)
    ]
    return spark.createDataFrame(to_arrow_table("training_vectors", rows))


def _make_encoded_rows(num_rows):
    """Return a feature matrix and matching rows for 14 one-hot encoded features with three levels each."""
    levels = np.random.default_rng(7).geometric(0.6, (num_rows, 14)).clip(1, 3) - 1
    vectors = np.eye(3)[levels].reshape(num_rows, -1)
    return vectors, [
        {"row_id": i, "label": 0, "features": vector}
        for i, vector in enumerate(vectors.tolist())
    ]


def test_approx_minority_neighbours_are_close_to_exact(spark, data_dir):
    queries = learning.approx_minority_neighbours, learning.minority_neighbours
    approx, exact = (sorted(query(spark, data_dir).collect()) for query in queries)
    assert [row[:2] for row in approx] == [row[:2] for row in exact]
    max_distance_by_id = {row.row_id: row.distance for row in exact}
    assert sum(
        row.distance <= max_distance_by_id[row.row_id] for row in approx
    ) >= 0.8 * len(approx)
    assert sum(row.distance for row in approx) <= 1.05 * sum(
        row.distance for row in exact
    )


def test_synthetic_rows_balance_the_classes(spark, data_dir, tmp_path):
    originals = {row["row_id"]: row for row in read_rows(data_dir, "training_vectors")}
    class_counts = Counter(row["label"] for row in originals.values())
    balanced_df = learning.minority_oversampling(spark, data_dir, str(tmp_path))
    defaults = dict.fromkeys(("base_id", "neighbour_id", "alpha")) | {
        "synthetic": False
    }
    assert_rows(
        balanced_df.filter("not synthetic"),
        [row | defaults | {"sample_id": key} for key, row in originals.items()],
    )
    report = [
        {"label": label, "rows_before": n, "rows_after": max(class_counts.values())}
        for label, n in class_counts.items()
    ]
    assert_rows(Output(spark, f"{tmp_path}/balancing").read(), report)

    synthetic_rows = collect_rows(balanced_df.filter("synthetic"))
    minority_rows = [row for row in originals.values() if row["label"] == 0]
    pairs = {
        (row["row_id"], row["neighbour_id"])
        for row in _expected_neighbours(minority_rows)
    }
    assert sorted(row["sample_id"] for row in synthetic_rows) == list(
        range(1, class_counts[1] - class_counts[0] + 1)
    )
    for row in synthetic_rows:
        base, neighbour = (
            np.array(originals[row[id_col]]["features"])
            for id_col in ("base_id", "neighbour_id")
        )
        assert (
            row["label"] == 0
            and (row["base_id"], row["neighbour_id"]) in pairs
            and 0 <= row["alpha"] < 1
        )
        assert np.array_equal(row["features"], base + row["alpha"] * (neighbour - base))
    assert (
        len(synthetic_rows) < 500
        or 0.45 < np.mean([row["alpha"] for row in synthetic_rows]) < 0.55
    )
