"""Test random forest feature subset sizes."""

import re

import numpy as np
import pytest
from incident_lake.settings import ForestSettings
from incident_lake.sources.tables import read_table

NUM_FEATURES = 6


def _path_to_node_id(path):
    return int(path.translate(str.maketrans("TLR", "101")), 2)


def _gini_impurity(node):
    return (
        2
        * node["negatives"]
        * node["positives"]
        / (node["negatives"] + node["positives"])
    )


@pytest.mark.parametrize(
    ("rule", "size"),
    [
        ("sqrt", 10),
        ("log2", 6),
        ("all", 110),
        (7, 7),
        (500, 110),
        (0.25, 27),
        (0.001, 1),
    ],
)
def test_feature_subset_sizes(rule, size):
    assert ForestSettings(features_tried=rule).subset_size(110) == size
