"""Tests for the error bound of the approximate ROC AUC."""

from collections import defaultdict

import pytest
from incident_lake.plans import evaluation
from incident_lake.plans.evaluation_sql import VALID_SCORES
from tests.by_hand.learning import compute_roc_auc
from tests.helpers import collect_rows, run_sql


def test_monthly_approx_auc_is_within_tolerance(spark, data_dir):
    rows_by_model_month = defaultdict(list)
    for row in run_sql(data_dir, f"FROM {VALID_SCORES}").to_pylist():
        rows_by_model_month[row["model_name"], f"{row['scored_at']:%Y-%m}"].append(row)
    estimates = collect_rows(evaluation.approx_roc_auc(spark, data_dir))
    assert len(estimates) == len(rows_by_model_month)
    for estimate in estimates:
        rows = rows_by_model_month[estimate["model_name"], estimate["score_month"]]
        labels = [row["label"] for row in rows]
        assert (estimate["negatives"], estimate["positives"]) == (
            labels.count(0),
            labels.count(1),
        )
        assert estimate["auc_estimate"] == pytest.approx(
            compute_roc_auc(rows, "score"), abs=0.003
        )
