"""DuckDB reference SQL for the model evaluation queries."""

VALID_SCORES = "(FROM model_scores WHERE label IN (0, 1) AND score BETWEEN 0 AND 1)"
_PREDICTIONS = (
    f"(SELECT *, (score >= 0.37::DOUBLE)::INT AS predicted FROM {VALID_SCORES})"
)
_METRICS = """
avg((label = predicted)::INT) AS accuracy,
coalesce(avg(label) FILTER (predicted = 1), 0) AS "precision",
coalesce(avg(predicted) FILTER (label = 1), 0) AS recall,
coalesce(2 * "precision" * recall / nullif("precision" + recall, 0), 0) AS f1
"""

CONFUSION_MATRIX = f"""
SELECT model_name, cell // 2 AS actual, cell % 2 AS predicted,
    count(*) FILTER (2 * label + decision = cell) AS row_count
FROM (SELECT model_name, label, predicted AS decision, unnest([0, 1, 2, 3]) AS cell FROM {_PREDICTIONS})
GROUP BY model_name, cell
"""

BINARY_METRICS = f"""
SELECT model_name, row_count, accuracy, balanced_accuracy, "precision", recall, f1
FROM (
    SELECT model_name, count(*) AS row_count, {_METRICS},
        list_avg([avg(predicted) FILTER (label = 1), avg(1 - predicted) FILTER (label = 0)]) AS balanced_accuracy
    FROM {_PREDICTIONS} GROUP BY model_name
)
"""

CLASS_REPORT = f"""
WITH classes AS (
    SELECT model_name, entry, {_METRICS}, sum(label)::BIGINT AS support
    FROM (
        SELECT model_name, 'Com Vítimas' AS entry, label, predicted FROM {_PREDICTIONS}
        UNION ALL SELECT model_name, 'Sem Vítimas', 1 - label, 1 - predicted FROM {_PREDICTIONS}
    )
    GROUP BY model_name, entry HAVING max(label + predicted) > 0
)
SELECT model_name, entry, "precision", recall, f1, support FROM classes
UNION ALL SELECT model_name, 'accuracy', NULL, NULL, max(accuracy), sum(support)::BIGINT FROM classes GROUP BY 1
UNION ALL
SELECT model_name, 'macro avg', avg("precision"), avg(recall), avg(f1), sum(support)::BIGINT FROM classes GROUP BY 1
UNION ALL
SELECT model_name, 'weighted avg', weighted_avg("precision", support), weighted_avg(recall, support),
    weighted_avg(f1, support), sum(support)::BIGINT
FROM classes GROUP BY 1
"""

DISPATCH_IMPACT = f"""
SELECT model_name, count(*) AS total,
    count(*) FILTER (label = 1 AND predicted = 1) AS attended,
    floor(1000 * attended / nullif(sum(label), 0) + 0.5) / 10 AS attended_pct,
    count(*) FILTER (label = 0 AND predicted = 0) AS rightly_withheld,
    count(*) FILTER (label = 0 AND predicted = 1) AS needless,
    floor(1000 * needless / nullif(sum(1 - label), 0) + 0.5) / 10 AS needless_pct,
    count(*) FILTER (label = 1 AND predicted = 0) AS missed,
    floor(1000 * missed / nullif(sum(label), 0) + 0.5) / 10 AS missed_pct
FROM {_PREDICTIONS} GROUP BY model_name
"""

THRESHOLD_SWEEP = f"""
SELECT model_name, threshold, {_METRICS}, count(*) FILTER (label > predicted) AS fn,
    count(*) FILTER (label < predicted) AS fp, threshold = 0.37::DOUBLE AS is_default
FROM (
    SELECT *, (score >= threshold)::INT AS predicted
    FROM (SELECT *, unnest([0.3, 0.37, 0.4, 0.5, 0.6, 0.7]::DOUBLE[]) AS threshold FROM {VALID_SCORES})
)
GROUP BY model_name, threshold
"""

FOLD_SCORE_SUMMARY = f"""
SELECT model_name, metric, count(*)::INT AS folds, avg(value) AS mean_score,
    if(2 * stddev_pop(value) < 1e-9, 0, 2 * stddev_pop(value)) AS spread
FROM (
    SELECT model_name, {_METRICS}
    FROM (SELECT *, (score > 0.5)::INT AS predicted FROM {VALID_SCORES} WHERE fold IS NOT NULL)
    GROUP BY model_name, fold
) UNPIVOT (value FOR metric IN (accuracy, "precision", recall, f1))
GROUP BY model_name, metric
"""

ROC_POINTS = f"""
WITH points AS (
    SELECT model_name, row_number() OVER descending AS point_no, score AS threshold,
        (sum(sum(label)) OVER descending)::BIGINT AS tp, (sum(sum(1 - label)) OVER descending)::BIGINT AS fp
    FROM {VALID_SCORES} GROUP BY model_name, score WINDOW descending AS (PARTITION BY model_name ORDER BY score DESC)
    UNION ALL SELECT DISTINCT model_name, 0, NULL, 0, 0 FROM {VALID_SCORES}
)
SELECT *, tp / nullif(max(tp) OVER model, 0) AS tpr, fp / nullif(max(fp) OVER model, 0) AS fpr
FROM points WINDOW model AS (PARTITION BY model_name)
"""


def roc_auc_sql(group_columns: str) -> str:
    """Return SQL that computes the exact ROC AUC per group using the rank-sum formula."""
    return f"""
    SELECT {group_columns}, sum(label)::BIGINT AS positives, sum(1 - label)::BIGINT AS negatives,
        coalesce((sum(label * mid_rank) - positives * (positives + 1) / 2) / nullif(positives * negatives, 0), 0.5)
            AS auc
    FROM (
        SELECT *, (rank() OVER ascending + count(*) OVER ascending) / 2 AS mid_rank
        FROM {VALID_SCORES} WINDOW ascending AS (PARTITION BY {group_columns} ORDER BY score)
    )
    GROUP BY {group_columns}
    """


ROC_AUC = roc_auc_sql("model_name")

THRESHOLD_TUNING = f"""
SELECT model_name, threshold, (tpr + 1 - fpr) / 2 AS balanced_accuracy, positives - tp AS fn, fp,
    defaults.balanced_accuracy AS default_balanced_accuracy
FROM ({ROC_POINTS}) JOIN ({ROC_AUC}) USING (model_name) JOIN ({BINARY_METRICS}) defaults USING (model_name)
WHERE point_no > 0 AND positives > 0 AND negatives > 0
QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY tp * negatives - fp * positives DESC, threshold) = 1
"""
