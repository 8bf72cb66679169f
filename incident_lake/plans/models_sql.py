"""DuckDB SQL equivalent of the feature importance query for stored random forests."""

STORED_FOREST_IMPORTANCE = """
WITH nodes AS (
    SELECT *, 2 * negatives * positives / (negatives + positives) AS impurity FROM forest_nodes
), gains AS (
    SELECT n.model_name, n.tree_no, n.feature_name, n.impurity - l.impurity - r.impurity AS gain
    FROM nodes n JOIN nodes l ON l.node_id = n.left_id JOIN nodes r ON r.node_id = n.right_id
    WHERE n.feature_name IS NOT NULL AND n.threshold IS NOT NULL
), shares AS (
    SELECT *, gain / sum(gain) OVER (PARTITION BY model_name, tree_no) AS share,
        count(DISTINCT tree_no) OVER (PARTITION BY model_name) AS trees
    FROM gains WHERE gain > 1e-12
), features AS (
    SELECT model_name, feature_name, sum(share / trees) AS importance FROM shares GROUP BY ALL
)
SELECT model_name,
    (row_number() OVER (PARTITION BY model_name ORDER BY importance DESC, feature_name))::INT AS importance_rank,
    feature_name, importance
FROM features QUALIFY importance_rank <= 15
"""
