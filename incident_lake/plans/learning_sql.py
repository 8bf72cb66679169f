"""DuckDB SQL equivalents of the deterministic training data queries."""

_FEATURE_VALUES = """
SELECT row_id, label, (generate_subscripts(features, 1) - 1)::INT AS feature_index, unnest(features) AS value
FROM training_vectors
"""

MIN_MAX_SCALING = f"""
SELECT row_id, label, list(if(high = low, 0, (value - low) / (high - low)) ORDER BY feature_index) AS scaled
FROM (
    SELECT *, min(value) OVER feature AS low, max(value) OVER feature AS high
    FROM ({_FEATURE_VALUES}) WINDOW feature AS (PARTITION BY feature_index)
)
GROUP BY row_id, label
"""

MINORITY_NEIGHBOURS = """
WITH rare AS (
    FROM training_vectors
    WHERE label = (SELECT label FROM training_vectors GROUP BY label ORDER BY count(*), label LIMIT 1)
)
SELECT row_id, (row_number() OVER (PARTITION BY row_id ORDER BY distance, neighbour_id))::INT AS neighbour_rank,
    neighbour_id, distance
FROM (
    SELECT a.row_id, b.row_id AS neighbour_id, list_distance(a.features, b.features) AS distance
    FROM rare a JOIN rare b ON a.row_id <> b.row_id
)
QUALIFY neighbour_rank <= 5
"""

BEST_SPLIT_PER_FEATURE = f"""
WITH cuts AS (
    SELECT feature_index, (value + lead(value) OVER ascending) / 2 AS threshold,
        sum(count(*)) OVER ascending AS l, sum(sum(label)) OVER ascending AS lp,
        sum(count(*)) OVER feature - l AS r, sum(sum(label)) OVER feature - lp AS rp
    FROM ({_FEATURE_VALUES}) GROUP BY feature_index, value
    WINDOW feature AS (PARTITION BY feature_index), ascending AS (PARTITION BY feature_index ORDER BY value)
), best AS (
    SELECT feature_index, threshold, 2 * (lp * (l - lp) * r + rp * (r - rp) * l) / (l * r * (l + r)) AS weighted_gini,
        l::BIGINT AS left_rows, r::BIGINT AS right_rows
    FROM cuts WHERE l >= 2 AND r >= 2
    QUALIFY row_number() OVER (PARTITION BY feature_index ORDER BY weighted_gini, threshold) = 1
)
SELECT * FROM (SELECT DISTINCT feature_index FROM cuts) LEFT JOIN best USING (feature_index)
"""
