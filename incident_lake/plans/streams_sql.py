"""DuckDB SQL equivalents of the streaming output tables after all input has been processed."""

from incident_lake.operators.features import CATEGORICAL_COLUMNS
from incident_lake.plans.incidents_sql import RECORD_CATEGORIES
from incident_lake.plans.ledger_sql import (
    LEDGER_MERGE,
    RESPONSE_CLASSIFICATION,
    RENDER_SIGNATURE,
)
from incident_lake.plans.places_sql import COORDINATE_NORMALIZATION

STREAM_LEDGER_MERGE = LEDGER_MERGE

STREAM_COORDINATE_DEDUPE = f"""
SELECT * FROM (
    SELECT DISTINCT sha256(coordinate_key || '|' || {RENDER_SIGNATURE}) AS request_key, coordinate_key, latitude, longitude
    FROM ({COORDINATE_NORMALIZATION}) WHERE coordinate_key IS NOT NULL
) ANTI JOIN (FROM request_ledger WHERE status = 'UPLOADED') USING (request_key)
"""

STREAM_INCIDENT_SCORING = f"""
WITH RECURSIVE records AS MATERIALIZED (
    SELECT source_row, id, [{", ".join(f"'{name}_' || {name}" for name in CATEGORICAL_COLUMNS)}] AS indicators,
        'tabular' AS model_name
    FROM ({RECORD_CATEGORIES})
), nodes AS (
    SELECT *, feature_name IS NULL OR threshold IS NULL OR left_id IS NULL OR right_id IS NULL AS is_leaf
    FROM forest_nodes
), walks AS (
    SELECT source_row, node_id FROM records JOIN nodes USING (model_name) WHERE node_depth = 0
    UNION ALL
    SELECT source_row, if(list_contains(indicators, feature_name)::INT <= threshold, left_id, right_id)
    FROM walks JOIN nodes USING (node_id) JOIN records USING (source_row) WHERE NOT is_leaf
)
SELECT source_row, id, avg(positives / (negatives + positives)) AS probability, probability >= 0.37 AS dispatch
FROM walks JOIN nodes USING (node_id) JOIN records USING (source_row) WHERE is_leaf GROUP BY source_row, id
"""

STREAM_FETCH_OUTCOMES = f"""
SELECT request_key, count(*) OVER request AS responses, count(*) FILTER (outcome <> 'IMAGE') OVER request AS failures,
    attempt AS last_attempt, http_status, outcome, status
FROM ({RESPONSE_CLASSIFICATION})
JOIN (SELECT DISTINCT response_id, http_status FROM fetch_responses) USING (response_id)
WINDOW request AS (PARTITION BY request_key)
QUALIFY row_number() OVER (PARTITION BY request_key ORDER BY attempt DESC, response_id DESC) = 1
"""

STREAM_REQUEST_RATE = """
SELECT date_trunc('minute', responded_at) AS minute_start, count(*) AS responses,
    count(*) FILTER (http_status = 429) AS throttled, count(*) FILTER (http_status >= 500) AS server_errors,
    count(*) FILTER (http_status IS NULL) AS unanswered, responses > 300 AS over_limit
FROM (SELECT DISTINCT * FROM fetch_responses) GROUP BY minute_start
"""
