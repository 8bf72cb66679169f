"""DuckDB SQL equivalents of the ledger queries."""

from incident_lake.plans.incidents_sql import level, trim_sql
from incident_lake.plans.places_sql import COORDINATE_NORMALIZATION

RENDER_SIGNATURE = (
    "'style=mapbox/streets-v12|zoom=17.00|width=400|height=300|bearing=0|pitch=0'"
)
_NOW = "'2027-01-01T00:00:00Z'"
_IS_CURRENT = f"(render_signature = {RENDER_SIGNATURE} AND present_in_current_csv = 1)"
_IS_OUTSTANDING = f"({_IS_CURRENT} AND status <> 'UPLOADED' AND attempts < 3)"
_QUEUE_POSITION = "row_number() OVER (ORDER BY first_source_row NULLS FIRST, coordinate_key, request_key)"
_OBJECT_KEY_STEM = f"""'mapbox/static-images/lat_' || translate(latitude, '-.', 'mp') || '_lon_'
    || translate(longitude, '-.', 'mp') || '_' || left(sha256({RENDER_SIGNATURE}), 10)"""

_RECORDS_WITH_REQUESTS = f"""
incidents JOIN ({COORDINATE_NORMALIZATION}) USING (source_row)
LEFT JOIN (FROM request_ledger WHERE render_signature = {RENDER_SIGNATURE}) USING (coordinate_key)
"""

QUEUE_SUMMARY = f"""
SELECT count(*) AS total_rows, count(coordinate_key) AS valid_rows, total_rows - valid_rows AS invalid_rows,
    count(DISTINCT coordinate_key) AS unique_coordinates, valid_rows - unique_coordinates AS duplicate_rows,
    count(DISTINCT coordinate_key) FILTER (status = 'UPLOADED') AS already_uploaded,
    unique_coordinates - already_uploaded AS pending
FROM {_RECORDS_WITH_REQUESTS}
"""

IMAGE_COVERAGE_BY_STATE = f"""
SELECT {level("uf")} AS uf, count(*) AS total_rows, count(*) FILTER (coordinate_key IS NULL) AS invalid_rows,
    count(coordinate_key) FILTER (status IS NULL) AS unqueued_rows,
    count(*) FILTER (status = 'UPLOADED') AS uploaded_rows,
    count(*) FILTER (status <> 'UPLOADED' AND attempts >= 3) AS exhausted_rows,
    count(*) FILTER (status <> 'UPLOADED' AND attempts < 3) AS waiting_rows
FROM {_RECORDS_WITH_REQUESTS} GROUP BY 1
"""

LEDGER_MERGE = f"""
WITH batch AS (
    SELECT sha256(coordinate_key || '|' || {RENDER_SIGNATURE}) AS request_key, coordinate_key, latitude, longitude,
        count(*) AS occurrences, min(source_row) AS first_source_row
    FROM ({COORDINATE_NORMALIZATION}) WHERE coordinate_key IS NOT NULL GROUP BY ALL
)
SELECT * FROM request_ledger WHERE render_signature <> {RENDER_SIGNATURE}
UNION ALL BY NAME
SELECT l.* REPLACE (
    coalesce(b.occurrences, 0) AS occurrences, (b.occurrences IS NOT NULL)::INT AS present_in_current_csv,
    {_NOW} AS updated_at
)
FROM request_ledger l LEFT JOIN batch b ON l.request_key = b.request_key WHERE render_signature = {RENDER_SIGNATURE}
UNION ALL BY NAME
SELECT *, {RENDER_SIGNATURE} AS render_signature, 1 AS present_in_current_csv, 'PENDING' AS status, 0 AS attempts,
    {_NOW} AS created_at, {_NOW} AS updated_at
FROM batch ANTI JOIN request_ledger USING (request_key)
"""

LEDGER_RECOVERY = f"""
SELECT * REPLACE (if(recovered, 'PENDING', status) AS status, if(recovered, {_NOW}, updated_at) AS updated_at)
FROM (SELECT *, {_IS_CURRENT} AND status = 'PROCESSING' AS recovered FROM request_ledger)
"""

REQUEST_MANIFEST = f"""
SELECT request_key, seq, (seq + 499) // 500 AS run_no, 200 * ((seq - 1) % 500) AS start_offset_ms,
    '/styles/v1/mapbox/streets-v12/static/' || longitude || ',' || latitude || ',17.00,0,0/400x300' AS url_path,
    {_OBJECT_KEY_STEM} AS object_stem
FROM (SELECT *, {_QUEUE_POSITION} AS seq FROM request_ledger WHERE {_IS_OUTSTANDING})
"""

_CLASSIFIED_RESPONSES = f"""
SELECT DISTINCT *, coalesce(lower({trim_sql("split_part(content_type, ';', 1)")}), '') AS media_type,
    CASE WHEN http_status IS NULL THEN 'TRANSPORT' WHEN http_status IN (401, 403) THEN 'AUTH'
        WHEN http_status = 429 OR http_status >= 500 THEN 'TEMPORARY' WHEN http_status >= 400 THEN 'REFUSED'
        WHEN media_type IN ('image/png', 'image/jpeg', 'image/jpg') THEN 'IMAGE' ELSE 'NOT_IMAGE' END AS outcome,
    if(outcome = 'IMAGE', 'UPLOADED', 'FAILED') AS status, outcome IN ('TRANSPORT', 'AUTH', 'TEMPORARY') AS aborts,
    CASE WHEN outcome = 'IMAGE' THEN if(media_type = 'image/png', 'png', 'jpg') END AS extension
FROM fetch_responses
"""

RESPONSE_CLASSIFICATION = f"""
SELECT response_id, request_key, attempt, media_type, outcome, status, aborts, extension FROM ({_CLASSIFIED_RESPONSES})
"""

_BASE_CTES = f"""
WITH answers AS (
    FROM ({_CLASSIFIED_RESPONSES}) QUALIFY row_number() OVER (PARTITION BY request_key, attempt ORDER BY response_id DESC) = 1
), ledger_0 AS (SELECT * EXCLUDE (recovered) FROM ({LEDGER_RECOVERY}))
"""


def _fetch_run_ctes(
    run_no: int, attempt_filter: str = "seq <= 500 AND aborts_before = 0"
) -> str:
    """Build the ``attempts_<run_no>`` and ``ledger_<run_no>`` CTEs for one fetch run."""
    return f"""
    , planned_{run_no} AS (
        SELECT q.request_key, q.seq, coalesce(a.outcome, 'TRANSPORT') AS outcome, coalesce(a.aborts, true) AS aborts,
            a.http_status, a.media_type, a.extension, a.etag, a.body_text,
            count(*) FILTER (a.aborts IS NOT false)
                OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS aborts_before
        FROM (SELECT *, {_QUEUE_POSITION} AS seq FROM ledger_{run_no - 1} WHERE {_IS_OUTSTANDING}) q
        LEFT JOIN answers a ON a.request_key = q.request_key AND a.attempt = q.attempts + 1
    ), attempts_{run_no} AS (
        FROM planned_{run_no} WHERE {attempt_filter}
    ), ledger_{run_no} AS MATERIALIZED (
        FROM ledger_{run_no - 1} ANTI JOIN attempts_{run_no} USING (request_key)
        UNION ALL
        SELECT l.* REPLACE (
            if(outcome = 'IMAGE', 'UPLOADED', 'FAILED') AS status, attempts + 1 AS attempts,
            if(outcome = 'IMAGE', {_OBJECT_KEY_STEM} || '.' || extension, object_key) AS object_key,
            if(outcome = 'IMAGE', media_type, content_type) AS content_type,
            if(outcome = 'IMAGE', coalesce(trim(a.etag, '"'), ''), l.etag) AS etag,
            coalesce(a.http_status, l.http_status) AS http_status,
            if(outcome = 'IMAGE', NULL, concat_ws(': ', outcome, 'HTTP ' || a.http_status, left(body_text, 500)))
                AS error,
            {_NOW} AS updated_at
        )
        FROM ledger_{run_no - 1} l JOIN attempts_{run_no} a ON l.request_key = a.request_key
    )
    """


def _restart_ctes(run_no: int) -> str:
    return _fetch_run_ctes(
        run_no,
        f"seq <= 500 AND aborts_before = 0 AND EXISTS (FROM attempts_{run_no - 1} WHERE aborts)",
    )


LEDGER_FETCH_RUN = f"{_BASE_CTES} {_fetch_run_ctes(1)} SELECT * FROM ledger_1"

FETCH_RUN_SUMMARY = f"""
{_BASE_CTES} {_fetch_run_ctes(1)}
SELECT (SELECT count(*) FROM attempts_1 WHERE NOT aborts) AS processed,
    (SELECT count(*) FROM attempts_1 WHERE outcome = 'IMAGE') AS uploaded,
    (SELECT count(*) FROM attempts_1 WHERE outcome IN ('REFUSED', 'NOT_IMAGE')) AS permanent_failures,
    (SELECT request_key FROM attempts_1 WHERE aborts) AS aborted_on,
    count(*) FILTER (status = 'UPLOADED') AS total_uploaded, count(*) FILTER ({_IS_OUTSTANDING}) AS remaining,
    count(*) FILTER (status <> 'UPLOADED' AND attempts >= 3) AS exhausted
FROM ledger_1 WHERE {_IS_CURRENT}
"""

FETCH_WITH_RESTARTS = f"""
{_BASE_CTES} {_fetch_run_ctes(1)} {_restart_ctes(2)} {_restart_ctes(3)}
SELECT request_key, status, attempts, object_key, http_status,
    CASE WHEN request_key IN (SELECT request_key FROM attempts_3) THEN 3
        WHEN request_key IN (SELECT request_key FROM attempts_2) THEN 2
        WHEN request_key IN (SELECT request_key FROM attempts_1) THEN 1 END AS last_run
FROM ledger_3
"""

LEDGER_DRAIN = f"""
{_BASE_CTES} {_fetch_run_ctes(1, "true")} {_fetch_run_ctes(2, "true")} {_fetch_run_ctes(3, "true")}
SELECT request_key, status, attempts, attempts - attempts_before AS tries, http_status, object_key
FROM ledger_3 JOIN (SELECT request_key, attempts AS attempts_before FROM ledger_0) USING (request_key)
WHERE {_IS_CURRENT}
"""

LEDGER_EXPORT_REPLAY = f"""
WITH seen AS (
    SELECT DISTINCT export_no, coordinate_key FROM incidents JOIN ({COORDINATE_NORMALIZATION}) USING (source_row)
), exports AS (
    SELECT export_no, coalesce(list(coordinate_key) FILTER (coordinate_key IS NOT NULL), []) AS own,
        lag(own, 1, []) OVER (ORDER BY export_no) AS last,
        coalesce(flatten(list(own) OVER (ORDER BY export_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)), [])
            AS earlier
    FROM seen GROUP BY export_no
)
SELECT export_no, len(own) AS present, present - len(list_intersect(own, earlier)) AS inserted,
    len(list_intersect(own, last)) AS kept, present - inserted - kept AS returned, len(last) - kept AS dropped,
    (sum(inserted) OVER (ORDER BY export_no))::BIGINT AS ledger_rows
FROM exports
"""

LEDGER_REPORT = f"""
SELECT {_QUEUE_POSITION} AS report_row, coordinate_key, latitude, longitude, occurrences AS occurrences_no_csv, status,
    attempts, object_key AS s3_object_key, content_type, http_status, error, updated_at
FROM request_ledger WHERE {_IS_CURRENT}
"""

LEDGER_STORE_RECONCILIATION = """
SELECT object_key, request_key, size_bytes,
    CASE WHEN request_key IS NULL THEN 'ORPHAN' WHEN size_bytes IS NULL THEN 'MISSING' WHEN size_bytes = 0 THEN 'EMPTY'
        WHEN claims.etag <> objects.etag THEN 'ETAG_MISMATCH' ELSE 'OK' END AS finding
FROM (FROM request_ledger WHERE status = 'UPLOADED') claims
FULL JOIN (FROM stored_objects WHERE starts_with(object_key, 'mapbox/static-images/')) objects USING (object_key)
"""
