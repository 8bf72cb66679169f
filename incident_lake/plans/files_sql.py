"""DuckDB reference SQL for the file queries that do not require extracting file contents."""

LAND_RAW_FILES = """
SELECT download_id, object_key,
    CASE WHEN size_bytes = 0 THEN 'EMPTY'
        WHEN row_number() OVER (PARTITION BY object_key, size_bytes = 0 ORDER BY downloaded_at DESC, download_id DESC)
            = 1 THEN 'LANDED'
        ELSE 'REPLACED' END AS status,
    size_bytes, CASE WHEN size_bytes > 0 THEN sha256(content) END AS sha256
FROM (
    SELECT *, 'raw/airflow/' || string_split(file_name, '/')[-1] AS object_key,
        coalesce(octet_length(content), 0) AS size_bytes
    FROM downloads
)
"""

LANDING_VERIFICATION = f"""
SELECT object_key, expected.size_bytes AS expected_bytes, actual.size_bytes AS actual_bytes,
    CASE WHEN actual_bytes IS NULL THEN 'MISSING' WHEN expected_bytes IS NULL THEN 'EXTRA'
        WHEN expected_bytes <> actual_bytes THEN 'SIZE_MISMATCH' ELSE 'OK' END AS status
FROM (FROM ({LAND_RAW_FILES}) WHERE status = 'LANDED') expected
FULL JOIN (FROM stored_objects WHERE starts_with(object_key, 'raw/airflow/')) actual USING (object_key)
"""
