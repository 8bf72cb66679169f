"""DuckDB SQL equivalents of the coordinate queries."""

from incident_lake.plans.incidents_sql import SEVERITY_LABELS, trim_sql

_NUMBER_PATTERN = r"'[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'"


def _normalise_coordinate_sql(column: str, max_abs: str) -> str:
    return f"""
    WITH compact AS (
        SELECT source_row, replace(replace({trim_sql(column)}, ' ', ''), chr(160), '') AS t FROM incidents
    ), dotted AS (
        SELECT source_row,
            CASE WHEN regexp_matches(t, ',[^.]*$') THEN replace(replace(t, '.', ''), ',', '.')
                ELSE replace(t, ',', '') END AS text,
            try_cast(text AS DECIMAL(38, 30)) AS number
        FROM compact
    )
    SELECT source_row,
        CASE WHEN coalesce(text, '') = '' THEN 'EMPTY'
            WHEN regexp_full_match(lower(text), '[+-]?(nan|inf|infinity)') THEN 'NOT_FINITE'
            WHEN NOT regexp_full_match(text, {_NUMBER_PATTERN}) THEN 'UNPARSABLE'
            WHEN number IS NULL OR abs(number) > {max_abs} THEN 'OUT_OF_RANGE' END AS {column}_error,
        CASE WHEN {column}_error IS NULL THEN round(number, 6)::VARCHAR END AS {column}
    FROM dotted
    """


def _parse_double_sql(column: str) -> str:
    cleaned_expr = rf"replace(regexp_replace({column}, '^[\s\x0b]+|[\s\x0b]+$', '', 'g'), ',', '.')"
    return f"CASE WHEN regexp_full_match({cleaned_expr}, {_NUMBER_PATTERN}) THEN try_cast({cleaned_expr} AS DOUBLE) + 0.0 END"


COORDINATE_NORMALIZATION = f"""
SELECT source_row, latitude, longitude, latitude_error, longitude_error, latitude || ',' || longitude AS coordinate_key
FROM ({_normalise_coordinate_sql("latitude", "85.0511")}) JOIN ({_normalise_coordinate_sql("longitude", "180")}) USING (source_row)
"""

INVALID_COORDINATE_EXAMPLES = f"""
SELECT source_row, if(latitude_error IS NULL, 'longitude', 'latitude') AS bad_column,
    if(latitude_error IS NULL, incidents.longitude, incidents.latitude) AS raw_value,
    coalesce(latitude_error, longitude_error) AS reason, count(*) OVER () AS invalid_total
FROM incidents JOIN ({COORDINATE_NORMALIZATION}) USING (source_row)
WHERE coordinate_key IS NULL ORDER BY source_row LIMIT 20
"""

UNIQUE_LOCATIONS = f"""
SELECT * FROM (SELECT source_row, id, {_parse_double_sql("latitude")} AS lat, {_parse_double_sql("longitude")} AS lon FROM incidents)
WHERE isfinite(lat) AND isfinite(lon)
QUALIFY row_number() OVER (PARTITION BY lat, lon ORDER BY source_row) = 1
"""

COORDINATE_HOTSPOTS = f"""
SELECT coordinate_key, (row_number() OVER (ORDER BY count(*) DESC, min(source_row)))::INT AS hotspot_rank,
    count(*) AS occurrences, count(DISTINCT id) AS distinct_incidents, count(label) AS labelled_rows,
    count(*) FILTER (label = 1) AS victim_rows, min(source_row) AS first_source_row
FROM incidents JOIN ({COORDINATE_NORMALIZATION}) USING (source_row) LEFT JOIN ({SEVERITY_LABELS}) USING (source_row)
WHERE coordinate_key IS NOT NULL GROUP BY coordinate_key QUALIFY hotspot_rank <= 100
"""
