"""DuckDB SQL equivalents of the line segment queries."""

SEGMENT_GEOMETRY = """
WITH turned AS (
    SELECT *, (degrees(atan2(y2::DOUBLE - y1, x2::DOUBLE - x1)) + 180) % 180 AS angle_deg,
        y1 * cos(radians(angle_deg)) - x1 * sin(radians(angle_deg)) AS distance
    FROM line_segments
)
SELECT segment_id, image_id, angle_deg, if(abs(distance) <= 1e-9, 0, distance) AS rho,
    sqrt(pow(x2::DOUBLE - x1, 2) + pow(y2::DOUBLE - y1, 2)) AS length_px
FROM turned
"""

SEGMENT_CLUSTERS = f"""
WITH RECURSIVE passes AS (
    SELECT *, NULL::BIGINT AS seed_id FROM ({SEGMENT_GEOMETRY})
    UNION ALL
    SELECT segment_id, image_id, angle_deg, rho, length_px,
        CASE WHEN 90 - abs(90 - abs(angle_deg - seed.angle)) <= 12 + 1e-9 AND abs(rho - seed.rho) <= 20 + 1e-9
            THEN seed.id END
    FROM (
        SELECT *, min(struct_pack(id := segment_id, angle := angle_deg, rho)) OVER (PARTITION BY image_id) AS seed
        FROM passes WHERE seed_id IS NULL
    )
)
SELECT segment_id, image_id, seed_id,
    first(segment_id) OVER (PARTITION BY seed_id ORDER BY length_px DESC, segment_id) AS representative_id,
    count(*) OVER (PARTITION BY seed_id) AS cluster_size
FROM passes WHERE seed_id IS NOT NULL
"""

_LINES = f"""
SELECT segment_id, s.image_id, angle_deg, x1::HUGEINT AS x, y1::HUGEINT AS y, x2 - x AS dx, y2 - y AS dy
FROM line_segments s JOIN ({SEGMENT_GEOMETRY}) USING (segment_id)
WHERE segment_id IN (SELECT representative_id FROM ({SEGMENT_CLUSTERS}))
"""

LINE_CROSSINGS = f"""
WITH lines AS MATERIALIZED ({_LINES}), meetings AS (
    SELECT a.segment_id AS first_id, b.segment_id AS second_id, a.image_id, a.dx * b.dy - a.dy * b.dx AS turn,
        (b.x - a.x) * b.dy - (b.y - a.y) * b.dx AS along,
        (a.x * turn + along * a.dx) / turn AS cross_x, (a.y * turn + along * a.dy) / turn AS cross_y
    FROM lines a JOIN lines b ON a.image_id = b.image_id AND a.segment_id < b.segment_id
    WHERE abs(a.angle_deg - b.angle_deg) BETWEEN 25 AND 155
)
SELECT first_id, second_id, image_id, cross_x, cross_y FROM meetings
WHERE turn <> 0 AND cross_x BETWEEN 0 AND 400 AND cross_y BETWEEN 0 AND 300
"""

LINE_FEATURES = f"""
SELECT image_id, count(*) AS line_count, avg(angle_deg) AS line_angle_mean,
    if(stddev_pop(angle_deg) < 1e-9, 0, stddev_pop(angle_deg)) AS line_angle_std,
    coalesce(any_value(crossings), 0) AS line_intersection_count
FROM ({_LINES})
LEFT JOIN (SELECT image_id, count(*) AS crossings FROM ({LINE_CROSSINGS}) GROUP BY image_id) USING (image_id)
GROUP BY image_id
"""
