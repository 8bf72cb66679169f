"""Cluster an image's line segments into road lines and find their intersections.

Segments have an ``image_id``, a ``segment_id`` that is unique within the image, and endpoints ``x1``, ``y1``,
``x2``, ``y2``. An image may have any number of segments, but its number of roads is bounded: cluster seeds are
always more than 12 degrees or 20 pixels apart, which allows about 700 in a 400x300 image.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    atan2,
    coalesce,
    col,
    collect_list,
    degrees,
    exists,
    explode,
    floor,
    least,
    lit,
    min_by,
    pmod,
    size,
    sort_array,
    sqrt,
    struct,
    try_divide,
    when,
)

from incident_lake.functions.numbers import wide
from incident_lake.kernels.hough import SAME_ROAD_DEGREES, SAME_ROAD_PIXELS
from incident_lake.operators.ordering import top
from incident_lake.operators.skew import broadcast_if_small, lookup_join
from incident_lake.settings import Rendering
from incident_lake.sources.scratch import checkpoint_frame

LINE_FEATURES = (
    "line_count",
    "line_angle_mean",
    "line_angle_std",
    "line_intersection_count",
)
# Roads that meet at a smaller angle than this are treated as merging rather than intersecting.
CROSSING_DEGREES = 25
# Maximum number of segments per image to collect into a single row.
STROKES_PER_GROUP = 5_000

_NOISE = 1e-9
_STROKES_PER_PASS = 1_000


def with_geometry(segments: DataFrame) -> DataFrame:
    """Add ``angle_deg`` in [0, 180), the signed distance ``rho`` of the line from the origin, and ``length_px``."""
    x1, y1, x2, y2 = (col(name).cast("double") for name in ("x1", "y1", "x2", "y2"))
    # Normalize each segment to point downward or to the right, so endpoint order does not matter.
    dx = when((y2 > y1) | ((y2 == y1) & (x2 >= x1)), x2 - x1).otherwise(x1 - x2)
    dy = F.abs(y2 - y1)
    length = sqrt(dx * dx + dy * dy)
    rho = coalesce(try_divide(y1 * dx - x1 * dy, length), y1)
    return segments.withColumns(
        {
            "angle_deg": degrees(atan2(dy, dx)),
            "rho": when(F.abs(rho) > _NOISE, rho).otherwise(0.0),
            "length_px": length,
        }
    )


def _stroke_struct() -> Column:
    """Return a struct of the fields needed for clustering, which sorts by ``segment_id``."""
    return struct("segment_id", "angle_deg", "rho").alias("stroke")


def _angle_between(first: Column, second: Column) -> Column:
    angle_diff = F.abs(first["angle_deg"] - second["angle_deg"])
    return least(angle_diff, 180 - angle_diff)


def _is_same_road(first: Column, second: Column) -> Column:
    is_close = F.abs(first["rho"] - second["rho"]) <= SAME_ROAD_PIXELS + _NOISE
    return is_close & (_angle_between(first, second) <= SAME_ROAD_DEGREES + _NOISE)


def _select_seeds(segments: DataFrame) -> DataFrame:
    """Greedily select each image's ``seeds`` in ID order, skipping segments on the same road as an earlier seed."""

    def append_if_new_road(seeds: Column, segment: Column) -> Column:
        matches_seed = exists(seeds, lambda seed: _is_same_road(seed, segment))
        return when(matches_seed, seeds).otherwise(array_append(seeds, segment))

    empty_seeds = array().cast(
        f"array<{segments.schema['stroke'].dataType.simpleString()}>"
    )
    sorted_segments = sort_array(collect_list("stroke"))
    return segments.groupBy("image_id").agg(
        aggregate(sorted_segments, empty_seeds, append_if_new_road).alias("seeds")
    )


def _with_seeds(segments: DataFrame, seeds: DataFrame) -> DataFrame:
    return lookup_join(
        segments, seeds, "image_id", spread_by="stroke", row_size=size("seeds")
    )


def _find_local_seeds(segments: DataFrame) -> DataFrame:
    """Return the segments with the lowest ID across their own and the eight adjacent (angle, rho) grid cells.

    Cells are slightly wider than the same-road tolerance, so no earlier segment can be on the same road as these.
    """
    num_angle_bins = 180 // (SAME_ROAD_DEGREES + 1)
    cells = segments.groupBy(
        "image_id",
        floor(col("stroke.angle_deg") * num_angle_bins / 180).alias("sector"),
        floor(col("stroke.rho") / (SAME_ROAD_PIXELS + 1)).alias("band"),
    ).agg(F.min("stroke").alias("stroke"))
    offsets = explode(lit([-1, 0, 1]))
    exploded = cells.withColumn("turn", offsets).withColumn("shift", offsets)
    candidate = struct(
        "stroke", ((col("turn") == 0) & (col("shift") == 0)).alias("at_home")
    )
    cell_key = pmod(col("sector") + col("turn"), lit(num_angle_bins)), col(
        "band"
    ) + col("shift")
    local_minima = exploded.groupBy("image_id", *cell_key).agg(
        F.min(candidate).alias("first")
    )
    return local_minima.filter("first.at_home").select("image_id", "first.stroke")


def _prune_seed_candidates(segments: DataFrame, limit: int) -> DataFrame:
    """Drop segments that cannot be seeds until no image has more than ``limit`` unresolved candidates.

    Only an earlier segment can disqualify a candidate. So in an image over the limit, seeds selected from its
    earliest candidates, and from those that are earliest among adjacent grid cells, are final. Each iteration finds
    these seeds and prunes all other segments on their roads in parallel.
    """
    retained = []
    while True:
        skewed_images = checkpoint_frame(
            segments.groupBy("image_id")
            .count()
            .filter(col("count") > limit)
            .select("image_id")
        )
        if skewed_images.isEmpty():
            return reduce(DataFrame.union, [*retained, segments])
        skewed_images = broadcast_if_small(skewed_images, skewed_images.count())
        by_line = segments.join(skewed_images, "image_id", "left_semi").groupBy(
            "image_id", "stroke.angle_deg", "stroke.rho"
        )
        candidates = checkpoint_frame(
            by_line.agg(F.min("stroke.segment_id").alias("segment_id")).select(
                "image_id", _stroke_struct()
            )
        )
        earliest = top(
            candidates,
            ["stroke"],
            min(limit, _STROKES_PER_PASS),
            "place",
            by=["image_id"],
        ).drop("place")
        seeds = checkpoint_frame(
            _select_seeds(earliest.union(_find_local_seeds(candidates)))
        )
        retained += [
            segments.join(skewed_images, "image_id", "left_anti"),
            seeds.select("image_id", explode("seeds")),
        ]
        matches_seed = exists("seeds", lambda seed: _is_same_road(seed, col("stroke")))
        segments = checkpoint_frame(
            _with_seeds(candidates, seeds).filter(~matches_seed).drop("seeds")
        )


def _assign_seed_ids(segments: DataFrame, limit: int) -> DataFrame:
    """Add the geometry columns and ``seed_id``, the ID of the first seed on the same road as the segment."""
    enriched = with_geometry(segments).select("*", _stroke_struct())
    seeds = _select_seeds(
        _prune_seed_candidates(enriched.select("image_id", "stroke"), limit)
    )
    seed_id = F.filter("seeds", lambda seed: _is_same_road(seed, col("stroke")))[0][
        "segment_id"
    ]
    return (
        _with_seeds(enriched, seeds)
        .withColumn("seed_id", seed_id)
        .drop("seeds", "stroke")
    )


def _longest_segment_value(value: Column | str) -> Column:
    return min_by(value, struct(-col("length_px"), "segment_id"))


def cluster_segments(
    segments: DataFrame, strokes_per_group: int = STROKES_PER_GROUP
) -> DataFrame:
    """Assign each segment to a road cluster, with the cluster's ``seed_id``, longest segment ID and size."""
    clustered = _assign_seed_ids(segments, strokes_per_group)
    members = checkpoint_frame(
        clustered.select(
            "segment_id", struct("image_id", "seed_id").alias("road"), "length_px"
        )
    )
    roads = members.groupBy("road").agg(
        _longest_segment_value("segment_id").alias("representative_id"),
        F.count("*").alias("cluster_size"),
    )
    joined = lookup_join(members, roads, "road", "segment_id")
    return joined.select("segment_id", "road.*", "representative_id", "cluster_size")


def road_lines(
    segments: DataFrame, strokes_per_group: int = STROKES_PER_GROUP
) -> DataFrame:
    """Return one row per image with its dimensions and ``lines``, the longest segment of each road sorted by ID.

    Dimensions come from the ``width`` and ``height`` columns if present, otherwise from the default render settings.
    """
    if "width" not in segments.columns:
        segments = segments.withColumns(
            {"width": lit(Rendering.width), "height": lit(Rendering.height)}
        )
    x1, y1, x2, y2 = (wide(col(name)) for name in ("x1", "y1", "x2", "y2"))
    # The line a*x + b*y = c through both endpoints. Integer coefficients keep intersection tests exact.
    coefficients = [
        (y2 - y1).alias("a"),
        (x1 - x2).alias("b"),
        (x1 * y2 - x2 * y1).alias("c"),
    ]
    image_columns = ["image_id", "width", "height"]
    longest = _longest_segment_value(
        struct("segment_id", "angle_deg", "x1", "y1", "x2", "y2")
    ).alias("longest")
    roads = (
        _assign_seed_ids(segments, strokes_per_group)
        .groupBy(*image_columns, "seed_id")
        .agg(longest)
    )
    lines = sort_array(collect_list(struct("segment_id", "angle_deg", *coefficients)))
    return (
        roads.select(*image_columns, "longest.*")
        .groupBy(*image_columns)
        .agg(lines.alias("lines"))
    )


def _intersection_point(first: Column, second: Column) -> tuple[Column, Column, Column]:
    """Return the intersection of two lines as the numerators of x and y and their common denominator."""

    def determinant(left: str, right: str) -> Column:
        return first[left] * second[right] - second[left] * first[right]

    return determinant("c", "b"), determinant("a", "c"), determinant("a", "b")


def _intersecting_lines(first: Column) -> Column:
    """Return the lines with a higher ID that intersect ``first`` within the image at ``CROSSING_DEGREES`` or more."""

    def intersects(second: Column) -> Column:
        x, y, denominator = _intersection_point(first, second)
        in_bounds = F.abs(2 * x - col("width") * denominator) <= F.abs(
            col("width") * denominator
        )
        in_bounds &= F.abs(2 * y - col("height") * denominator) <= F.abs(
            col("height") * denominator
        )
        meets_min_angle = _angle_between(first, second) >= CROSSING_DEGREES
        return (
            (first["segment_id"] < second["segment_id"])
            & meets_min_angle
            & (denominator != 0)
            & in_bounds
        )

    return F.filter("lines", intersects)


def find_intersections(roads: DataFrame) -> DataFrame:
    """Return one row per intersection of two ``road_lines``, treating them as infinite lines."""
    first, second = col("first"), col("second")
    x, y, denominator = (
        part.cast("double") for part in _intersection_point(first, second)
    )
    pairs = roads.withColumn("first", explode("lines")).select(
        "image_id", first, _intersecting_lines(first).alias("others")
    )
    return pairs.withColumn("second", explode("others")).select(
        first["segment_id"].alias("first_id"),
        second["segment_id"].alias("second_id"),
        "image_id",
        F.abs(x / denominator).alias("cross_x"),
        F.abs(y / denominator).alias("cross_y"),
    )


def summarise_lines(roads: DataFrame) -> DataFrame:
    """Compute ``LINE_FEATURES`` from each image's ``road_lines``. The mean angle is arithmetic, not circular."""
    count = size("lines")
    mean = (
        aggregate("lines", lit(0.0), lambda acc, line: acc + line["angle_deg"]) / count
    )
    sum_of_squares = aggregate(
        "lines",
        lit(0.0),
        lambda acc, line: acc + F.pow(line["angle_deg"] - col("line_angle_mean"), 2),
    )
    stddev = sqrt(sum_of_squares / count)
    intersection_count = aggregate(
        "lines",
        lit(0).cast("bigint"),
        lambda acc, line: acc + size(_intersecting_lines(line)),
    )
    return roads.withColumn("line_angle_mean", mean).select(
        "image_id",
        count.cast("bigint").alias("line_count"),
        "line_angle_mean",
        when(stddev >= _NOISE, stddev).otherwise(0.0).alias("line_angle_std"),
        intersection_count.alias("line_intersection_count"),
    )
