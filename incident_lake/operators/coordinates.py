"""Normalization, aggregation and deduplication of incident coordinates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    desc,
    isnotnull,
    isnull,
    lit,
    min_by,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
)

from incident_lake.functions import coordinates as rules
from incident_lake.functions.numbers import integer_divide
from incident_lake.functions.text import WHITE_SPACE, prevent_inlining
from incident_lake.operators.ordering import with_random_position, top
from incident_lake.settings import SEED, require_between
from incident_lake.sources.scratch import checkpoint_frame
from incident_lake.sources.tables import require_columns

DECIMAL_PLACES = 6
# Sketches retain 2**15 hashes: counts are exact up to that cardinality and have a 0.6% standard error above it.
_SKETCH_BITS = 15


def with_coordinates(
    records: DataFrame, decimal_places: int = DECIMAL_PLACES
) -> DataFrame:
    """Normalize ``latitude`` and ``longitude`` so that different representations of a location compare equal.

    Adds ``latitude_error``, ``longitude_error`` and ``coordinate_key``. The key is null unless both axes are valid.
    """
    require_between("places", decimal_places, 0, 10)
    text, magnitude = col("_text"), col("_size")
    for axis, limit in rules.AXIS_LIMITS.items():
        records = (
            records.withColumn("_text", rules.remove_spaces(col(axis)))
            .withColumn("_text", rules.normalize_decimal_separator(text))
            .withColumn("_size", rules.parse_magnitude(text))
            .withColumn(f"{axis}_error", rules.coordinate_error(text, magnitude, limit))
            .withColumn(
                axis,
                when(
                    isnull(f"{axis}_error"),
                    rules.format_coordinate(text, magnitude, decimal_places),
                ),
            )
        )
    key = prevent_inlining(concat("latitude", lit(","), "longitude"))
    return records.drop("_text", "_size").withColumn("coordinate_key", key)


def get_invalid_examples(records: DataFrame, limit: int = 20) -> DataFrame:
    """Return the first ``limit`` records with invalid coordinates, with the reason and the total invalid count."""
    validated = with_coordinates(
        records.withColumn("raw", struct("latitude", "longitude"))
    )
    error_columns = ("latitude_error", "longitude_error")
    invalid = checkpoint_frame(
        validated.filter(isnull("coordinate_key")).select(
            "source_row", "raw", *error_columns
        )
    )
    has_latitude_error = isnotnull("latitude_error")
    return (
        invalid.orderBy("source_row")
        .limit(limit)
        .select(
            "source_row",
            when(has_latitude_error, "latitude")
            .otherwise("longitude")
            .alias("bad_column"),
            when(has_latitude_error, col("raw.latitude"))
            .otherwise(col("raw.longitude"))
            .alias("raw_value"),
            coalesce(*error_columns).alias("reason"),
            invalid.select(count("*")).scalar().alias("invalid_total"),
        )
    )


def aggregate_by_coordinate(records: DataFrame) -> DataFrame:
    """Aggregate ``with_coordinates`` output to one row per location. Invalid records are grouped under the null key."""
    return records.groupBy("coordinate_key").agg(
        count("*").alias("occurrences"), F.min("source_row").alias("first_source_row")
    )


def find_hotspots(records: DataFrame, limit: int = 100) -> DataFrame:
    """Return the top ``limit`` locations by record count. A null ``label`` indicates unknown severity."""
    location_stats = (
        records.filter(isnotnull("coordinate_key"))
        .groupBy("coordinate_key")
        .agg(
            count("*").alias("occurrences"),
            count_distinct("id").alias("distinct_incidents"),
            count("label").alias("labelled_rows"),
            count_if(col("label") == 1).alias("victim_rows"),
            F.min("source_row").alias("first_source_row"),
        )
    )
    ranked = top(
        location_stats, [desc("occurrences"), "first_source_row"], limit, "hotspot_rank"
    )
    return ranked.select("coordinate_key", "hotspot_rank", *location_stats.columns[1:])


def estimate_distinct_locations(records: DataFrame) -> DataFrame:
    """Estimate per-export and cumulative distinct location counts, using one theta sketch per export.

    A theta sketch depends only on the set of keys, so duplicates and row order do not affect the estimates.
    """
    export_sketches = records.groupBy("export_no").agg(
        count("coordinate_key").alias("valid_rows"),
        theta_sketch_agg("coordinate_key", _SKETCH_BITS).alias("sketch"),
    )
    cumulative_sketch = theta_union_agg("sketch", _SKETCH_BITS).over(
        Window.orderBy("export_no")
    )
    return export_sketches.select(
        "export_no",
        "valid_rows",
        theta_sketch_estimate("sketch").alias("unique_estimate"),
        theta_sketch_estimate(cumulative_sketch).alias("cumulative_estimate"),
    )


def standardize_locations(df: DataFrame, whitespace: str = WHITE_SPACE) -> DataFrame:
    """Parse ``lat`` and ``lon`` as numbers, renaming them from ``latitude`` and ``longitude`` if ``lat`` is absent."""
    if "lat" not in df.columns:
        df = df.withColumnsRenamed({"latitude": "lat", "longitude": "lon"})
    numeric_columns = {
        axis: rules.parse_number(col(axis).cast("string"), whitespace)
        for axis in ("lat", "lon")
    }
    return require_columns(df, ["id", "lat", "lon"]).withColumns(numeric_columns)


def deduplicate_locations(locations: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Deduplicate on exact (``lat``, ``lon``), keeping the first row by ``order_by``. Drop rows where either is null."""
    value_columns = [name for name in locations.columns if name not in ("lat", "lon")]
    nested = locations.select(
        *value_columns, prevent_inlining(struct("lat", "lon")).alias("place")
    )
    non_null = nested.select(*value_columns, "place.*").filter(
        isnotnull("lat") & isnotnull("lon")
    )
    sort_key = struct(*order_by) if len(order_by) > 1 else col(order_by[0])
    deduplicated = non_null.groupBy("lat", "lon").agg(
        *(min_by(name, sort_key).alias(name) for name in value_columns)
    )
    return deduplicated.select(*locations.columns)


def assign_batches(
    locations: DataFrame, batch_size: int = 50, seed: int = SEED
) -> DataFrame:
    """Assign distinct locations to non-overlapping batches in a deterministic random order."""
    position = col("position") - 1
    return with_random_position(
        checkpoint_frame(locations), ["lat", "lon"], seed, "batches"
    ).select(
        *locations.columns,
        position.alias("shuffle_position"),
        integer_divide(position, batch_size).alias("batch_no"),
    )


def select_location_batch(
    locations: DataFrame, offset: int = 0, limit: int | None = None, seed: int = SEED
) -> DataFrame:
    """Return ``limit`` locations from ``offset`` in ``assign_batches`` order, or all remaining if ``limit`` is None."""
    if offset == 0 and limit is None:
        return locations
    position = col("shuffle_position")
    in_range = (
        position >= offset
        if limit is None
        else position.between(offset, offset + limit - 1)
    )
    return (
        assign_batches(locations, seed=seed).filter(in_range).select(*locations.columns)
    )
