"""Queries over the coordinates of incident records."""

from pyspark.sql import DataFrame, SparkSession

from incident_lake.functions.text import ASCII_WHITE_SPACE
from incident_lake.operators import coordinates
from incident_lake.operators.features import with_severity
from incident_lake.plans.inputs import read_incidents_with_coordinates
from incident_lake.sources.tables import read_table


def coordinate_normalization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's coordinates normalised to six decimal places, or its validation errors."""
    return read_incidents_with_coordinates(spark, data_dir).select(
        "source_row",
        "latitude",
        "longitude",
        "latitude_error",
        "longitude_error",
        "coordinate_key",
    )


def invalid_coordinate_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 20 records with invalid coordinates and the total invalid record count."""
    return coordinates.get_invalid_examples(read_table(spark, data_dir, "incidents"))


def unique_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate incidents by exact coordinates, keeping the first record."""
    incidents = read_table(spark, data_dir, "incidents").select(
        "source_row", "id", "latitude", "longitude"
    )
    return coordinates.deduplicate_locations(
        coordinates.standardize_locations(incidents, ASCII_WHITE_SPACE), ["source_row"]
    )


def location_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign distinct locations to batches of 50 in a reproducible random order."""
    return coordinates.assign_batches(unique_locations(spark, data_dir).drop("id"))


def coordinate_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 locations by record count."""
    return coordinates.find_hotspots(
        with_severity(read_incidents_with_coordinates(spark, data_dir))
    )


def approx_unique_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of images needed (one per distinct location), per export and cumulatively."""
    return coordinates.estimate_distinct_locations(
        read_incidents_with_coordinates(spark, data_dir)
    )
