"""Build a table of visual features and risk attributes per location from location files and map images."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat,
    current_timestamp,
    isnull,
    lit,
    struct,
    when,
)

from incident_lake.jobs.side_by_side import side_by_side
from incident_lake.operators import coordinates, deliveries, lines, pictures, risk
from incident_lake.operators.skew import BROADCAST_ROWS, lookup_join
from incident_lake.settings import LOCATION_IMAGE_DIR
from incident_lake.sources.pictures import scan_images
from incident_lake.sources.scratch import checkpoint_frame, spool
from incident_lake.sources.versions import Output

PICTURE_COLUMNS = (
    "file_name",
    "file_path",
    "format",
    "width",
    "height",
    "mode",
    "file_size_bytes",
    *pictures.BASIC_FEATURES,
    "edge_count",
    "edge_density",
    *lines.LINE_FEATURES,
    *pictures.SEGMENTATION_FEATURES,
    *pictures.TEXTURE_FEATURES,
    *risk.RISK_ATTRIBUTES,
)
ATTRIBUTE_COLUMNS = ("file_id", "record_no", "image_id", "lat", "lon", *PICTURE_COLUMNS)


def describe_pictures(images: DataFrame) -> DataFrame:
    """Extract all features and risk attributes for each image, detecting road lines from the image itself."""
    features = checkpoint_frame(
        scan_images(images, "colours", "grey_pairs", "smoothed_edges", "segments")
        .transform(pictures.with_file_details)
        .transform(pictures.with_basic_features)
        .transform(pictures.with_segmentation)
        .transform(pictures.with_texture)
        .transform(pictures.with_edge_density, "smoothed_edges")
        .drop("image_id", "colours", "grey_pairs", "smoothed_edges")
    )
    column_renames = {"file_path": "image_id", "segment_no": "segment_id"}
    segments = pictures.explode_segments(features).withColumnsRenamed(column_renames)
    line_summary = lines.summarise_lines(lines.road_lines(segments)).withColumnRenamed(
        "image_id", "file_path"
    )
    return risk.with_risk_attributes(
        features.drop("segments").join(line_summary, "file_path", "left")
    )


def build_location_attributes(
    location_files: DataFrame,
    images: DataFrame,
    output_dir: str,
    batch_start: int = 0,
    batch_size: int | None = None,
    image_dir: str = LOCATION_IMAGE_DIR,
) -> DataFrame:
    """Compute attributes for all distinct locations, or one batch, from their images at ``<image_dir>/<id>.png``.

    Overwrites ``attributes`` (Parquet), ``attributes_csv``, ``rejected_files`` and ``skipped_locations`` under
    ``output_dir``, and returns the attributes.
    """
    spark = location_files.sparkSession
    records = checkpoint_frame(deliveries.parse_location_records(location_files))
    locations = coordinates.deduplicate_locations(
        deliveries.extract_locations(records), ["file_id", "record_no"]
    )
    image_path = coalesce(concat(lit(f"{image_dir}/"), "id", lit(".png")), lit(""))
    batch = spool(
        coordinates.select_location_batch(
            locations, batch_start, batch_size
        ).withColumn("file_path", image_path)
    )

    candidates = images.filter(col("file_path").startswith(f"{image_dir}/"))
    # Avoid shuffling images: if the batch's paths are too many to broadcast, extract features for all candidates.
    if batch.count() <= BROADCAST_ROWS:
        candidates = candidates.join(
            broadcast(batch.select("file_path")), "file_path", "left_semi"
        )
    features = describe_pictures(candidates)
    joined = lookup_join(
        batch.withColumnRenamed("id", "image_id"),
        features,
        "file_path",
        struct("lat", "lon"),
    )
    enriched = checkpoint_frame(joined.withColumn("extracted_at", current_timestamp()))

    timestamp_cols = (
        col("extracted_at").alias(f"{stage}_extracted_at")
        for stage in ("metadata", "features")
    )
    attributes = enriched.filter("readable").select(*ATTRIBUTE_COLUMNS, *timestamp_cols)
    reason = (
        when(isnull("image_id"), "NO_ID")
        .when(isnull("readable"), "ABSENT")
        .otherwise("UNREADABLE")
    )
    skipped = enriched.filter("readable is not true").select(
        "file_id", "record_no", "image_id", reason.alias("reason")
    )
    rejected = deliveries.get_rejected_location_files(records)
    writes = [
        partial(Output(spark, f"{output_dir}/attributes").replace, attributes),
        partial(
            Output(spark, f"{output_dir}/attributes_csv").replace_with_csv, attributes
        ),
        partial(Output(spark, f"{output_dir}/rejected_files").replace, rejected),
        partial(Output(spark, f"{output_dir}/skipped_locations").replace, skipped),
    ]
    return side_by_side(spark, writes)[0].select(*ATTRIBUTE_COLUMNS)
