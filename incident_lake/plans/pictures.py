"""Queries over map images and the line segments extracted from them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import inline

from incident_lake.jobs.location_attributes import (
    PICTURE_COLUMNS,
    build_location_attributes,
    describe_pictures,
)
from incident_lake.operators import lines, pictures, risk
from incident_lake.operators.features import filter_labelled
from incident_lake.plans.inputs import map_images
from incident_lake.sources.pictures import scan_images
from incident_lake.sources.scratch import resolve_output_dir
from incident_lake.sources.tables import read_table


def _scan_readable_images(
    spark: SparkSession, data_dir: str, measure: str
) -> DataFrame:
    return scan_images(map_images(spark, data_dir), measure).filter("readable")


def _read_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "line_segments")


def image_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each image's file name, size, dimensions and colour mode, flagging unreadable files."""
    return pictures.with_file_details(scan_images(map_images(spark, data_dir))).select(
        "file_path",
        "file_name",
        "image_id",
        "file_size_bytes",
        "readable",
        "format",
        "width",
        "height",
        "mode",
    )


def image_colour_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each image's colours with their pixel counts, first pixel positions, grey levels and tones."""
    return pictures.build_colour_table(
        _scan_readable_images(spark, data_dir, "colours")
    )


def image_basic_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each image's shape, brightness, contrast and mean colour."""
    features_df = pictures.with_basic_features(
        _scan_readable_images(spark, data_dir, "colours")
    )
    return features_df.select("file_path", "width", "height", *pictures.BASIC_FEATURES)


def colour_segmentation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each image's background tone and its building and vegetation coverage percentages."""
    features_df = pictures.with_segmentation(
        _scan_readable_images(spark, data_dir, "colours")
    )
    return features_df.select("file_path", *pictures.SEGMENTATION_FEATURES)


def road_vegetation_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the severity model's two image features: main road and vegetation coverage."""
    features_df = pictures.with_map_shares(
        _scan_readable_images(spark, data_dir, "resampled_colours")
    )
    return features_df.select("file_path", *pictures.MAP_SHARES)


def texture_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute texture features from the grey-level co-occurrence matrix (GLCM) of horizontally adjacent pixels."""
    features_df = pictures.with_texture(
        _scan_readable_images(spark, data_dir, "grey_pairs")
    )
    return features_df.select("file_path", *pictures.TEXTURE_FEATURES)


def edge_tracing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and density of the thinned edges used for line detection."""
    features_df = pictures.with_edge_density(
        _scan_readable_images(spark, data_dir, "traced_edges"), "traced_edges"
    )
    return features_df.select("file_path", "strong_count", "edge_count", "edge_density")


def smoothed_edge_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each image's visual complexity as the density of thinned edges after Gaussian smoothing (sigma 1)."""
    features_df = pictures.with_edge_density(
        _scan_readable_images(spark, data_dir, "smoothed_edges"), "smoothed_edges"
    )
    return features_df.select(
        "file_path", "width", "height", "edge_count", "edge_density"
    )


def line_vote_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each image's dominant straight lines as Hough transform peaks."""
    return _scan_readable_images(spark, data_dir, "line_peaks").select(
        "file_path", inline("line_peaks")
    )


def road_segment_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect segments of at least 25 pixels, with gaps of up to 15, on Hough lines with at least 40 votes."""
    segments = lines.with_geometry(
        pictures.explode_segments(_scan_readable_images(spark, data_dir, "segments"))
    )
    return segments.select(
        "file_path",
        "segment_no",
        "x1",
        "y1",
        "x2",
        "y2",
        "votes",
        "length_px",
        "angle_deg",
    )


def segment_geometry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each line segment's angle, signed distance from the image origin and length."""
    segments = lines.with_geometry(_read_segments(spark, data_dir))
    return segments.select("segment_id", "image_id", "angle_deg", "rho", "length_px")


def segment_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster line segments into roads, each represented by its longest segment."""
    return lines.cluster_segments(_read_segments(spark, data_dir))


def line_crossings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairwise road intersections within each image's bounds."""
    return lines.find_intersections(lines.road_lines(_read_segments(spark, data_dir)))


def line_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each image's road count, road angle mean and standard deviation, and intersection count."""
    return lines.summarise_lines(lines.road_lines(_read_segments(spark, data_dir)))


def road_risk_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each image's road type and flag intersections, curves and low light."""
    return risk.assess_roads(
        map_images(spark, data_dir), _read_segments(spark, data_dir)
    )


def severity_by_road_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rate of incidents with victims by detected road type and curve flag."""
    incidents = filter_labelled(read_table(spark, data_dir, "incidents"))
    return risk.victims_by_road_type(incidents, road_risk_attributes(spark, data_dir))


def incident_map_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's image path and its road and vegetation coverage, which is 0 if the image is missing."""
    features_df = risk.attach_map_shares(
        read_table(spark, data_dir, "incidents"), map_images(spark, data_dir)
    )
    return features_df.select(
        "source_row", "image_path", "image_found", *pictures.MAP_SHARES
    )


def picture_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract all visual features and risk attributes from readable images, without precomputed line segments."""
    return (
        describe_pictures(map_images(spark, data_dir))
        .filter("readable")
        .select(*PICTURE_COLUMNS)
    )


def location_attribute_dataset(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch_start: int = 0,
    batch_size: int | None = None,
) -> DataFrame:
    """Write and return the file metadata, visual features and risk attributes of every listed location."""
    location_files = read_table(spark, data_dir, "location_files")
    images = map_images(spark, data_dir)
    return build_location_attributes(
        location_files,
        images,
        resolve_output_dir(spark, output_dir),
        batch_start,
        batch_size,
    )
