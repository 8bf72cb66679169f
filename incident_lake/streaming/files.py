"""Streaming ingestion of archives, incident files and images. An invalid file never fails the stream."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from incident_lake.jobs.landing import build_manifest, write_manifest_objects
from incident_lake.operators import pictures
from incident_lake.operators.deliveries import parse_incident_records
from incident_lake.operators.landing import (
    CSV_SIZE_LIMIT,
    inspect_archives,
    get_latest_downloads,
)
from incident_lake.settings import LANDING_PREFIX
from incident_lake.sources.keyed import KeyedTable, filter_by_keys
from incident_lake.sources.object_store import LandingArea
from incident_lake.sources.pictures import scan_images
from incident_lake.sources.scratch import checkpoint_frame
from incident_lake.streaming.sinks import (
    BatchTable,
    append_batches,
    append_to_table,
    for_each_batch,
)


def ingest_archives(
    downloads: DataFrame,
    output_dir: str,
    prefix: str = LANDING_PREFIX,
    size_limit: int = CSV_SIZE_LIMIT,
) -> DataFrame:
    """Write the latest valid CSV for each name to ``landing`` and return the ``landed`` manifest table.

    Rejected downloads are appended to ``rejected`` with a reason. Objects are written before the manifest is
    committed, so a micro-batch replayed after a failure selects the same downloads and completes the writes.
    """
    spark = downloads.sparkSession
    inspect = partial(inspect_archives, prefix=prefix, size_limit=size_limit)
    area = LandingArea(spark, f"{output_dir}/landing")
    landed_table = KeyedTable(
        spark, f"{output_dir}/landed", "object_key", inspect(downloads).schema
    )

    def get_rejections(manifest: DataFrame) -> DataFrame:
        return manifest.filter(col("status") != "OK").select(
            "download_id", col("status").alias("reason")
        )

    rejected_table = BatchTable(
        get_rejections(inspect(downloads)), f"{output_dir}/rejected"
    )

    def ingest_batch(batch_df: DataFrame, batch_id: int) -> None:
        manifest = build_manifest(inspect(batch_df), area)
        existing = filter_by_keys(landed_table.read(), manifest, "object_key")
        updates = checkpoint_frame(
            get_latest_downloads(manifest.unionByName(existing)).join(
                manifest, "download_id", "left_semi"
            )
        )
        write_manifest_objects(batch_df, updates, area)
        rejected_table.write(get_rejections(manifest), batch_id)
        landed_table.upsert(updates)

    for_each_batch(downloads, output_dir, ingest_batch)
    return landed_table.read()


def ingest_incident_files(files: DataFrame, output_dir: str) -> DataFrame:
    """Append incident file records to the raw table. Rejections go to the ``accepted=false`` partition."""
    return append_to_table(
        parse_incident_records(files), output_dir, partition_by=["accepted"]
    )


def ingest_image_features(images: DataFrame, output_dir: str) -> DataFrame:
    """Decode each image once and append its brightness, land cover and map share features to a table."""

    def extract_features(batch_df: DataFrame) -> DataFrame:
        scanned = scan_images(batch_df, "colours", "resampled_colours")
        features = pictures.with_segmentation(
            pictures.with_basic_features(scanned)
        ).select(
            "file_path",
            "readable",
            "brightness_mean",
            "pct_area_construida",
            "pct_vegetacao",
            "resampled_colours",
        )
        return pictures.with_map_shares(features)

    return append_batches(images, output_dir, extract_features)
