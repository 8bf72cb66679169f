"""Jobs that ingest downloads into the landing area, either unchanged or by extracting each archive's single CSV."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from incident_lake.operators.landing import (
    CSV_SIZE_LIMIT,
    inspect_archives,
    inspect_downloads,
    settle,
)
from incident_lake.operators.skew import joined_in_place
from incident_lake.settings import LANDING_PREFIX
from incident_lake.sources.object_store import LandingArea, put_objects
from incident_lake.sources.scratch import checkpoint_frame

_OBJECT_COLUMNS = ("download_id", "object_key", "member_path", "size_bytes", "sha256")


def build_manifest(inspected: DataFrame, landing_area: LandingArea) -> DataFrame:
    """Convert ``object_key`` to a key the landing area supports, and checkpoint so downloads are inspected once."""
    return checkpoint_frame(
        inspected.withColumn("object_key", landing_area.storable(col("object_key")))
    )


def write_manifest_objects(
    downloads: DataFrame, manifest: DataFrame, landing_area: LandingArea
) -> None:
    """Write the manifest's objects from the tasks that scan the downloads, to avoid shuffling file content."""
    object_metadata = manifest.select(
        *(name for name in manifest.columns if name in _OBJECT_COLUMNS)
    )
    for objects in joined_in_place(
        downloads.select("download_id", "content"), object_metadata, "download_id"
    ):
        put_objects(objects, landing_area)


def _land(downloads: DataFrame, inspected: DataFrame, landing_dir: str) -> DataFrame:
    landing_area = LandingArea(downloads.sparkSession, landing_dir)
    manifest = checkpoint_frame(settle(build_manifest(inspected, landing_area)))
    write_manifest_objects(
        downloads, manifest.filter(col("status") == "LANDED"), landing_area
    )
    return manifest


def land_files(
    downloads: DataFrame, landing_dir: str, prefix: str = LANDING_PREFIX
) -> DataFrame:
    """Copy the latest non-empty download per file name to ``landing_dir`` and return every download's status."""
    return _land(downloads, inspect_downloads(downloads, prefix), landing_dir)


def land_archives(
    downloads: DataFrame,
    landing_dir: str,
    prefix: str = LANDING_PREFIX,
    size_limit: int = CSV_SIZE_LIMIT,
    delimiter: str | None = None,
) -> DataFrame:
    """Land the latest valid CSV per file name from ZIP downloads and return every download's status."""
    return _land(
        downloads,
        inspect_archives(downloads, prefix, size_limit, delimiter),
        landing_dir,
    )
