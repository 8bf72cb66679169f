"""Queries over downloads and incoming CSV files: landing, dialect detection, parsing and warehouse loads."""

from pyspark.sql import DataFrame, SparkSession

from incident_lake.jobs.landing import land_archives, land_files
from incident_lake.jobs.warehouse import Warehouse, store_records
from incident_lake.operators import deliveries, landing
from incident_lake.settings import LANDING_PREFIX
from incident_lake.sources.scratch import resolve_output_dir, checkpoint_frame
from incident_lake.sources.tables import read_table
from incident_lake.sources.versions import Output


def land_raw_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    prefix: str = LANDING_PREFIX,
) -> DataFrame:
    """Copy the latest download per file name into ``landing`` and return each download's size, checksum and status."""
    landing_dir = f"{resolve_output_dir(spark, output_dir)}/landing"
    manifest = land_files(read_table(spark, data_dir, "downloads"), landing_dir, prefix)
    return manifest.select(
        "download_id", "object_key", "status", "size_bytes", "sha256"
    )


def land_archive_csvs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    prefix: str = LANDING_PREFIX,
    size_limit: int = landing.CSV_SIZE_LIMIT,
) -> DataFrame:
    """Extract, validate and land the single CSV in each ZIP download, and return each download's status."""
    landing_dir = f"{resolve_output_dir(spark, output_dir)}/landing"
    manifest = land_archives(
        read_table(spark, data_dir, "downloads"), landing_dir, prefix, size_limit
    )
    return manifest.select(
        "download_id", "status", "object_key", "size_bytes", "sha256", "encoding"
    )


def archive_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the files in each valid ZIP download with their declared sizes."""
    return landing.list_members(read_table(spark, data_dir, "downloads"))


def archive_member_choice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the CSV that would be extracted from each download, or the reason none was selected."""
    selected_members = landing.choose_members(read_table(spark, data_dir, "downloads"))
    return selected_members.select("download_id", "status", "member_path", "size_bytes")


def landing_verification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the landing manifest with the object store, flagging missing files, extra files and size mismatches."""
    manifest = landing.inspect_downloads(
        read_table(spark, data_dir, "downloads"), LANDING_PREFIX
    )
    return landing.compare_with_store(
        manifest, read_table(spark, data_dir, "stored_objects"), LANDING_PREFIX
    )


def csv_dialect_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each location file is valid text, and detect its encoding and delimiter."""
    dialects = deliveries.with_dialect(read_table(spark, data_dir, "location_files"))
    return dialects.select("file_id", "status", "encoding", "delimiter")


def coordinate_header_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the latitude and longitude columns of each location file, allowing for header spelling variants."""
    return deliveries.detect_coordinate_headers(
        read_table(spark, data_dir, "location_files")
    )


def incident_csv_scan(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse all incident files into a common schema with normalised nulls. Rejections are stored under ``records``."""
    output = Output(spark, f"{resolve_output_dir(spark, output_dir)}/records")
    records = store_records(read_table(spark, data_dir, "incident_files"), output)
    return deliveries.cast_incidents(
        records.filter("accepted").select(*deliveries.RAW_COLUMNS)
    )


def incident_file_rejections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the incident files and records that a load rejects, with the rejection reason."""
    records = deliveries.parse_incident_records(
        read_table(spark, data_dir, "incident_files")
    )
    return records.filter("not accepted").select("file_id", "record_no", "reason")


def location_file_scan(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse all location files into rows with numeric coordinates. Invalid files are recorded in ``rejected_files``."""
    records = checkpoint_frame(
        deliveries.parse_location_records(read_table(spark, data_dir, "location_files"))
    )
    output = Output(spark, f"{resolve_output_dir(spark, output_dir)}/rejected_files")
    output.replace(deliveries.get_rejected_location_files(records))
    return deliveries.extract_locations(records)


def location_file_rejections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the location files that yield no locations, with the reason and any missing required columns."""
    records = deliveries.parse_location_records(
        read_table(spark, data_dir, "location_files")
    )
    return deliveries.get_rejected_location_files(records)


def warehouse_staging_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the incident files into the warehouse's raw table and return the staging view over it."""
    return Warehouse(spark, resolve_output_dir(spark, output_dir)).load(
        read_table(spark, data_dir, "incident_files")
    )


def incident_feature_mart(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the incident files through all warehouse layers and return the stored modelling table."""
    warehouse = Warehouse(spark, resolve_output_dir(spark, output_dir))
    warehouse.load(read_table(spark, data_dir, "incident_files"))
    return warehouse.build_mart()
