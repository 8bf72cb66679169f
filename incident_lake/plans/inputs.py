"""Input readers shared by the query modules."""

from pyspark.sql import DataFrame, SparkSession

from incident_lake.jobs.fetching import StoredLedger
from incident_lake.jobs.severity_model import published_forests
from incident_lake.operators.coordinates import DECIMAL_PLACES, with_coordinates
from incident_lake.settings import FetchPolicy
from incident_lake.sources.scratch import resolve_output_dir
from incident_lake.sources.tables import read_repartitioned, read_table
from incident_lake.sources.versions import exists

# Default timestamp for updated ledger rows, fixed so that the named queries are reproducible.
AS_OF = "2027-01-01T00:00:00Z"
DEFAULT_FETCH_POLICY = FetchPolicy()


def _read_table_if_exists(
    spark: SparkSession, data_dir: str, name: str
) -> DataFrame | None:
    return (
        read_table(spark, data_dir, name)
        if exists(spark, f"{data_dir}/{name}.parquet")
        else None
    )


def read_incidents_with_coordinates(
    spark: SparkSession,
    data_dir: str,
    decimal_places: int = DECIMAL_PLACES,
    export_no: int | None = None,
) -> DataFrame:
    """Read incident records with canonical coordinates, optionally filtered to a single export."""
    records = read_table(spark, data_dir, "incidents")
    filtered = (
        records
        if export_no is None
        else records.filter(records["export_no"] == export_no)
    )
    return with_coordinates(filtered, decimal_places)


def map_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the image files, repartitioned across all cores for decoding."""
    return read_repartitioned(spark, data_dir, "map_images")


def forest_nodes(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> DataFrame:
    """Read the forests published in ``output_dir``, plus any others from the ``forest_nodes`` table if it exists."""
    if output_dir is None:
        return read_table(spark, data_dir, "forest_nodes")
    return published_forests(
        spark,
        f"{output_dir}/forests",
        _read_table_if_exists(spark, data_dir, "forest_nodes"),
    )


def open_ledger(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    now: str = AS_OF,
    policy: FetchPolicy = DEFAULT_FETCH_POLICY,
) -> StoredLedger:
    """Open the ledger in ``output_dir``, initialised from ``request_ledger``, or empty if that table is missing."""
    initial_ledger = (read_table if output_dir is None else _read_table_if_exists)(
        spark, data_dir, "request_ledger"
    )
    return StoredLedger(
        spark, resolve_output_dir(spark, output_dir), initial_ledger, policy, now
    )
