"""Warehouse layers: a raw table of incident records, staging and typed views, and a modelling mart."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_catalog

from incident_lake.operators.deliveries import (
    RAW_COLUMNS,
    TYPED_COLUMNS,
    parse_incident_records,
)
from incident_lake.operators.features import build_modelling_table
from incident_lake.sources.versions import Output, qualify_path

LAYERS = ("raw", "staging", "mart", "ml")
RAW_TABLE = "raw.sinistros"
REJECTIONS_TABLE = "raw.sinistros_rejected"
STAGING_VIEW = "staging.stg_sinistros"
TYPED_VIEW = "staging.int_sinistros"
MART_TABLE = "mart.incident_features"


def store_records(files: DataFrame, output: Output) -> DataFrame:
    """Parse incident files once and write accepted and rejected records to separate partitions."""
    records = parse_incident_records(files)
    with output.new_version() as version_dir:
        records.write.partitionBy("accepted").parquet(version_dir)
    return files.sparkSession.read.schema(records.schema).parquet(version_dir)


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


class Warehouse:
    """Manages the warehouse layers in the session catalog, with their files under one root directory.

    Tables are external. A load writes a new version and then updates the table location, so readers see either
    the old or the new version and a failed load leaves the table unchanged.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = qualify_path(spark, root)

    def create_layers(self) -> DataFrame:
        """Create any missing layer schemas and return all schemas in the current catalog."""
        for layer in LAYERS:
            self.spark.sql(
                f"CREATE SCHEMA IF NOT EXISTS {layer} LOCATION {_quote_sql_string(f'{self.root}/{layer}')}"
            )
        return self.spark.sql("SHOW SCHEMAS").withColumn("catalog", current_catalog())

    def _files_of(self, table: str) -> Output:
        return Output(self.spark, f"{self.root}/{table.replace('.', '/')}")

    def _point(self, table: str, rows: DataFrame, path: str) -> None:
        location = _quote_sql_string(path)
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table} ({rows.schema.toDDL()}) USING parquet LOCATION {location}"
        )
        self.spark.sql(f"ALTER TABLE {table} SET LOCATION {location}")

    def load(self, files: DataFrame) -> DataFrame:
        """Fully refresh the raw and rejections tables from ``files`` and return the staging view.

        Also writes the list of catalog schemas to the ``schemas`` output.
        """
        Output(self.spark, f"{self.root}/schemas").replace(
            self.create_layers().coalesce(1)
        )
        output = self._files_of(RAW_TABLE)
        records = store_records(files, output)
        version_dir = output.current()
        self._point(
            RAW_TABLE, records.select(*RAW_COLUMNS), f"{version_dir}/accepted=true"
        )
        self._point(
            REJECTIONS_TABLE,
            records.select("file_id", "record_no", "reason"),
            f"{version_dir}/accepted=false",
        )
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {STAGING_VIEW} AS SELECT * FROM {RAW_TABLE}"
        )
        return self.spark.table(STAGING_VIEW)

    def build_mart(self) -> DataFrame:
        """Create the typed view over staging, then materialize and return the modelling table."""
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {TYPED_VIEW} AS "
            f"SELECT file_id, record_no, {', '.join(TYPED_COLUMNS)} FROM {STAGING_VIEW}"
        )
        output = self._files_of(MART_TABLE)
        mart = output.replace(
            build_modelling_table(
                self.spark.table(TYPED_VIEW), keep=("file_id", "record_no", "id")
            )
        )
        self._point(MART_TABLE, mart, output.current())
        return self.spark.table(MART_TABLE)
