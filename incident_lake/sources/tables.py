"""Input table readers and their explicit schemas. Schemas are never inferred."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# The header names of an incident export after ``id``, in file order.
INCIDENT_TEXT_COLUMNS = (
    "data_inversa",
    "dia_semana",
    "horario",
    "uf",
    "br",
    "km",
    "municipio",
    "causa_acidente",
    "tipo_acidente",
    "classificacao_acidente",
    "fase_dia",
    "sentido_via",
    "condicao_metereologica",
    "tipo_pista",
    "tracado_via",
    "uso_solo",
    "latitude",
    "longitude",
    "caminho_imagem",
)

SCHEMAS = {
    "incidents": "source_row bigint, export_no int, received_at timestamp_ntz, id bigint, "
    + ", ".join(f"{name} string" for name in INCIDENT_TEXT_COLUMNS),
    "incident_files": "file_id bigint, file_name string, arrived_at timestamp_ntz, content binary",
    "location_files": "file_id bigint, file_name string, arrived_at timestamp_ntz, content binary",
    "downloads": "download_id bigint, file_name string, requested_member string, downloaded_at timestamp_ntz, "
    "content binary",
    "stored_objects": "object_key string, size_bytes bigint, etag string, modified_at timestamp_ntz",
    "request_ledger": "request_key string, coordinate_key string, latitude string, longitude string, "
    "render_signature string, occurrences bigint, present_in_current_csv int, first_source_row bigint, "
    "status string, attempts int, object_key string, content_type string, etag string, http_status int, "
    "error string, created_at string, updated_at string",
    "fetch_responses": "response_id bigint, request_key string, attempt int, http_status int, content_type string, "
    "etag string, body_text string, responded_at timestamp_ntz",
    "map_images": "file_path string, modified_at timestamp_ntz, content binary",
    "line_segments": "segment_id bigint, image_id string, x1 int, y1 int, x2 int, y2 int",
    "training_vectors": "row_id bigint, label int, features array<double>",
    "model_scores": "case_id bigint, model_name string, fold int, label int, score double, scored_at timestamp_ntz",
    "forest_nodes": "node_id bigint, model_name string, tree_no int, node_depth int, feature_name string, "
    "threshold double, left_id bigint, right_id bigint, negatives bigint, positives bigint",
}

# Non-PNG images are imported with an additional ``image`` column, decoded by Spark's image data source.
DECODED_IMAGE = "struct<origin: string, height: int, width: int, nChannels: int, mode: int, data: binary>"
_READ_SCHEMAS = SCHEMAS | {
    "map_images": f"{SCHEMAS['map_images']}, image {DECODED_IMAGE}"
}


def get_column_names(name: str) -> list[str]:
    """Return a table's column names in schema order."""
    return [field.split()[0] for field in SCHEMAS[name].split(", ")]


def empty_frame(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return an empty DataFrame. ``limit(0)`` lets Catalyst detect that it is empty and prune it from plans."""
    return spark.createDataFrame([], schema).limit(0)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a single file or a directory."""
    return spark.read.schema(_READ_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int = 5_000
) -> DataFrame:
    """Read a table as a file stream, with at most ``files_per_batch`` new files per micro-batch."""
    reader = spark.readStream.schema(_READ_SCHEMAS[name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # The file source requires a directory or a glob. The braces form a glob, which also matches a single file.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")


def fan_out(df: DataFrame) -> DataFrame:
    """Repartition across all cores before expensive per-row work, unless there are already enough partitions."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df if df.rdd.getNumPartitions() >= parallelism else df.repartition(parallelism)
    )


def read_repartitioned(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table and repartition it with ``fan_out`` if needed."""
    return fan_out(read_table(spark, data_dir, name))


def stream_repartitioned(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Stream a table, repartitioning each micro-batch across all cores if the full table has too few partitions."""
    stream = stream_table(spark, data_dir, name)
    parallelism = spark.sparkContext.defaultParallelism
    return (
        stream
        if read_table(spark, data_dir, name).rdd.getNumPartitions() >= parallelism
        else stream.repartition(parallelism)
    )


def require_columns(df: DataFrame, required: Iterable[str]) -> DataFrame:
    """Return the DataFrame unchanged, or raise ValueError listing the missing required columns."""
    present = set(df.columns)
    missing = [name for name in required if name not in present]
    if missing:
        raise ValueError(f"missing columns: {', '.join(missing)}")
    return df
