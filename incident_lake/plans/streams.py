"""Streaming queries that process all available data in a source table and return their output table.

Each query stores its table and checkpoint in its own subdirectory of ``output_dir``. Rerunning it with the same
``output_dir`` processes only the files added since the previous run.
"""

from pyspark.sql import DataFrame, SparkSession

from incident_lake.operators.deliveries import RAW_COLUMNS
from incident_lake.plans.inputs import (
    AS_OF,
    DEFAULT_FETCH_POLICY,
    forest_nodes,
    open_ledger,
)
from incident_lake.settings import FetchPolicy, Rendering
from incident_lake.sources.scratch import resolve_output_dir
from incident_lake.sources.tables import stream_repartitioned, stream_table
from incident_lake.streaming import files, incidents, responses


def _resolve_stream_dir(spark: SparkSession, output_dir: str | None, name: str) -> str:
    return f"{resolve_output_dir(spark, output_dir)}/{name}"


def stream_archive_landing(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Land the CSV from each incoming ZIP download, never overwriting a newer file with an older one."""
    download_stream = stream_table(spark, data_dir, "downloads")
    landed_files = files.ingest_archives(
        download_stream, _resolve_stream_dir(spark, output_dir, "archives")
    )
    return landed_files.select("object_key", "download_id", "size_bytes", "sha256")


def stream_incident_file_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append the records of each incoming incident file to the raw table exactly once."""
    file_stream = stream_table(spark, data_dir, "incident_files")
    records = files.ingest_incident_files(
        file_stream, _resolve_stream_dir(spark, output_dir, "raw_records")
    )
    return records.filter("accepted").select(*RAW_COLUMNS)


def stream_image_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract features from each incoming image exactly once."""
    image_stream = stream_repartitioned(spark, data_dir, "map_images")
    return files.ingest_image_features(
        image_stream, _resolve_stream_dir(spark, output_dir, "picture_features")
    )


def stream_ledger_merge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    now: str = AS_OF,
    export: str = "current",
    policy: FetchPolicy = DEFAULT_FETCH_POLICY,
) -> DataFrame:
    """Incrementally merge one export's records into the ledger. Use a unique ``export`` name for each export."""
    base_dir = resolve_output_dir(spark, output_dir)
    incident_stream = stream_table(spark, data_dir, "incidents")
    ledger_store = open_ledger(spark, data_dir, base_dir, now, policy)
    return incidents.merge_streamed_export(
        incident_stream, ledger_store, f"{base_dir}/streamed_exports/{export}"
    )


def stream_coordinate_dedupe(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rendering: Rendering = Rendering(),
) -> DataFrame:
    """Emit exactly one request for each location that still needs an image."""
    incident_stream = stream_table(spark, data_dir, "incidents")
    requests = open_ledger(spark, data_dir, output_dir).read()
    return incidents.emit_new_requests(
        incident_stream,
        requests,
        _resolve_stream_dir(spark, output_dir, "new_requests"),
        rendering,
    )


def stream_incident_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_name: str = "tabular",
) -> DataFrame:
    """Score each incoming record with a stored or published random forest and decide whether to dispatch help."""
    incident_stream = stream_repartitioned(spark, data_dir, "incidents")
    nodes = forest_nodes(spark, data_dir, output_dir)
    return incidents.decide_dispatches(
        incident_stream,
        nodes,
        model_name,
        _resolve_stream_dir(spark, output_dir, "dispatches"),
    )


def stream_fetch_outcomes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track each request's latest outcome, handling late and duplicate responses."""
    response_stream = stream_table(spark, data_dir, "fetch_responses")
    return responses.track_outcomes(
        response_stream, _resolve_stream_dir(spark, output_dir, "fetch_outcomes")
    )


def stream_request_rate(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    policy: FetchPolicy = DEFAULT_FETCH_POLICY,
) -> DataFrame:
    """Count responses, throttled requests and server errors per minute, flagging minutes above the rate limit."""
    response_stream = stream_table(spark, data_dir, "fetch_responses")
    return responses.track_request_rate(
        response_stream, _resolve_stream_dir(spark, output_dir, "request_rate"), policy
    )
