"""Queries that read or update the request ledger.

The ledger is stored in ``output_dir`` and initialised from ``request_ledger``. Updated rows are timestamped
with ``now``, and ``policy`` defines the render settings and fetch limits.
"""

from pyspark.sql import DataFrame, SparkSession

from incident_lake.jobs.fetching import ExportFormat, process_archives
from incident_lake.jobs.imports import ExportCycle
from incident_lake.operators import fetching, ledger, replay
from incident_lake.operators.coordinates import DECIMAL_PLACES, aggregate_by_coordinate
from incident_lake.plans.inputs import (
    AS_OF,
    DEFAULT_FETCH_POLICY,
    read_incidents_with_coordinates,
    open_ledger,
)
from incident_lake.settings import FetchPolicy
from incident_lake.sources.scratch import resolve_output_dir, checkpoint_frame
from incident_lake.sources.tables import read_table
from incident_lake.sources.versions import Output


def _read_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "fetch_responses")


def queue_summary(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    policy: FetchPolicy = DEFAULT_FETCH_POLICY,
    decimal_places: int = DECIMAL_PLACES,
    export_no: int | None = None,
) -> DataFrame:
    """Summarise what the incident records add to the image request queue."""
    coordinate_counts = aggregate_by_coordinate(
        read_incidents_with_coordinates(spark, data_dir, decimal_places, export_no)
    )
    return ledger.queue_counters(
        coordinate_counts, open_ledger(spark, data_dir, output_dir).read(), policy
    )


def image_coverage_by_state(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    policy: FetchPolicy = DEFAULT_FETCH_POLICY,
    decimal_places: int = DECIMAL_PLACES,
) -> DataFrame:
    """Count the records in each state whose image is uploaded, pending or unavailable."""
    requests = open_ledger(spark, data_dir, output_dir).read()
    return ledger.coverage_by_state(
        read_incidents_with_coordinates(spark, data_dir, decimal_places),
        requests,
        policy,
    )


def ledger_merge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    now: str = AS_OF,
    policy: FetchPolicy = DEFAULT_FETCH_POLICY,
    decimal_places: int = DECIMAL_PLACES,
    export_no: int | None = None,
) -> DataFrame:
    """Upsert the locations of all incidents, or of one export, into the ledger, preserving fetch progress."""
    coordinate_counts = aggregate_by_coordinate(
        read_incidents_with_coordinates(spark, data_dir, decimal_places, export_no)
    )
    return open_ledger(spark, data_dir, output_dir, now, policy).merge(
        coordinate_counts
    )


def ledger_recovery(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    now: str = AS_OF,
    policy: FetchPolicy = DEFAULT_FETCH_POLICY,
) -> DataFrame:
    """Requeue requests left in progress by a crash."""
    return open_ledger(spark, data_dir, output_dir, now, policy).recover()


def ledger_claim(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    now: str = AS_OF,
    policy: FetchPolicy = DEFAULT_FETCH_POLICY,
) -> DataFrame:
    """Claim the next run's requests before fetching, so that a crash is detectable and counts as an attempt."""
    return open_ledger(spark, data_dir, output_dir, now, policy).claim()


def ledger_settlement(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    now: str = AS_OF,
    policy: FetchPolicy = DEFAULT_FETCH_POLICY,
) -> DataFrame:
    """Apply logged responses to claimed requests; requests without a response stay claimed."""
    return open_ledger(spark, data_dir, output_dir, now, policy).settle(
        _read_responses(spark, data_dir)
    )


def request_manifest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    policy: FetchPolicy = DEFAULT_FETCH_POLICY,
) -> DataFrame:
    """List outstanding requests with their order, run, rate-limited start offset, URL path and object key stem."""
    return ledger.plan_requests(open_ledger(spark, data_dir, output_dir).read(), policy)


def response_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each response as an image, a request-level failure or an error that aborts the run."""
    key_columns = ("response_id", "request_key", "attempt")
    responses = (
        _read_responses(spark, data_dir)
        .select(*key_columns, "http_status", "content_type")
        .distinct()
    )
    return fetching.classify_responses(responses).select(
        *key_columns, "media_type", "outcome", "status", "aborts", "extension"
    )


def ledger_fetch_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    now: str = AS_OF,
    policy: FetchPolicy = DEFAULT_FETCH_POLICY,
) -> DataFrame:
    """Execute one fetch run, stopping at the first response that aborts it, and return the updated ledger."""
    ledger_store = open_ledger(spark, data_dir, output_dir, now, policy)
    ledger_store.run_once(_read_responses(spark, data_dir))
    return ledger_store.read()


def fetch_run_summary(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    policy: FetchPolicy = DEFAULT_FETCH_POLICY,
) -> DataFrame:
    """Summarise the next fetch run's outcomes and remaining requests without modifying the stored ledger."""
    requests = open_ledger(spark, data_dir, output_dir).read()
    attempts = fetching.run_attempts(requests, _read_responses(spark, data_dir), policy)
    return fetching.run_counters(
        fetching.apply_attempts(requests, attempts, policy, AS_OF), attempts, policy
    )


def fetch_with_restarts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    now: str = AS_OF,
    policy: FetchPolicy = DEFAULT_FETCH_POLICY,
) -> DataFrame:
    """Execute a fetch run, restarting up to twice if it aborts, and return each request's state."""
    requests = open_ledger(spark, data_dir, output_dir, now, policy).run_with_restarts(
        _read_responses(spark, data_dir)
    )
    return requests.select(
        "request_key", "status", "attempts", "object_key", "http_status", "last_run"
    )


def ledger_drain(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    now: str = AS_OF,
    policy: FetchPolicy = DEFAULT_FETCH_POLICY,
) -> DataFrame:
    """Retry each current request until it is uploaded or out of attempts, and return its final state."""
    requests = open_ledger(spark, data_dir, output_dir, now, policy).drain(
        _read_responses(spark, data_dir)
    )
    current_requests = requests.filter(ledger.is_current(policy.rendering))
    return current_requests.select(
        "request_key", "status", "attempts", "tries", "http_status", "object_key"
    )


def ledger_export_replay(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    now: str = AS_OF,
    policy: FetchPolicy = DEFAULT_FETCH_POLICY,
    decimal_places: int = DECIMAL_PLACES,
) -> DataFrame:
    """Rebuild a ledger from the monthly exports alone and return the queue changes per export.

    The rebuilt ledger has no fetch progress, so it is written to ``replayed`` instead of replacing the active ledger.
    """
    export_locations = checkpoint_frame(
        replay.aggregate_export_locations(
            read_incidents_with_coordinates(spark, data_dir, decimal_places)
        )
    )
    replayed_ledger = open_ledger(
        spark, data_dir, f"{resolve_output_dir(spark, output_dir)}/replayed"
    )
    replayed_ledger.replace(
        replay.build_final_ledger(export_locations, policy.rendering, now)
    )
    return replay.count_queue_changes(export_locations)


def ledger_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    policy: FetchPolicy = DEFAULT_FETCH_POLICY,
) -> DataFrame:
    """Write and return the fetch state of every location in the current export, in queue order."""
    return open_ledger(spark, data_dir, output_dir, policy=policy).export_report()


def ledger_store_reconciliation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    policy: FetchPolicy = DEFAULT_FETCH_POLICY,
) -> DataFrame:
    """Reconcile uploads with the object store, flagging missing, empty or orphaned images and ETag mismatches."""
    stored_objects = read_table(spark, data_dir, "stored_objects")
    return ledger.reconcile(
        open_ledger(spark, data_dir, output_dir).read(),
        stored_objects,
        policy.picture_prefix,
    )


def archives_to_fetch_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    now: str = AS_OF,
    policy: FetchPolicy = DEFAULT_FETCH_POLICY,
    export: ExportFormat = ExportFormat(),
) -> DataFrame:
    """Ingest ZIP downloads, update the ledger, execute one fetch run and return the processing report."""
    base_dir = resolve_output_dir(spark, output_dir)
    downloads = read_table(spark, data_dir, "downloads")
    ledger_store = open_ledger(spark, data_dir, base_dir, now, policy)
    return process_archives(
        downloads, _read_responses(spark, data_dir), ledger_store, base_dir, export
    )


def monthly_export_cycle(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    now: str = AS_OF,
    policy: FetchPolicy = DEFAULT_FETCH_POLICY,
    export: ExportFormat = ExportFormat(),
) -> DataFrame:
    """Process each month's incident files as a new export: store it, merge it, fetch once and report."""
    base_dir = resolve_output_dir(spark, output_dir)
    cycle = ExportCycle(
        spark, base_dir, open_ledger(spark, data_dir, base_dir, now, policy), export
    )
    return cycle.add_months(
        read_table(spark, data_dir, "incident_files"), _read_responses(spark, data_dir)
    )


def incident_picture_links(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    policy: FetchPolicy = DEFAULT_FETCH_POLICY,
) -> DataFrame:
    """Backfill missing image paths with each location's stored image and write the result to ``linked_incidents``."""
    incidents, stored_objects = (
        read_table(spark, data_dir, table_name)
        for table_name in ("incidents", "stored_objects")
    )
    requests = open_ledger(spark, data_dir, output_dir).read()
    output = Output(spark, f"{resolve_output_dir(spark, output_dir)}/linked_incidents")
    linked_incidents = output.replace(
        ledger.link_images(incidents, requests, stored_objects, policy)
    )
    return linked_incidents.select(
        "source_row", "id", "coordinate_key", "link_source", "caminho_imagem"
    )
