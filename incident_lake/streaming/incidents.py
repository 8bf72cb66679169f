"""Queue image requests and make dispatch decisions from streaming incident records."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, lit, when

from incident_lake.jobs.fetching import StoredLedger
from incident_lake.operators import ledger as ledgers
from incident_lake.operators import stored_forests
from incident_lake.operators.coordinates import (
    aggregate_by_coordinate,
    with_coordinates,
)
from incident_lake.operators.features import CATEGORICAL_COLUMNS, with_categories
from incident_lake.operators.metrics import dispatches
from incident_lake.settings import DISPATCH_THRESHOLD, Rendering
from incident_lake.sources.keyed import filter_by_keys
from incident_lake.sources.scratch import checkpoint_frame
from incident_lake.sources.versions import Output
from incident_lake.streaming.dedupe import deduplicate_by_key
from incident_lake.streaming.sinks import append_batches, for_each_batch


def emit_new_requests(
    incidents: DataFrame,
    ledger: DataFrame,
    output_dir: str,
    rendering: Rendering = Rendering(),
) -> DataFrame:
    """Append a request the first time a coordinate appears, unless the ledger has an uploaded image for it."""
    coordinates = (
        with_coordinates(incidents)
        .select("coordinate_key")
        .filter(isnotnull("coordinate_key"))
    )

    def build_missing_requests(batch_df: DataFrame) -> DataFrame:
        requests = checkpoint_frame(ledgers.with_request_key(batch_df, rendering))
        uploaded = filter_by_keys(
            ledger.filter(ledgers.is_uploaded()), requests, "request_key"
        )
        return requests.join(uploaded, "request_key", "left_anti")

    return append_batches(
        deduplicate_by_key(coordinates, "coordinate_key"),
        output_dir,
        build_missing_requests,
    )


def merge_streamed_export(
    incidents: DataFrame, ledger: StoredLedger, output_dir: str
) -> DataFrame:
    """Merge one streamed export into the stored ledger and return the ledger. Use a new ``output_dir`` per export.

    Streaming state holds running totals per coordinate for the export. Each micro-batch writes totals rather than
    increments, so replays are idempotent. Fetch progress made between micro-batches is preserved.
    """
    rendering = ledger.policy.rendering
    key_snapshot = Output(incidents.sparkSession, f"{output_dir}/known_before")
    if key_snapshot.current() is None:
        reset_ledger = ledger.replace(
            ledgers.begin_export(ledger.read(), rendering, ledger.now)
        )
        key_snapshot.replace(
            reset_ledger.filter(ledgers.matches_rendering(rendering)).select(
                "request_key"
            )
        )
    known_keys = key_snapshot.read().withColumn("known", lit(True))

    def upsert_batch(totals: DataFrame, _: int) -> None:
        requests = checkpoint_frame(ledgers.new_requests(totals, rendering, ledger.now))
        flagged = requests.join(
            filter_by_keys(known_keys, requests, "request_key"), "request_key", "left"
        )
        # A coordinate added by this export moves up the queue if a late record has an earlier source row.
        positions = flagged.select(
            "request_key", when(isnull("known"), col("first_source_row")).alias("first")
        )
        matched = filter_by_keys(ledger.read(), requests, "request_key").join(
            positions, "request_key"
        )
        reprioritized = matched.withColumn(
            "first_source_row", coalesce("first", "first_source_row")
        )
        ledger.update(ledgers.upsert(reprioritized, requests))

    for_each_batch(
        aggregate_by_coordinate(with_coordinates(incidents)), output_dir, upsert_batch
    )
    return ledger.read()


def decide_dispatches(
    incidents: DataFrame,
    nodes: DataFrame,
    model_name: str,
    output_dir: str,
    threshold: float = DISPATCH_THRESHOLD,
) -> DataFrame:
    """Score each record with a stored forest and append its casualty probability and dispatch decision."""
    forest = nodes.filter(col("model_name") == model_name)
    score = stored_forests.scorer(forest)
    is_model_missing = forest.isEmpty()
    should_dispatch = dispatches("probability", threshold).alias("dispatch")

    def score_batch(batch_df: DataFrame) -> DataFrame:
        if is_model_missing and not batch_df.isEmpty():
            raise ValueError(
                f"records have arrived, but no stored forest is named {model_name!r}"
            )
        scores = score(
            with_categories(batch_df).select("source_row", "id", *CATEGORICAL_COLUMNS)
        )
        return scores.select("source_row", "id", "probability", should_dispatch)

    return append_batches(incidents, output_dir, score_batch)
