"""Jobs that update the persisted request ledger. Each state is committed before the next step reads it."""

from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, length, lit, sha2

from incident_lake.jobs.landing import land_archives
from incident_lake.jobs.side_by_side import side_by_side
from incident_lake.operators import coordinates, deliveries, fetching
from incident_lake.operators import ledger as ledgers
from incident_lake.operators.ordering import with_row_number
from incident_lake.operators.skew import (
    broadcast_if_small,
    joined_in_place,
    choose_task_count,
)
from incident_lake.settings import MIB, FetchPolicy
from incident_lake.sources.delimited import read_records
from incident_lake.sources.keyed import KeyedTable
from incident_lake.sources.object_store import LandingArea, put_objects
from incident_lake.sources.scratch import checkpoint_frame, spool
from incident_lake.sources.tables import SCHEMAS
from incident_lake.sources.versions import Output

_CSV_BYTES_PER_TASK = 128 * MIB


def current_time() -> str:
    """Return the current UTC time in the ledger's ISO 8601 format."""
    return datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")


class StoredLedger:
    """Request ledger persisted under ``<output_dir>/ledger``, with methods for its state transitions.

    Before the first commit, reads return ``initial_state``, or an empty DataFrame if none was given. ``now`` is the
    timestamp written to modified rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        initial_state: DataFrame | None = None,
        policy: FetchPolicy = FetchPolicy(),
        now: str | None = None,
    ) -> None:
        self.policy = policy
        self.now = now or current_time()
        self._table = KeyedTable(
            spark,
            f"{output_dir}/ledger",
            "request_key",
            SCHEMAS["request_ledger"],
            initial_state,
        )
        self._report = Output(spark, f"{output_dir}/report")

    def read(self) -> DataFrame:
        """Return the latest committed state."""
        return self._table.read()

    def replace(self, ledger: DataFrame) -> DataFrame:
        """Overwrite the ledger with a new state."""
        return self._table.replace(ledger.select(*ledgers.LEDGER_COLUMNS))

    def update(self, rows: DataFrame) -> None:
        """Upsert rows by ``request_key``, leaving other rows unchanged."""
        self._table.upsert(rows.select(*ledgers.LEDGER_COLUMNS))

    def merge(self, totals: DataFrame) -> DataFrame:
        """Merge an export's totals from ``aggregate_by_coordinate`` and return the new state."""
        return self.replace(
            ledgers.merge_export(self.read(), totals, self.policy.rendering, self.now)
        )

    def recover(self) -> DataFrame:
        """Requeue interrupted requests and return the new state with a ``recovered`` flag."""
        recovered_ledger = ledgers.recover(self.read(), self.policy.rendering, self.now)
        self.update(recovered_ledger.filter("recovered"))
        return recovered_ledger

    def _claim(self) -> DataFrame:
        """Requeue interrupted requests, claim the next batch and commit both changes.

        Return the affected rows as they were after recovery but before claiming.
        """
        ledger = ledgers.recover(self.read(), self.policy.rendering, self.now)
        batch_keys = fetching.select_next_run(ledger, self.policy).select(
            "request_key", lit(True).alias("claimed")
        )
        flagged_ledger = ledger.join(
            broadcast_if_small(batch_keys, self.policy.run_size), "request_key", "left"
        )
        affected_rows = checkpoint_frame(
            flagged_ledger.filter(col("recovered") | col("claimed"))
        )
        self.update(fetching.claim(affected_rows, col("claimed"), self.now))
        return affected_rows

    def claim(self) -> DataFrame:
        """Mark the next batch as PROCESSING and return the new state with its queue positions in ``claim_seq``."""
        claimed = self._claim().filter("claimed").select(*ledgers.QUEUE_ORDER)
        queue_positions = with_row_number(
            claimed, ledgers.QUEUE_ORDER, "claim_seq"
        ).select("request_key", "claim_seq")
        return self.read().join(
            broadcast_if_small(queue_positions, self.policy.run_size),
            "request_key",
            "left",
        )

    def settle(self, responses: DataFrame) -> DataFrame:
        """Apply responses to claimed requests and return the new state. Requests with no response stay claimed."""
        self.update(
            fetching.settle_claims(self.read(), responses, self.policy, self.now)
        )
        return self.read()

    def run_once(self, responses: DataFrame) -> DataFrame:
        """Claim and process one batch and return its attempts. If the run aborts, remaining claims are released."""
        affected_rows = self._claim()
        attempts = fetching.run_attempts(
            affected_rows.filter("claimed"), responses, self.policy
        )
        self.update(
            fetching.apply_attempts(affected_rows, attempts, self.policy, self.now)
        )
        return attempts

    def run_with_restarts(
        self, responses: DataFrame, max_restarts: int = 2
    ) -> DataFrame:
        """Execute a fetch run, restarting on abort up to ``max_restarts`` times.

        Return the new state with each row's ``last_run``.
        """
        runs = []
        for run_no in range(1, max_restarts + 2):
            attempts = self.run_once(responses)
            runs.append(attempts.select("request_key", lit(run_no).alias("run_no")))
            if attempts.filter("aborts").isEmpty():
                break
        last_runs = (
            reduce(DataFrame.union, runs)
            .groupBy("request_key")
            .agg(F.max("run_no").alias("last_run"))
        )
        return self.read().join(last_runs, "request_key", "left")

    def drain(self, responses: DataFrame) -> DataFrame:
        """Process all outstanding requests and return the new state with each row's ``tries``."""
        updated_ledger = fetching.drain(self.read(), responses, self.policy, self.now)
        self.replace(updated_ledger)
        return updated_ledger

    def export_report(self) -> DataFrame:
        """Write the processing report as a sorted, semicolon-delimited CSV and return its rows."""
        report = ledgers.build_processing_report(self.read(), self.policy.rendering)
        self._report.replace_with_csv(report.drop("report_row"), ";")
        return report


def fetch_and_store(
    ledger: StoredLedger, responses: DataFrame, output_dir: str
) -> DataFrame:
    """Drain the queue, store the ``body`` of each accepted response and return metadata for the stored images.

    Images are written to ``store`` under the ledger's object keys, and their metadata is upserted into ``pictures``.
    The ledger is committed last, so it never references a missing image, and a rerun after an interruption rewrites
    only unfinished objects.
    """
    spark = responses.sparkSession
    render_settings = ledger.policy.rendering
    updated_ledger = fetching.drain(ledger.read(), responses, ledger.policy, ledger.now)
    bodies = responses.select(
        "response_id", coalesce("body", lit(b"")).alias("content")
    )
    metadata_cols = {
        "size_bytes": length("content").cast("bigint"),
        "sha256": sha2("content", 256),
    }
    accepted = updated_ledger.filter(ledgers.is_uploaded() & (col("tries") > 0))
    # Compute size and checksum only for accepted bodies, in the same pass that writes them.
    write_results = [
        put_objects(
            objects.withColumns(metadata_cols),
            LandingArea(spark, f"{output_dir}/store"),
            ["response_id", *metadata_cols],
        )
        for objects in joined_in_place(
            bodies, accepted.select("response_id", "object_key"), "response_id"
        )
    ]
    image_metadata = checkpoint_frame(
        accepted.join(
            reduce(DataFrame.union, write_results).distinct(), "response_id"
        ).select(
            "request_key",
            "coordinate_key",
            "attempts",
            "response_id",
            "object_key",
            "content_type",
            "size_bytes",
            "sha256",
            "latitude",
            "longitude",
            lit(render_settings.style).alias("style"),
            lit(float(render_settings.zoom)).alias("zoom"),
        )
    )
    KeyedTable(
        spark, f"{output_dir}/pictures", "object_key", image_metadata.schema
    ).upsert(image_metadata)
    ledger.replace(updated_ledger)
    return image_metadata


@dataclass(frozen=True)
class ExportFormat:
    """Parsing options for CSV exports. Options left as None are auto-detected per file."""

    size_limit: int = 500 * MIB
    delimiter: str | None = None
    latitude_column: str | None = None
    longitude_column: str | None = None
    decimal_places: int = coordinates.DECIMAL_PLACES


def _read_landed_coordinates(
    manifest: DataFrame, landing_dir: str, export_format: ExportFormat
) -> DataFrame:
    """Read the coordinate columns from the manifest's landed CSVs."""
    spark = manifest.sparkSession
    landed = manifest.filter(col("status") == "LANDED")
    # Derive the task count from total file size, since the manifest is tiny compared with the files it lists.
    num_tasks = (landed.agg(F.sum("size_bytes")).first()[0] or 0) // _CSV_BYTES_PER_TASK
    files = landed.select("download_id", "object_key", "encoding", "delimiter")
    column_locators = deliveries.build_coordinate_locators(
        export_format.latitude_column, export_format.longitude_column
    )
    repartitioned_files = files.repartition(choose_task_count(spark, num_tasks))
    return spool(
        read_records(
            repartitioned_files,
            column_locators,
            LandingArea(spark, landing_dir),
            require_all=True,
        )
    )


def process_archives(
    downloads: DataFrame,
    responses: DataFrame,
    ledger: StoredLedger,
    output_dir: str,
    export_format: ExportFormat = ExportFormat(),
) -> DataFrame:
    """Land CSVs from ZIP downloads, enqueue their locations, execute one fetch run and return the processing report.

    Writes ``landing``, ``landed_files``, ``rejected_downloads``, ``files_without_coordinates``,
    ``invalid_coordinates``, ``queue_counters`` and ``run_counters`` under ``output_dir``. After an interruption, a
    rerun resumes from the persisted ledger and skips images that were already uploaded.
    """
    spark = downloads.sparkSession
    landing_dir = f"{output_dir}/landing"
    manifest = land_archives(
        downloads,
        landing_dir,
        size_limit=export_format.size_limit,
        delimiter=export_format.delimiter,
    )
    csv_rows = _read_landed_coordinates(manifest, landing_dir, export_format)
    records = checkpoint_frame(
        deliveries.with_source_rows(csv_rows.filter("record_no > 0"), "download_id")
    )
    totals = checkpoint_frame(
        coordinates.aggregate_by_coordinate(
            coordinates.with_coordinates(records, export_format.decimal_places)
        )
    )
    merged_ledger = ledger.merge(totals)
    attempts = ledger.run_once(responses)
    invalid_headers = csv_rows.filter(
        "record_no = 0 and (latitude is null or longitude is null)"
    )
    audit_tables = {
        "landed_files": manifest.filter(col("status") == "LANDED").drop("status"),
        "rejected_downloads": manifest.filter("object_key is null").selectExpr(
            "download_id", "status as reason"
        ),
        "files_without_coordinates": invalid_headers.select("download_id"),
        "invalid_coordinates": coordinates.get_invalid_examples(records),
        "queue_counters": ledgers.queue_counters(totals, merged_ledger, ledger.policy),
        "run_counters": fetching.run_counters(ledger.read(), attempts, ledger.policy),
    }
    writes = (
        partial(Output(spark, f"{output_dir}/{name}").replace, df)
        for name, df in audit_tables.items()
    )
    return side_by_side(spark, [ledger.export_report, *writes])[0]
