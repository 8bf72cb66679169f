"""The request ledger, which tracks image fetch status with one row per coordinate and rendering.

A request is PENDING until it is attempted, PROCESSING while claimed by a fetcher, and then FAILED or UPLOADED.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    isnotnull,
    isnull,
    lit,
    nullif,
    struct,
    substring_index,
    when,
)

from incident_lake.functions.categories import fill_missing_category
from incident_lake.functions.numbers import integer_divide, sum_or_zero
from incident_lake.functions.requests import object_stem, request_key, url_path
from incident_lake.functions.text import normalize_prefix, null_if_marker, strip
from incident_lake.operators.coordinates import with_coordinates
from incident_lake.operators.ordering import with_row_number
from incident_lake.operators.skew import lookup_join
from incident_lake.settings import FetchPolicy, Rendering
from incident_lake.sources.tables import get_column_names

LEDGER_COLUMNS = get_column_names("request_ledger")
QUEUE_ORDER = ("first_source_row", "coordinate_key", "request_key")


def matches_rendering(rendering: Rendering) -> Column:
    """Return whether a ledger row matches the rendering's signature."""
    return col("render_signature") == rendering.signature


def is_current(rendering: Rendering) -> Column:
    """Return whether a ledger row matches the rendering and its coordinate is in the latest export."""
    return matches_rendering(rendering) & (col("present_in_current_csv") == 1)


def is_uploaded() -> Column:
    """Return whether a ledger row's image has been uploaded."""
    return col("status") == "UPLOADED"


def is_outstanding(policy: FetchPolicy) -> Column:
    """Return whether a ledger row is current, is not yet uploaded and has attempts left."""
    return (
        is_current(policy.rendering)
        & ~is_uploaded()
        & (col("attempts") < policy.max_attempts)
    )


def progress(policy: FetchPolicy) -> Column:
    """Classify a ledger row as 'uploaded', 'exhausted' (no attempts left) or 'waiting'."""
    is_exhausted = col("attempts") >= policy.max_attempts
    return (
        when(is_uploaded(), "uploaded")
        .when(is_exhausted, "exhausted")
        .otherwise("waiting")
    )


def update_where(
    ledger: DataFrame, condition: Column, **values: Column | str
) -> DataFrame:
    """Set columns in the rows that meet a condition. All expressions are evaluated against the pre-update values."""
    return ledger.withColumns(
        {
            name: when(condition, value).otherwise(col(name))
            for name, value in values.items()
        }
    )


def with_request_key(df: DataFrame, rendering: Rendering) -> DataFrame:
    """Keep the rows with a ``coordinate_key`` and derive ``request_key``, ``latitude`` and ``longitude`` from it."""
    key = col("coordinate_key")
    return df.filter(key.isNotNull()).withColumns(
        {
            "request_key": request_key(key, rendering),
            "latitude": substring_index(key, ",", 1),
            "longitude": substring_index(key, ",", -1),
        }
    )


def new_requests(totals: DataFrame, rendering: Rendering, now: str) -> DataFrame:
    """Build PENDING ledger rows from the output of ``aggregate_by_coordinate``."""
    initial_values = {
        "render_signature": lit(rendering.signature),
        "present_in_current_csv": (col("occurrences") > 0).cast("int"),
        "status": lit("PENDING"),
        "attempts": lit(0),
        "http_status": lit(None).cast("int"),
        **dict.fromkeys(
            ("object_key", "content_type", "etag", "error"), lit(None).cast("string")
        ),
        **dict.fromkeys(("created_at", "updated_at"), lit(now)),
    }
    return (
        with_request_key(totals, rendering)
        .withColumns(initial_values)
        .select(*LEDGER_COLUMNS)
    )


def begin_export(ledger: DataFrame, rendering: Rendering, now: str) -> DataFrame:
    """Reset the rendering's occurrence counts and presence flags from the previous export."""
    zero = lit(0)
    return update_where(
        ledger,
        matches_rendering(rendering),
        occurrences=zero,
        present_in_current_csv=zero,
        updated_at=now,
    )


def upsert(ledger: DataFrame, requests: DataFrame) -> DataFrame:
    """Insert new requests and update the counts of existing ones, preserving their progress and queue position."""
    update_columns = ("occurrences", "present_in_current_csv", "updated_at")

    def merge_column(name: str) -> Column:
        preferred, fallback = (
            ("new", "old") if name in update_columns else ("old", "new")
        )
        return expr(
            f"if({preferred}.status is not null, {preferred}.{name}, {fallback}.{name}) as {name}"
        )

    joined = ledger.alias("old").join(requests.alias("new"), "request_key", "full")
    return joined.select("request_key", *map(merge_column, LEDGER_COLUMNS[1:]))


def merge_export(
    ledger: DataFrame, totals: DataFrame, rendering: Rendering, now: str
) -> DataFrame:
    """Upsert an export's ``aggregate_by_coordinate`` output as the current coordinates. Rows are never deleted."""
    reset = begin_export(ledger.filter(matches_rendering(rendering)), rendering, now)
    return upsert(reset, new_requests(totals, rendering, now)).unionByName(
        ledger.filter(~matches_rendering(rendering))
    )


def recover(ledger: DataFrame, rendering: Rendering, now: str) -> DataFrame:
    """Requeue current requests left in PROCESSING by a crash and flag them as ``recovered``."""
    flagged = ledger.withColumn(
        "recovered", is_current(rendering) & (col("status") == "PROCESSING")
    )
    return update_where(flagged, col("recovered"), status="PENDING", updated_at=now)


def _with_progress(df: DataFrame, ledger: DataFrame, policy: FetchPolicy) -> DataFrame:
    """Add each coordinate's ``progress``, using 'invalid' for a null key and 'unqueued' if it has no ledger row."""
    lookup = ledger.filter(matches_rendering(policy.rendering)).select(
        "coordinate_key", progress(policy).alias("progress")
    )
    fallback = when(isnull("coordinate_key"), "invalid").otherwise("unqueued")
    return df.join(lookup, "coordinate_key", "left").withColumn(
        "progress", coalesce("progress", fallback)
    )


def queue_counters(
    totals: DataFrame, ledger: DataFrame, policy: FetchPolicy
) -> DataFrame:
    """Return a single-row summary of what an export's ``aggregate_by_coordinate`` output adds to the queue."""
    counts = _with_progress(totals, ledger, policy).agg(
        sum_or_zero(col("occurrences")).alias("total_rows"),
        sum_or_zero(when(isnotnull("coordinate_key"), col("occurrences"))).alias(
            "valid_rows"
        ),
        count("coordinate_key").alias("unique_coordinates"),
        count_if(col("progress") == "uploaded").alias("already_uploaded"),
    )
    return counts.selectExpr(
        "total_rows",
        "valid_rows",
        "total_rows - valid_rows as invalid_rows",
        "unique_coordinates",
        "valid_rows - unique_coordinates as duplicate_rows",
        "already_uploaded",
        "unique_coordinates - already_uploaded as pending",
    )


def coverage_by_state(
    incidents: DataFrame, ledger: DataFrame, policy: FetchPolicy
) -> DataFrame:
    """Count each state's records by image fetch progress. Records are pre-aggregated before the join."""
    coordinate_counts = incidents.groupBy(
        fill_missing_category(col("uf")).alias("uf"), "coordinate_key"
    ).count()
    return (
        _with_progress(coordinate_counts, ledger, policy)
        .groupBy("uf")
        .agg(
            F.sum("count").alias("total_rows"),
            *(
                sum_or_zero(when(col("progress") == stage, col("count"))).alias(
                    f"{stage}_rows"
                )
                for stage in ("invalid", "unqueued", "uploaded", "exhausted", "waiting")
            ),
        )
    )


def plan_requests(ledger: DataFrame, policy: FetchPolicy) -> DataFrame:
    """Schedule outstanding requests in queue order, with a run number, rate-limited start, URL path and object stem."""
    outstanding = ledger.filter(is_outstanding(policy)).select(
        *QUEUE_ORDER, "latitude", "longitude"
    )
    queue_index = col("seq") - 1
    run_index = (
        integer_divide(queue_index, policy.run_size)
        if policy.run_size
        else lit(0).cast("bigint")
    )
    index_in_run = queue_index % policy.run_size if policy.run_size else queue_index
    latitude = col("latitude")
    longitude = col("longitude")
    return with_row_number(outstanding, QUEUE_ORDER, "seq").select(
        "request_key",
        "seq",
        (run_index + 1).alias("run_no"),
        integer_divide(index_in_run * 60_000, policy.requests_per_minute).alias(
            "start_offset_ms"
        ),
        url_path(latitude, longitude, policy.rendering).alias("url_path"),
        object_stem(latitude, longitude, policy).alias("object_stem"),
    )


def build_processing_report(ledger: DataFrame, rendering: Rendering) -> DataFrame:
    """Return the fetch status of every coordinate in the current export, numbered in queue order."""
    report = ledger.filter(is_current(rendering)).selectExpr(
        "first_source_row",
        "request_key",
        "coordinate_key",
        "latitude",
        "longitude",
        "occurrences as occurrences_no_csv",
        "status",
        "attempts",
        "object_key as s3_object_key",
        "content_type",
        "http_status",
        "error",
        "updated_at",
    )
    return with_row_number(report, QUEUE_ORDER, "report_row").select(
        "report_row", *report.columns[2:]
    )


def link_images(
    incidents: DataFrame, ledger: DataFrame, listing: DataFrame, policy: FetchPolicy
) -> DataFrame:
    """Fill each missing ``caminho_imagem`` with the object key of the verified image for the record's coordinate.

    Adds ``coordinate_key`` and ``link_source`` (OWN, LEDGER or NONE). All other columns are unchanged.
    """
    requests = ledger.filter(matches_rendering(policy.rendering))
    verified = reconcile(requests, listing, policy.picture_prefix).filter(
        col("finding") == "OK"
    )
    image_lookup = requests.join(verified, "request_key", "left_semi").select(
        "coordinate_key", "object_key"
    )
    keyed = with_coordinates(incidents.withColumn("_record", struct("*"))).select(
        "_record.*", "coordinate_key"
    )
    joined = lookup_join(
        keyed.fillna({"coordinate_key": ""}),
        image_lookup,
        "coordinate_key",
        "source_row",
    )
    has_image_path = strip(null_if_marker(col("caminho_imagem"))) != ""
    link_columns = {
        "coordinate_key": nullif("coordinate_key", lit("")),
        "link_source": when(has_image_path, "OWN")
        .when(isnotnull("object_key"), "LEDGER")
        .otherwise("NONE"),
        "caminho_imagem": when(has_image_path, col("caminho_imagem")).otherwise(
            col("object_key")
        ),
    }
    return joined.withColumns(link_columns).select(
        *incidents.columns, "coordinate_key", "link_source"
    )


def reconcile(ledger: DataFrame, listing: DataFrame, prefix: str) -> DataFrame:
    """Reconcile UPLOADED ledger rows with the object store listing, in both directions."""
    # Null object keys use an empty string as the join key, which matches no stored object.
    uploads = ledger.filter(is_uploaded()).selectExpr(
        "coalesce(object_key, '') as key",
        "object_key",
        "request_key",
        "etag as claimed_etag",
    )
    images = listing.filter(col("object_key").startswith(normalize_prefix(prefix)))
    objects = images.selectExpr("object_key as key", "size_bytes", "etag")
    orphans = objects.join(
        uploads.select("key").distinct(), "key", "left_anti"
    ).withColumn("object_key", col("key"))
    finding = (
        when(isnull("request_key"), "ORPHAN")
        .when(isnull("size_bytes"), "MISSING")
        .when(col("size_bytes") == 0, "EMPTY")
        .when(col("etag") != col("claimed_etag"), "ETAG_MISMATCH")
        .otherwise("OK")
    )
    combined = lookup_join(
        uploads, objects, "key", spread_by="request_key"
    ).unionByName(orphans, allowMissingColumns=True)
    return combined.select(
        "object_key", "request_key", "size_bytes", finding.alias("finding")
    )
