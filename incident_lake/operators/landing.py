"""Validate downloads for landing, assign their object keys and reconcile them with the object store.

An invalid download gets a status instead of raising, so it never affects other downloads. File contents are never
shuffled: deduplication and reconciliation use manifests, which are inspected downloads without their ``content``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    get,
    isnull,
    length,
    lit,
    lower,
    posexplode,
    sha2,
    size,
    struct,
    translate,
    when,
)

from incident_lake.functions import dialect
from incident_lake.functions.text import normalize_prefix, base_name, object_key, strip
from incident_lake.settings import MIB
from incident_lake.sources.archives import directory_of, unpacked

CSV_SIZE_LIMIT = 200 * MIB


def _has_extension(path: Column, extension: str) -> Column:
    return lower(path).endswith(extension)


def _content_size() -> Column:
    return coalesce(length("content"), lit(0)).cast("bigint")


def list_members(downloads: DataFrame) -> DataFrame:
    """Return one row per archive member for each download that is a valid archive."""
    members = downloads.select(
        "download_id", directory_of(col("content")).alias("members")
    )
    return members.select(
        "download_id", posexplode("members").alias("place", "member")
    ).select(
        "download_id",
        (col("place") + 1).alias("member_no"),
        "member.*",
        _has_extension(col("member.member_path"), ".csv").alias("is_csv"),
    )


def choose_members(downloads: DataFrame, size_limit: int = CSV_SIZE_LIMIT) -> DataFrame:
    """Add ``status`` and, where exactly one CSV matches, its ``member_path`` and declared ``size_bytes``."""
    requested = col("_wanted")

    def matches_request(member: Column) -> Column:
        path = lower(member.member_path)
        same_path = path == translate(requested, "\\", "/")
        return (
            requested.isNull()
            | (requested == "")
            | same_path
            | (base_name(path) == base_name(requested))
        )

    match_count = size("_matches")
    selected_member = when(match_count == 1, get("_matches", 0))
    status = (
        when(~_has_extension(col("file_name"), ".zip"), "BAD_NAME")
        .when(_content_size() == 0, "EMPTY_FILE")
        .when(isnull("_csvs"), "NOT_ZIP")
        .when(size("_csvs") == 0, "NO_CSV")
        .when(match_count == 0, "NOT_FOUND")
        .when(match_count > 1, "AMBIGUOUS")
        .when(selected_member.size_bytes == 0, "EMPTY_CSV")
        .when(selected_member.size_bytes > size_limit, "TOO_LARGE")
        .otherwise("OK")
    )
    archive = when(_has_extension(col("file_name"), ".zip"), col("content"))
    return (
        downloads.withColumns(
            {
                "_members": directory_of(archive),
                "_wanted": lower(strip(col("requested_member"))),
            }
        )
        .withColumn(
            "_csvs",
            F.filter(
                "_members", lambda member: _has_extension(member.member_path, ".csv")
            ),
        )
        .withColumn("_matches", F.filter("_csvs", matches_request))
        .withColumns(
            {
                "status": status,
                "member_path": selected_member.member_path,
                "size_bytes": selected_member.size_bytes,
            }
        )
        .drop("_members", "_wanted", "_csvs", "_matches")
    )


def inspect_archives(
    downloads: DataFrame,
    prefix: str,
    size_limit: int = CSV_SIZE_LIMIT,
    delimiter: str | None = None,
) -> DataFrame:
    """Extract and validate each download's CSV. Rows with status OK include the target object's metadata."""
    is_ok = col("status") == "OK"
    member = col("_unpacked")
    status = (
        when(~is_ok, col("status"))
        .when(member.sha256.isNull(), "DAMAGED")
        .when(dialect.looks_like_html(member.sample), "HTML")
        .otherwise("OK")
    )
    metadata = {
        "object_key": object_key(prefix, col("member_path")),
        "size_bytes": member.size_bytes,
        "sha256": member.sha256,
        "encoding": dialect.detect_encoding(member.sample),
        "delimiter": dialect.detect_delimiter(member.sample, delimiter),
    }
    return (
        choose_members(downloads, size_limit)
        .withColumn(
            "_unpacked", unpacked(when(is_ok, col("content")), col("member_path"))
        )
        .withColumn("status", status)
        .select(
            "download_id",
            "downloaded_at",
            "status",
            "member_path",
            *(when(is_ok, value).alias(name) for name, value in metadata.items()),
        )
    )


def inspect_downloads(downloads: DataFrame, prefix: str) -> DataFrame:
    """Build a manifest for downloads that are landed as is, with status OK or EMPTY."""
    has_content = _content_size() > 0
    return downloads.select(
        "download_id",
        "downloaded_at",
        object_key(prefix, col("file_name")).alias("object_key"),
        when(has_content, "OK").otherwise("EMPTY").alias("status"),
        _content_size().alias("size_bytes"),
        when(has_content, sha2("content", 256)).alias("sha256"),
    )


def get_latest_downloads(manifest: DataFrame) -> DataFrame:
    """Return the latest download with status OK for each object key."""
    other_columns = [
        name
        for name in manifest.columns
        if name not in ("downloaded_at", "download_id", "object_key")
    ]
    valid = manifest.filter(col("status") == "OK")
    latest = valid.groupBy("object_key").agg(
        F.max(struct("downloaded_at", "download_id", *other_columns)).alias("row")
    )
    return latest.select("object_key", "row.*").select(*manifest.columns)


def settle(manifest: DataFrame) -> DataFrame:
    """Mark the latest OK download for each object key as LANDED and the other OK downloads as REPLACED."""
    latest = get_latest_downloads(manifest).select(
        "download_id", lit("LANDED").alias("_verdict")
    )
    status = when(
        col("status") == "OK", coalesce("_verdict", lit("REPLACED"))
    ).otherwise(col("status"))
    return (
        manifest.join(latest, "download_id", "left")
        .withColumn("status", status)
        .drop("_verdict")
    )


def compare_with_store(
    manifest: DataFrame, listing: DataFrame, prefix: str
) -> DataFrame:
    """Reconcile the manifest's expected objects with the object store listing under a prefix."""
    projected = manifest.select(
        "download_id", "downloaded_at", "object_key", "status", "size_bytes"
    )
    expected = get_latest_downloads(projected).select(
        "object_key", col("size_bytes").alias("expected_bytes")
    )
    stored = listing.filter(col("object_key").startswith(normalize_prefix(prefix)))
    status = (
        when(isnull("actual_bytes"), "MISSING")
        .when(isnull("expected_bytes"), "EXTRA")
        .when(col("expected_bytes") != col("actual_bytes"), "SIZE_MISMATCH")
        .otherwise("OK")
    )
    actual = stored.select("object_key", col("size_bytes").alias("actual_bytes"))
    return expected.join(actual, "object_key", "full").withColumn("status", status)
