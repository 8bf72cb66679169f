"""Parsing of delivered CSV files into incident records, locations and coordinates."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    coalesce,
    col,
    isnotnull,
    isnull,
    length,
    lit,
    nullif,
    size,
    when,
)

from incident_lake.functions import dialect
from incident_lake.functions.text import MISSING_MARKERS
from incident_lake.operators.coordinates import standardize_locations
from incident_lake.operators.ordering import with_running_totals
from incident_lake.operators.skew import lookup_join
from incident_lake.sources.delimited import (
    ColumnLocator,
    locate_by_name,
    read_records,
    locate_by_aliases,
)
from incident_lake.sources.tables import INCIDENT_TEXT_COLUMNS

RAW_COLUMNS = ("file_id", "record_no", "id", *INCIDENT_TEXT_COLUMNS)

# Expressions that convert raw text to typed columns, written in SQL so that a catalog view can reuse them.
TYPED_COLUMNS = (
    r"try_cast(regexp_extract(id, r'\A[0-9]{1,18}\z', 0) AS bigint) AS id",
    *(
        f"CASE WHEN {name} NOT IN {MISSING_MARKERS} THEN {name} END AS {name}"
        for name in INCIDENT_TEXT_COLUMNS
    ),
)

# Header aliases for each coordinate, in order of preference.
COORDINATE_HEADERS = {
    "latitude": ("latitude", "lat", "latitude_acidente"),
    "longitude": ("longitude", "lon", "lng", "longitude_acidente"),
}


def with_dialect(files: DataFrame, delimiter: str | None = None) -> DataFrame:
    """Add ``status`` (EMPTY, HTML or OK) and, for OK files, the detected ``encoding`` and ``delimiter``."""
    sample = col("_sample")
    status = (
        when(length(sample) == 0, "EMPTY")
        .when(dialect.looks_like_html(sample), "HTML")
        .otherwise("OK")
    )
    is_valid = col("status") == "OK"
    return (
        files.withColumn("_sample", dialect.get_sample_bytes(col("content")))
        .withColumn("status", status)
        .withColumn("encoding", when(is_valid, dialect.detect_encoding(sample)))
        .withColumn(
            "delimiter", when(is_valid, dialect.detect_delimiter(sample, delimiter))
        )
        .drop("_sample")
    )


def parse_incident_records(
    files: DataFrame,
    delimiter: str = ";",
    header_overrides: Mapping[str, str | None] | None = None,
    passthrough_columns: Sequence[str] = (),
) -> DataFrame:
    """Parse delimited UTF-8 files into records with ``RAW_COLUMNS``, ``accepted`` and ``reason``.

    ``header_overrides`` maps column names to source headers, and ``passthrough_columns`` are copied from ``files``.
    A rejected file produces one row with a null record number. Supports batch and streaming DataFrames.
    """
    content = col("content")
    file_error = when(length(content) == 0, "EMPTY_FILE").when(
        ~dialect.is_utf8(content), "NOT_UTF8"
    )
    parser_input = files.withColumn("reason", file_error).select(
        "file_id",
        *passthrough_columns,
        "reason",
        when(isnull("reason"), content).otherwise(b"").alias("content"),
        lit(dialect.UTF8).alias("encoding"),
        dialect.detect_delimiter(content, delimiter).alias("delimiter"),
    )
    records = read_records(
        parser_input,
        {
            name: locate_by_name((header_overrides or {}).get(name) or name)
            for name in RAW_COLUMNS[2:]
        },
    )
    reason = coalesce("reason", when(col("surplus"), "SURPLUS_FIELDS"))
    return (
        records.filter((col("record_no") > 0) | isnotnull("reason"))
        .withColumn("record_no", nullif("record_no", lit(0)))
        .withColumns({name: nullif(name, lit("")) for name in RAW_COLUMNS[2:]})
        .select(
            *RAW_COLUMNS,
            *passthrough_columns,
            reason.alias("reason"),
            reason.isNull().alias("accepted"),
        )
    )


def cast_incidents(raw_records: DataFrame) -> DataFrame:
    """Cast ``id`` to bigint and replace missing-value markers with nulls."""
    return raw_records.selectExpr(
        *(name for name in raw_records.columns if name not in RAW_COLUMNS[2:]),
        *TYPED_COLUMNS,
    )


def _build_column_locator(name: str) -> ColumnLocator:
    """Build a locator for a location file column. The full coordinate names are accepted only if 'lat' is absent."""

    def locate(header: list[str]) -> int | None:
        aliases = (
            {"latitude": "lat", "longitude": "lon"}
            if "latitude" in header and "lat" not in header
            else {}
        )
        return locate_by_name(name)([aliases.get(column, column) for column in header])

    return locate


def parse_location_records(files: DataFrame) -> DataFrame:
    """Parse location files of any CSV dialect into header and data rows. Invalid files produce only a header row."""
    is_valid = col("status") == "OK"
    parser_input = with_dialect(files).select(
        "file_id",
        "status",
        when(is_valid, col("content")).otherwise(b"").alias("content"),
        coalesce("encoding", lit(dialect.UTF8)).alias("encoding"),
        coalesce("delimiter", lit(";")).alias("delimiter"),
    )
    return read_records(
        parser_input,
        {name: _build_column_locator(name) for name in ("id", "lat", "lon")},
        require_all=True,
    )


def extract_locations(records: DataFrame) -> DataFrame:
    """Return the data rows from ``parse_location_records`` output, with numeric coordinates."""
    locations = records.filter(col("record_no") > 0).select(
        "file_id", "record_no", "id", "lat", "lon"
    )
    return standardize_locations(locations.withColumn("id", nullif("id", lit(""))))


def get_rejected_location_files(records: DataFrame) -> DataFrame:
    """Return the rejected files in ``parse_location_records`` output, with the reason and missing required columns."""
    missing_columns = array_compact(
        array(*(when(isnull(name), name) for name in ("id", "lat", "lon")))
    )
    reason = when(col("status") == "OK", "MISSING_COLUMNS").otherwise(col("status"))
    rejected = records.filter((col("record_no") == 0) & (size(missing_columns) > 0))
    return rejected.select(
        "file_id",
        reason.alias("reason"),
        array_join(missing_columns, ",").alias("missing_columns"),
    )


def build_coordinate_locators(
    latitude: str | None = None, longitude: str | None = None
) -> dict[str, ColumnLocator]:
    """Build locators for both coordinate columns. A configured header takes precedence over the default aliases."""
    return {
        axis: locate_by_aliases(
            (override, *default_aliases) if override else default_aliases
        )
        for (axis, default_aliases), override in zip(
            COORDINATE_HEADERS.items(), (latitude, longitude)
        )
    }


def detect_coordinate_headers(files: DataFrame) -> DataFrame:
    """Return the original latitude and longitude header names of each valid file."""
    valid_files = (
        with_dialect(files)
        .filter(col("status") == "OK")
        .select("file_id", "content", "encoding", "delimiter")
    )
    return read_records(
        valid_files, build_coordinate_locators(), headers_only=True
    ).select(
        "file_id",
        col("latitude").alias("latitude_column"),
        col("longitude").alias("longitude_column"),
        (isnotnull("latitude") & isnotnull("longitude")).alias("resolved"),
    )


def with_source_rows(records: DataFrame, file_key: str) -> DataFrame:
    """Add ``source_row``, a global row number in file order that starts at 2 to account for a single header line."""
    record_counts = records.groupBy(file_key).agg(F.max("record_no").alias("records"))
    running_totals = with_running_totals(
        record_counts, [file_key], {"through": col("records")}
    )
    offsets = running_totals.select(
        file_key, (col("through") - col("records") + 1).alias("offset")
    )
    joined = lookup_join(records, offsets, file_key, spread_by="record_no")
    return joined.withColumn("source_row", col("offset") + col("record_no")).drop(
        "offset"
    )
