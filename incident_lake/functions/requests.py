"""Expressions that build image request keys and paths and classify map service responses."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    lit,
    lower,
    sha2,
    substring,
    substring_index,
    translate,
    when,
)

from incident_lake.functions.text import normalize_prefix, strip
from incident_lake.settings import FetchPolicy, Rendering

# Accepted image media types and their file extensions.
IMAGE_EXTENSIONS = {"image/png": "png", "image/jpeg": "jpg", "image/jpg": "jpg"}
# Aborting outcomes would also affect all subsequent requests; request failures affect only one request.
ABORTING_OUTCOMES = ("TRANSPORT", "AUTH", "TEMPORARY")
REQUEST_FAILURES = ("REFUSED", "NOT_IMAGE")
MAX_ERROR_BODY_CHARS = 500


def request_key(coordinate_key: Column, render_settings: Rendering) -> Column:
    """Build the ledger key by hashing the coordinate key and render settings."""
    return sha2(concat(coordinate_key, lit(f"|{render_settings.signature}")), 256)


def url_path(latitude: Column, longitude: Column, render_settings: Rendering) -> Column:
    """Build the request URL path, excluding the host and access token."""
    viewport = f",{render_settings.zoom:.2f},0,0/{render_settings.width}x{render_settings.height}"
    return concat(
        lit(f"/styles/v1/{render_settings.style}/static/"),
        longitude,
        lit(","),
        latitude,
        lit(viewport),
    )


def object_stem(latitude: Column, longitude: Column, policy: FetchPolicy) -> Column:
    """Build an image's object key, excluding the file extension."""
    location_slug = translate(
        concat(lit("lat_"), latitude, lit("_lon_"), longitude), "-.", "mp"
    )
    return concat(
        lit(normalize_prefix(policy.picture_prefix)),
        location_slug,
        lit(f"_{policy.rendering.tag}"),
    )


def media_type(content_type: Column) -> Column:
    """Return the lowercase Content-Type without parameters, or an empty string if the header is missing."""
    return coalesce(lower(strip(substring_index(content_type, ";", 1))), lit(""))


def classify_outcome(http_status: Column, mime_type: Column) -> Column:
    """Classify a response by its HTTP status and media type."""
    return (
        when(http_status.isNull(), "TRANSPORT")
        .when(http_status.isin(401, 403), "AUTH")
        .when((http_status == 429) | (http_status >= 500), "TEMPORARY")
        .when(http_status >= 400, "REFUSED")
        .when(mime_type.isin(*IMAGE_EXTENSIONS), "IMAGE")
        .otherwise("NOT_IMAGE")
    )


def map_outcome_to_status(outcome: Column) -> Column:
    """Map a request outcome to its ledger status."""
    return when(outcome == "IMAGE", "UPLOADED").otherwise("FAILED")


def get_image_extension(mime_type: Column) -> Column:
    """Return the file extension for an image media type, or null for unsupported types."""
    return coalesce(
        *(
            when(mime_type == image_type, extension)
            for image_type, extension in IMAGE_EXTENSIONS.items()
        )
    )


def format_failure_message(
    outcome: Column, http_status: Column, body: Column
) -> Column:
    """Format the ledger error message, such as ``REFUSED: HTTP 404: <truncated response body>``."""
    status = concat(lit("HTTP "), http_status.cast("string"))
    return concat_ws(": ", outcome, status, substring(body, 1, MAX_ERROR_BODY_CHARS))
