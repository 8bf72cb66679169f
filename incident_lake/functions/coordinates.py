"""Parsing, validation and normalization of inconsistently formatted coordinates."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    substring_index,
    when,
)

from incident_lake.functions.text import WHITE_SPACE, strip

# Maximum absolute value on each axis that a Web Mercator map supports.
AXIS_LIMITS = {"latitude": "85.0511", "longitude": "180"}

_NUMBER_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"
_NON_FINITE_PATTERN = r"(?i)\A[+-]?(?:nan|inf|infinity)\z"


def parse_number(raw: Column, whitespace: str = WHITE_SPACE) -> Column:
    """Parse a finite number with a decimal comma or point as a double. Return null for any other input."""
    text = replace(strip(raw, whitespace), lit(","), lit("."))
    number = regexp_extract(text, _NUMBER_PATTERN, 0).try_cast("double")
    return when(F.abs(number) < float("inf"), number)


def remove_spaces(raw: Column) -> Column:
    """Trim the text and remove internal spaces and non-breaking spaces."""
    return replace(replace(strip(raw), lit(" ")), lit("\N{NO-BREAK SPACE}"))


def normalize_decimal_separator(text: Column) -> Column:
    """Treat whichever of comma or dot comes last as the decimal point and remove the other as a thousands separator."""
    dot, comma = lit("."), lit(",")
    comma_is_last = substring_index(text, ".", -1).contains(comma)
    return when(comma_is_last, replace(replace(text, dot), comma, dot)).otherwise(
        replace(text, comma)
    )


def parse_magnitude(text: Column) -> Column:
    """Parse a number in decimal-point notation and return its absolute value as a double, or null if invalid."""
    return when(text.rlike(_NUMBER_PATTERN), F.abs(text.try_cast("double")))


def coordinate_error(text: Column, magnitude: Column, limit: str) -> Column:
    """Return the validation error code for a coordinate, or null if it is valid.

    ``magnitude`` is the result of ``parse_magnitude``. A value just above the limit can equal it at double precision,
    so the original digits are compared at the boundary.
    """
    digits = strip(regexp_replace(text, r"[eE].*|[^0-9]", ""), "0")
    digits_exceed_limit = (magnitude == float(limit)) & (
        digits > limit.replace(".", "").strip("0")
    )
    return (
        when(
            magnitude.isNotNull(),
            when((magnitude > float(limit)) | digits_exceed_limit, "OUT_OF_RANGE"),
        )
        .when(text.isNull() | (text == ""), "EMPTY")
        .when(text.rlike(_NON_FINITE_PATTERN), "NOT_FINITE")
        .otherwise("UNPARSABLE")
    )


def format_coordinate(text: Column, magnitude: Column, decimal_places: int) -> Column:
    """Format a valid coordinate to exactly ``decimal_places`` decimals, rounding once, half away from zero."""
    # Treat tiny values as zero: rounding a number such as 1e-999999999 as a decimal would expand all its zeros first.
    safe_text = when(magnitude < 1e-20, "0").otherwise(text)
    return safe_text.try_cast(
        f"decimal({decimal_places + 3},{decimal_places})"
    ).try_cast("string")
