"""CSV sniffing: detect a file's content type, encoding and delimiter from its leading bytes."""

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    is_valid_utf8,
    least,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    struct,
    substring,
    transform,
    when,
)

SAMPLE_BYTES = 65_536
UTF8, LATIN1 = "utf-8-sig", "latin-1"
# Supported delimiters, in tie-breaking order.
DELIMITERS = (";", ",", "\t", "|")
# Any truncated UTF-8 character can be completed by one of these continuation byte sequences.
_UTF8_CONTINUATIONS = (
    b"\x80",
    b"\x80\x80",
    b"\xa0\x80",
    b"\x80\x80\x80",
    b"\xa0\x80\x80",
)
# The header starts after any byte-order mark and empty lines, and ends at the first unquoted LF.
_HEADER_LINE_PATTERN = r'\A\uFEFF?(?:\r?\n)*+((?:"[^"]*+"?|[^"\n]++)*+)'


def get_sample_bytes(content: Column) -> Column:
    """Return the leading bytes used for dialect detection."""
    return substring(content, 1, SAMPLE_BYTES)


def is_utf8(content: Column) -> Column:
    """Return whether the entire content is valid UTF-8."""
    return is_valid_utf8(content.cast("string"))


def looks_like_html(sample: Column) -> Column:
    """Return whether the sample looks like HTML, which often indicates a failed download."""
    return sample.cast("string").rlike("(?i)<(?:html|!doctype html)")


def detect_encoding(sample: Column) -> Column:
    """Detect UTF-8, allowing for a character truncated at the sample boundary, and otherwise fall back to Latin-1."""
    valid_if_padded = reduce(
        operator.or_,
        (is_utf8(concat(sample, lit(suffix))) for suffix in _UTF8_CONTINUATIONS),
    )
    return when(
        is_utf8(sample) | ((length(sample) == SAMPLE_BYTES) & valid_if_padded), UTF8
    ).otherwise(LATIN1)


def detect_delimiter(sample: Column, override: str | None = None) -> Column:
    """Return ``override`` if set, otherwise the most frequent unquoted delimiter in the header line.

    Only the header is inspected, because decimal commas in the data rows would distort the counts.
    """
    if override is not None:
        delimiter = override.replace(r"\t", "\t")
        if len(delimiter) != 1:
            raise ValueError(f"a delimiter is one character, not {override!r}")
        return lit(delimiter)
    header = regexp_extract(sample.cast("string"), _HEADER_LINE_PATTERN, 1)
    header_delimiters = regexp_replace(header, f'"[^"]*"?|[^{"".join(DELIMITERS)}]', "")

    def select_most_frequent(text: Column) -> Column:
        remaining_lengths = (
            struct(
                length(replace(text, lit(candidate))),
                lit(rank),
                lit(candidate).alias("mark"),
            )
            for rank, candidate in enumerate(DELIMITERS)
        )
        return least(*remaining_lengths)["mark"]

    return transform(array(header_delimiters), select_most_frequent)[0]
