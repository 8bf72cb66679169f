"""String helpers for missing values, whitespace, paths and keyword matching."""

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    btrim,
    coalesce,
    concat,
    explode,
    lit,
    lower,
    regexp_replace,
    substring_index,
    when,
)

# Sentinel strings that represent missing values in exports.
MISSING_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

ASCII_WHITE_SPACE = " \t\n\r\f\v"
# All Unicode whitespace characters; the highest code point is U+3000.
WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))


def strip(text: Column, characters: str = WHITE_SPACE) -> Column:
    """Trim both ends of a string. Unlike ``trim``, this also removes tabs, line breaks and non-breaking spaces."""
    return btrim(text, lit(characters))


def is_missing_marker(text: Column) -> Column:
    """Return whether the text exactly matches a missing-value marker."""
    return text.isin(*MISSING_MARKERS)


def null_if_marker(text: Column) -> Column:
    """Replace missing-value markers with null, leaving other values unchanged."""
    return when(~is_missing_marker(text), text)


def base_name(path: Column) -> Column:
    """Return the final component of a path."""
    return substring_index(path, "/", -1)


def file_stem(path: Column) -> Column:
    """Return the final component of a path without its last extension."""
    return regexp_replace(base_name(path), r"\.[^.]*\z", "")


def normalize_prefix(prefix: str) -> str:
    """Return the prefix with one trailing slash and no leading slash. An empty prefix stays empty."""
    return f"{prefix.strip('/')}/".lstrip("/")


def object_key(prefix: str, path: Column) -> Column:
    """Build an object key from the prefix and the file's base name."""
    return concat(lit(normalize_prefix(prefix)), base_name(path))


def lower_or_empty(text: Column | str) -> Column:
    """Lowercase the text, replacing null with an empty string.

    A non-nullable result avoids null checks around each keyword test. This keeps Spark's generated code for long
    rule lists within the JVM's 8,000-byte method limit for JIT compilation, above which it runs four times slower.
    """
    return lower(coalesce(text, lit("")))


def match_keyword_group(
    text: Column, groups: Mapping[str, Sequence[str]], fallback: str
) -> Column:
    """Return the name of the first group with a keyword contained in the text, or ``fallback`` if none matches."""
    cases = [
        (reduce(operator.or_, map(text.contains, keywords)), name)
        for name, keywords in groups.items()
    ]
    return reduce(
        lambda acc, case: acc.when(*case), cases[1:], when(*cases[0])
    ).otherwise(fallback)


def prevent_inlining(value: Column) -> Column:
    """Prevent Catalyst from inlining an expensive expression into each downstream filter."""
    return explode(array(value))
