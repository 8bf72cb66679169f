"""Parse incoming CSV files into numbered records.

Spark's CSV reader assumes one dialect and column order for all files and cannot number records. Incoming files
vary in both, so each is streamed through Python's CSV reader inside the task that scans it.
"""

import codecs
import csv
import io
import sys
import unicodedata
from collections.abc import Callable, Iterator, Mapping, Sequence
from itertools import chain, islice
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from incident_lake.sources.object_store import LandingArea

# Returns a column's index in a file's header, or None if the column is missing.
ColumnLocator = Callable[[list[str]], int | None]

_RECORDS_PER_BATCH = 10_000
# The csv module treats any CR as a line ending, so mask lone CRs with a character that never occurs in decoded text.
_LONE_CR_PLACEHOLDER = "\ud800"


def locate_by_name(name: str) -> ColumnLocator:
    """Return a locator for the first column with exactly this name."""
    return lambda header: header.index(name) if name in header else None


def fold_name(name: str) -> str:
    """Normalize a header name to lowercase without accents, spaces or punctuation."""
    return "".join(filter(str.isalnum, unicodedata.normalize("NFKD", name).lower()))


def locate_by_aliases(aliases: Sequence[str]) -> ColumnLocator:
    """Return a locator that matches normalized names, preferring the earliest alias, then the rightmost column."""
    normalized = [fold_name(name) for name in aliases]

    def locate(header: list[str]) -> int | None:
        matches = [
            (-normalized.index(name), index)
            for index, name in enumerate(map(fold_name, header))
            if name in normalized
        ]
        return max(matches)[1] if matches else None

    return locate


def _parse_lines(
    stream: BinaryIO, encoding: str, delimiter: str
) -> Iterator[list[str]]:
    """Yield the fields of each non-empty line. Only LF and CRLF end a line; a UTF-8 BOM is stripped in any encoding."""
    csv.field_size_limit(sys.maxsize)
    text = io.TextIOWrapper(stream, encoding, "replace", newline="\n")
    first_line = text.readline().removeprefix(
        codecs.BOM_UTF8.decode(encoding, "replace")
    )
    masked_lines = (
        line.replace("\r", _LONE_CR_PLACEHOLDER).replace(
            f"{_LONE_CR_PLACEHOLDER}\n", "\r\n"
        )
        for line in chain([first_line], text)
    )
    for fields in filter(None, csv.reader(masked_lines, delimiter=delimiter)):
        yield (
            [field.replace(_LONE_CR_PLACEHOLDER, "\r") for field in fields]
            if _LONE_CR_PLACEHOLDER in "".join(fields)
            else fields
        )


def _parse_records(
    stream: BinaryIO,
    encoding: str,
    delimiter: str,
    locators: list[ColumnLocator],
    require_all: bool,
) -> Iterator:
    """Yield the record number, surplus flag and selected fields for a file's header and each of its records."""
    lines = _parse_lines(stream, encoding, delimiter)
    header = next(lines, [])
    indices = [
        sys.maxsize if index is None else index
        for index in (locate(header) for locate in locators)
    ]
    yield 0, False, [
        header[index] if index < len(header) else None for index in indices
    ]
    if require_all and sys.maxsize in indices:
        return
    for record_no, fields in enumerate(lines, start=1):
        num_fields = len(fields)
        yield record_no, num_fields > len(header), [
            fields[index] if index < num_fields else None for index in indices
        ]


def read_records(
    files: DataFrame,
    columns: Mapping[str, ColumnLocator],
    area: LandingArea | None = None,
    require_all: bool = False,
    headers_only: bool = False,
) -> DataFrame:
    """Return one row per CSV record, with the requested ``columns`` as strings. Missing fields are null.

    Each input row describes a file with ``encoding``, ``delimiter`` and either ``content`` or, if ``area`` is
    given, ``object_key``. Other columns are passed through to its records. ``record_no`` starts at 1, and
    ``surplus`` flags records with more fields than the header. Each file also produces a header row with
    ``record_no`` 0, containing the matched header names. With ``require_all``, a file that is missing a column
    produces only its header row.
    """
    source_col = "content" if area is None else "object_key"
    passthrough_schema = files.drop(source_col, "encoding", "delimiter").schema
    locators = list(columns.values())

    def iter_records(batch: pa.RecordBatch) -> Iterator[tuple]:
        for row_index, cells in enumerate(
            zip(batch[source_col], batch["encoding"], batch["delimiter"])
        ):
            source, encoding, delimiter = (cell.as_py() for cell in cells)
            with io.BytesIO(source) if area is None else area.open(source) as stream:
                records = _parse_records(
                    stream, encoding, delimiter, locators, require_all
                )
                for record in islice(records, 1 if headers_only else None):
                    yield row_index, *record

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            records = iter_records(batch)
            while chunk := list(islice(records, _RECORDS_PER_BATCH)):
                row_indices, record_numbers, surplus, fields = zip(*chunk)
                passthrough_cols = (
                    batch.select(passthrough_schema.names)
                    .take(pa.array(row_indices))
                    .columns
                )
                parsed_cols = [
                    pa.array(record_numbers),
                    pa.array(surplus),
                    pa.array(fields, pa.list_(pa.string())),
                ]
                yield pa.record_batch(
                    passthrough_cols + parsed_cols,
                    [*passthrough_schema.names, "record_no", "surplus", "fields"],
                )

    records = files.mapInArrow(
        parse_batches,
        f"{passthrough_schema.toDDL()}, record_no bigint, surplus boolean, fields array<string>",
    )
    return records.withColumns(
        {name: col("fields")[index] for index, name in enumerate(columns)}
    ).drop("fields")
