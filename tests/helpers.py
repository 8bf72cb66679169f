"""Test helpers for building small input tables and files and comparing results."""

import io
import math
import struct
import zipfile
import zlib
from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from incident_lake.sources.tables import SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<double>": pa.list_(pa.float64()),
}


def at(seconds: float) -> datetime:
    return datetime(2026, 3, 1) + timedelta(seconds=seconds)


def to_arrow_table(table_name: str, rows: Iterable[Mapping]) -> pa.Table:
    fields = (field.split() for field in SCHEMAS[table_name].split(", "))
    return pa.Table.from_pylist(
        list(rows), pa.schema({column: _ARROW_TYPES[dtype] for column, dtype in fields})
    )


def write_tables(data_dir: Path, **rows: Iterable[Mapping]) -> str:
    """Write all input tables as Parquet. Omitted tables are empty and omitted columns are null."""
    data_dir.mkdir(exist_ok=True)
    for table_name in SCHEMAS:
        pq.write_table(
            to_arrow_table(table_name, rows.get(table_name, [])),
            data_dir / f"{table_name}.parquet",
        )
    return str(data_dir)


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table_name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
                table_name
            )
        return pa.table(connection.sql(sql))


def _sort_key(row: tuple) -> list:
    exact_values = [
        repr(value) for value in row if not isinstance(value, (float, list))
    ]
    return [
        exact_values,
        [round(value, 6) for value in row if isinstance(value, float)],
    ]


def _is_close(found, expected) -> bool:
    if isinstance(found, (list, tuple)):
        return len(found) == len(expected) and all(map(_is_close, found, expected))
    if isinstance(found, float) and expected is not None:
        return math.isclose(found, expected, rel_tol=1e-9, abs_tol=1e-9)
    return found == expected


def assert_rows(df: DataFrame, expected: Iterable[Mapping]) -> None:
    """Assert that the DataFrame has exactly the expected rows, in any order, within floating-point tolerance."""
    actual_rows, expected_rows = (
        sorted(
            (tuple(row[column] for column in df.columns) for row in rows), key=_sort_key
        )
        for rows in (collect_rows(df), expected)
    )
    assert [pair for pair in zip(actual_rows, expected_rows) if not _is_close(*pair)][
        :3
    ] == []
    assert len(actual_rows) == len(expected_rows)


def read_all_files(root_dir: Path) -> dict[str, bytes]:
    return {
        str(path.relative_to(root_dir)): path.read_bytes()
        for path in root_dir.rglob("*")
        if path.is_file()
    }


def make_zip(
    members: Mapping[str, bytes], compression: int = zipfile.ZIP_DEFLATED
) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive:
        for name, content in members.items():
            archive.writestr(name, content)
    return buffer.getvalue()


def encode_png(
    pixels: np.ndarray, filters: Iterable[int] = (0,), palette: np.ndarray | None = None
) -> bytes:
    """Encode a height x width (x channels) byte array as a PNG with two IDAT chunks, cycling the scanline filters."""
    height, width = pixels.shape[:2]
    samples = pixels.reshape(height, width, -1).astype(int)
    padded = np.pad(samples, ((1, 0), (1, 0), (0, 0)))
    a = padded[1:, :-1]
    b = padded[:-1, 1:]
    c = padded[:-1, :-1]
    dist_a = abs(b - c)
    dist_b = abs(a - c)
    dist_c = abs(a + b - 2 * c)
    predictors = [
        0 * a,
        a,
        b,
        (a + b) // 2,
        np.where(
            (dist_a <= dist_b) & (dist_a <= dist_c), a, np.where(dist_b <= dist_c, b, c)
        ),
    ]
    filter_types = np.resize(list(filters), height)
    scanlines = (
        bytes([filter_type])
        + (samples[y] - predictors[filter_type][y]).astype(np.uint8).tobytes()
        for y, filter_type in enumerate(filter_types)
    )
    data = zlib.compress(b"".join(scanlines))
    colour_type = (
        3 if palette is not None else {1: 0, 2: 4, 3: 2, 4: 6}[samples.shape[2]]
    )
    chunks = [
        (b"IHDR", struct.pack(">IIBBBBB", width, height, 8, colour_type, 0, 0, 0))
    ]
    chunks += [] if palette is None else [(b"PLTE", palette.astype(np.uint8).tobytes())]
    chunks += [(b"IDAT", data[:7]), (b"IDAT", data[7:]), (b"IEND", b"")]
    packed = (
        len(body).to_bytes(4)
        + chunk_type
        + body
        + zlib.crc32(chunk_type + body).to_bytes(4)
        for chunk_type, body in chunks
    )
    return b"\x89PNG\r\n\x1a\n" + b"".join(packed)
