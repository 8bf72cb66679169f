"""Scan image files. Each is decoded once in the task that reads it, which emits the requested measures, not pixels."""

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from incident_lake.kernels import edges, hough, pixels, png


def _count_traced_edges(planes: np.ndarray) -> np.ndarray:
    edge_pixels, strong_count = edges.detect_edges(planes)
    return np.array([[strong_count, edge_pixels.shape[1]]])


# Maps each measure to its field names and a function that computes its integer records from the colour planes.
MEASURES = {
    "colours": ("r g b pixel_count first_x first_y", pixels.colour_counts),
    "colour_totals": ("r g b pixel_count", pixels.colour_totals),
    "resampled_colours": ("r g b pixel_count", pixels.resampled_colour_counts),
    "grey_pairs": ("i j pairs", pixels.grey_pair_counts),
    "traced_edges": ("strong_count edge_count", _count_traced_edges),
    "smoothed_edges": (
        "edge_count",
        lambda planes: np.array([[edges.detect_smoothed_edges(planes).shape[1]]]),
    ),
    "line_peaks": (
        "theta rho votes",
        lambda planes: hough.find_peaks(edges.detect_edges(planes)[0]),
    ),
    "segments": (
        "x1 y1 x2 y2 votes",
        lambda planes: hough.segments(edges.detect_edges(planes)[0]),
    ),
}
_COUNT_FIELDS = ("pixel_count", "pairs", "strong_count", "edge_count", "votes")
_HEADER_TYPE = pa.struct(
    {
        "file_size_bytes": pa.int64(),
        "readable": pa.bool_(),
        "format": pa.string(),
        "width": pa.int32(),
        "height": pa.int32(),
        "mode": pa.string(),
    }
)
_IMAGES_PER_BATCH = 32
# Lookups from a file's first two bytes to its format, and from Spark's channel count to the mode and RGB indices.
_FORMATS_BY_MAGIC_BYTES = {
    b"\x89P": "PNG",
    b"\xff\xd8": "JPEG",
    b"BM": "BMP",
    b"GI": "GIF",
}
_SPARK_CHANNELS = {1: ("L", [0, 0, 0]), 3: ("RGB", [2, 1, 0]), 4: ("RGBA", [2, 1, 0])}


def _record_type(measure: str) -> pa.StructType:
    return pa.struct(
        {
            name: pa.int64() if name in _COUNT_FIELDS else pa.int32()
            for name in MEASURES[measure][0].split()
        }
    )


def _to_list_array(measure: str, tables: list[np.ndarray]) -> pa.ListArray:
    struct_type = _record_type(measure)
    stacked = np.concatenate([table.reshape(-1, len(struct_type)) for table in tables])
    fields = [
        pa.array(values, field.type) for values, field in zip(stacked.T, struct_type)
    ]
    records = pa.StructArray.from_arrays(fields, type=struct_type)
    return pa.ListArray.from_arrays(np.cumsum([0, *map(len, tables)]), records)


def _decode_image(
    content: bytes, image: dict | None
) -> tuple[str, str, np.ndarray] | None:
    """Return the format, colour mode and planes from PNG bytes or Spark's decoded image, or None if unreadable."""
    if decoded := png.decode(content):
        return "PNG", *decoded
    if image is None or image["width"] <= 0:
        return None
    mode, planes = _SPARK_CHANNELS[image["nChannels"]]
    samples = np.frombuffer(image["data"], np.uint8).reshape(
        image["height"], image["width"], -1
    )
    return (
        _FORMATS_BY_MAGIC_BYTES.get(content[:2], "OTHER"),
        mode,
        samples.transpose(2, 0, 1)[planes],
    )


def _scan_file(file: dict, measures: tuple[str, ...]) -> tuple:
    """Decode a file and return its path, header and measures."""
    path = file["file_path"]
    size = len(file["content"])
    decoded = _decode_image(file["content"], file.get("image"))
    if decoded is None:
        return (
            path,
            (size, False, None, None, None, None),
            *(np.empty(0, np.int64) for _ in measures),
        )
    file_format, mode, planes = decoded
    header = size, True, file_format, planes.shape[2], planes.shape[1], mode
    return path, header, *(MEASURES[name][1](planes) for name in measures)


def scan_images(images: DataFrame, *measures: str) -> DataFrame:
    """Return one row per file with its size, ``readable``, ``format``, dimensions, ``mode`` and an array per measure.

    Files must be 8-bit, non-interlaced PNGs or have an ``image`` column decoded by Spark's image data source.
    Unreadable files have null dimensions and empty arrays. Supports batch and streaming DataFrames.
    """
    measure_fields = [(name, pa.list_(_record_type(name))) for name in measures]
    schema = pa.schema(
        [("file_path", pa.string()), ("header", _HEADER_TYPE), *measure_fields]
    )

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = (
            _scan_file(file.as_py(), measures)
            for batch in batches
            for file in batch.to_struct_array()
        )
        for chunk in batched(results, _IMAGES_PER_BATCH):
            paths, headers, *measure_values = map(list, zip(*chunk))
            yield pa.record_batch(
                [paths, headers, *map(_to_list_array, measures, measure_values)],
                schema=schema,
            )

    files = images.select(
        *(name for name in images.columns if name in ("file_path", "content", "image"))
    )
    return files.mapInArrow(scan_batches, from_arrow_schema(schema)).select(
        "file_path", "header.*", *measures
    )
