"""Decoder for 8-bit, non-interlaced PNGs. Spark's image source reads only files, not binary columns."""

import struct
import zlib

import numpy as np

_SIGNATURE = b"\x89PNG\r\n\x1a\n"
# The mode name and bytes per pixel of each PNG colour type.
_COLOUR_TYPES = {0: ("L", 1), 2: ("RGB", 3), 3: ("P", 1), 4: ("LA", 2), 6: ("RGBA", 4)}
_SUB, _UP, _AVERAGE, _PAETH = 1, 2, 3, 4


def _read_chunks(content: bytes) -> dict[bytes, bytes]:
    """Return the concatenated data for each chunk type. Raises on a truncated file or checksum mismatch."""
    chunks: dict[bytes, list[bytes]] = {}
    offset = len(_SIGNATURE)
    while b"IEND" not in chunks:
        length, chunk_type = struct.unpack_from(">I4s", content, offset)
        data, checksum = struct.unpack_from(f">{length}sI", content, offset + 8)
        if zlib.crc32(chunk_type + data) != checksum:
            raise ValueError("wrong chunk checksum")
        chunks.setdefault(chunk_type, []).append(data)
        offset += length + 12
    return {chunk_type: b"".join(data) for chunk_type, data in chunks.items()}


def _unfilter_by_rows(samples: np.ndarray, filters: np.ndarray) -> np.ndarray:
    decoded = samples.copy()
    decoded[filters == _SUB] = samples[filters == _SUB].cumsum(axis=1, dtype=np.uint8)
    for y in np.flatnonzero(filters[1:] == _UP):
        decoded[y + 1] += decoded[y]
    return decoded


def _unfilter_by_diagonals(samples: np.ndarray, filters: np.ndarray) -> np.ndarray:
    """Reverse PNG filters one anti-diagonal at a time, since a pixel depends only on pixels to its left and above."""
    height, width, channels = samples.shape
    decoded = np.zeros((height + 1, width + 1, channels), np.int16)
    for diagonal in range(height + width - 1):
        y = np.arange(max(0, diagonal - width + 1), min(height, diagonal + 1))
        x = diagonal - y
        left, up, upper_left = neighbours = np.stack(
            [decoded[y + 1, x], decoded[y, x + 1], decoded[y, x]]
        )
        paeth = np.choose(
            np.abs(left + up - upper_left - neighbours).argmin(axis=0), neighbours
        )
        predicted = np.choose(filters[y, None], [0, left, up, (left + up) >> 1, paeth])
        decoded[y + 1, x + 1] = (samples[y, x] + predicted) & 255
    return decoded[1:, 1:].astype(np.uint8)


def _decode(content: bytes) -> tuple[str, np.ndarray]:
    chunks = _read_chunks(content)
    width, height, bit_depth, colour_type, *methods = struct.unpack(
        ">IIBBBBB", chunks[b"IHDR"]
    )
    mode, channels = _COLOUR_TYPES[colour_type]
    decompressor = zlib.decompressobj()
    data = decompressor.decompress(chunks[b"IDAT"], height * (width * channels + 1) + 1)
    scanlines = np.frombuffer(data, np.uint8).reshape(height, width * channels + 1)
    filters = scanlines[:, 0]
    samples = scanlines[:, 1:].reshape(height, width, channels)
    if (
        bit_depth != 8
        or any(methods)
        or not samples.size
        or not decompressor.eof
        or filters.max() > _PAETH
    ):
        raise ValueError("unsupported or damaged pixel data")
    pixels = (
        _unfilter_by_rows if filters.max() < _AVERAGE else _unfilter_by_diagonals
    )(samples, filters)
    if mode == "P":
        palette = np.frombuffer(chunks[b"PLTE"], np.uint8).reshape(-1, 3)
        return mode, palette.T.take(pixels[..., 0], axis=1)
    return mode, np.stack(
        [pixels[..., channel if channels >= 3 else 0] for channel in range(3)]
    )


def decode(content: bytes) -> tuple[str, np.ndarray] | None:
    """Return a PNG's stored colour mode and RGB planes (ignoring alpha), or None if it cannot be decoded."""
    try:
        return _decode(content) if content.startswith(_SIGNATURE) else None
    except (LookupError, OverflowError, ValueError, struct.error, zlib.error):
        return None
