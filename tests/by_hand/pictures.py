"""Pixel-level reference implementations of image feature extraction."""

import math
import statistics
import zlib
from fractions import Fraction
from functools import cache
from itertools import combinations, product

import numpy as np

from tests.helpers import read_rows


def _unfilter(
    filter_type: int,
    scanline: list[int],
    prev_scanline: list[int],
    bytes_per_pixel: int,
) -> list[int]:
    if filter_type in (0, 2):
        return [
            (value + (up if filter_type else 0)) % 256
            for value, up in zip(scanline, prev_scanline)
        ]
    reconstructed, prev_scanline = [0] * bytes_per_pixel, [
        0
    ] * bytes_per_pixel + prev_scanline
    for i, value in enumerate(scanline):
        a, b, c = reconstructed[i], prev_scanline[i + bytes_per_pixel], prev_scanline[i]
        predictor = {
            1: a,
            3: (a + b) // 2,
            4: min((a, b, c), key=lambda neighbour: abs(a + b - c - neighbour)),
        }[filter_type]
        reconstructed.append((value + predictor) % 256)
    return reconstructed[bytes_per_pixel:]


def decode(content: bytes) -> tuple[str, np.ndarray] | None:
    chunks, remaining = {}, content[8:]
    while content.startswith(b"\x89PNG") and remaining:
        end = 8 + int.from_bytes(remaining[:4])
        if remaining[end : end + 4] != zlib.crc32(remaining[4:end]).to_bytes(4):
            return None
        chunks[remaining[4:8]], remaining = (
            chunks.get(remaining[4:8], b"") + remaining[8:end],
            remaining[end + 4 :],
        )
    if b"IEND" not in chunks:
        return None
    width = int.from_bytes(chunks[b"IHDR"][:4])
    mode = {0: "L", 2: "RGB", 3: "P", 6: "RGBA"}[chunks[b"IHDR"][9]]
    data = zlib.decompress(chunks[b"IDAT"])
    stride = width * len(mode) + 1
    scanlines = [[0] * (stride - 1)]
    for start in range(0, len(data), stride):
        scanlines.append(
            _unfilter(
                data[start],
                list(data[start + 1 : start + stride]),
                scanlines[-1],
                len(mode),
            )
        )
    samples = np.array(scanlines[1:]).reshape(-1, width, len(mode))
    if mode == "P":
        return mode, np.array(list(chunks[b"PLTE"])).reshape(-1, 3)[samples[..., 0]]
    return mode, samples.repeat(3, axis=2) if mode == "L" else samples[..., :3]


@cache
def decoded(data_dir: str) -> dict[str, tuple[str, np.ndarray]]:
    """Return the colour mode and pixels of each readable image, keyed by path."""
    images = {
        row["file_path"]: decode(row["content"])
        for row in read_rows(data_dir, "map_images")
    }
    return {path: image for path, image in images.items() if image}


def grey(pixels: np.ndarray) -> np.ndarray:
    return (pixels @ [299, 587, 114] + 500) // 1000


def rgb_to_hsv(pixels: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    r, g, b = pixels.reshape(-1, 3).T
    val = np.maximum.reduce([r, g, b])
    chroma = val - np.minimum.reduce([r, g, b])
    hue_numerator = np.where(
        val == r, g - b, np.where(val == g, b - r + 2 * chroma, r - g + 4 * chroma)
    )
    hue = (hue_numerator * np.round(122880 / chroma.clip(1)).astype(int) + 2048) // 4096
    return (
        hue + 180 * (hue < 0),
        (chroma * np.round(1044480 / val.clip(1)).astype(int) + 2048) // 4096,
        val,
    )


def _vegetation_share(hue: np.ndarray, sat: np.ndarray, val: np.ndarray) -> float:
    return float(np.mean((abs(hue - 60) <= 25) & (np.minimum(sat, val) >= 40)))


def _compute_map_shares(pixels: np.ndarray) -> dict:
    def interpolation_weights(size: int) -> np.ndarray:
        source_coords = ((np.arange(256) + 0.5) * size / 256 - 0.5).clip(0, size - 1)
        return (1 - abs(source_coords[:, None] - np.arange(size))).clip(0)

    resized = (
        interpolation_weights(pixels.shape[0])
        @ pixels.transpose(2, 0, 1).astype(float, order="C")
        @ interpolation_weights(pixels.shape[1]).T
    )
    hue, sat, val = rgb_to_hsv(np.floor(resized + 0.5).astype(int).transpose(1, 2, 0))
    road_mask = (
        (val >= 180)
        & (sat <= 180)
        & (((hue <= 15) & (sat >= 70)) | ((hue >= 165) & (sat >= 40)))
    )
    return {
        "prop_via_principal": float(road_mask.mean()),
        "prop_vegetacao": _vegetation_share(hue, sat, val),
    }


def _compute_texture_features(pixels: np.ndarray) -> dict:
    levels = grey(pixels) // 32
    left = levels[:, :-1].ravel()
    right = levels[:, 1:].ravel()
    i = np.append(left, right)
    j = np.append(right, left)
    values = [0.0, 0.0, 0.0, 1.0]
    if i.size:
        correlation = np.corrcoef(i, j)[0, 1] if i.std() else 1.0
        energy = math.hypot(*np.bincount(8 * i + j)) / i.size
        values = [
            np.mean((i - j) ** 2),
            np.mean(1 / (1 + (i - j) ** 2)),
            energy,
            correlation,
        ]
    names = ("contrast", "homogeneity", "energy", "correlation")
    return {f"texture_{name}": float(value) for name, value in zip(names, values)}


def _compute_image_features(pixels: np.ndarray) -> dict:
    height, width, _ = pixels.shape
    luminance = pixels @ [2125, 7154, 721] / 10_000
    hue, sat, val = rgb_to_hsv(pixels)
    background_bin = np.unravel_index(
        np.bincount(hue // 4 * 1024 + sat // 8 * 32 + val // 8).argmax(), (45, 32, 32)
    )
    bg_hue, bg_sat, bg_val = (
        int(index) * bin_width for index, bin_width in zip(background_bin, (4, 8, 8))
    )
    return (
        {
            "width": width,
            "height": height,
            "channels": 3,
            "aspect_ratio": width / height,
            "brightness_mean": float(luminance.mean()),
            "brightness_std": float(luminance.std()),
            "contrast": float(np.ptp(luminance)),
            **dict(
                zip(
                    ("red_mean", "green_mean", "blue_mean"),
                    pixels.mean(axis=(0, 1)).tolist(),
                )
            ),
            "bg_hue": bg_hue,
            "bg_sat": bg_sat,
            "bg_val": bg_val,
            "pct_vegetacao": 100 * _vegetation_share(hue, sat, val),
            "pct_area_construida": float(
                100 * np.mean((sat <= 35) & np.isin(bg_val - val, range(6, 56)))
            ),
        }
        | _compute_map_shares(pixels)
        | _compute_texture_features(pixels)
    )


@cache
def features(data_dir: str) -> dict[str, dict]:
    """Return file metadata and colour, coverage and texture features for each readable image, keyed by path."""
    sizes = {
        row["file_path"]: len(row["content"])
        for row in read_rows(data_dir, "map_images")
    }
    return {
        path: get_file_metadata(path, sizes[path])
        | {"readable": True, "format": "PNG", "mode": mode}
        | _compute_image_features(pixels)
        for path, (mode, pixels) in decoded(data_dir).items()
    }


def get_file_metadata(path: str, size_bytes: int) -> dict:
    name = path.split("/")[-1]
    return {
        "file_path": path,
        "file_name": name,
        "image_id": name.rsplit(".", 1)[0],
        "file_size_bytes": size_bytes,
    }


def edges(pixels: np.ndarray) -> tuple[set, set]:
    """Run Canny edge detection and return the (x, y) sets of strong edge pixels and of all edge pixels."""
    windows = np.lib.stride_tricks.sliding_window_view(
        np.pad(grey(pixels), 1, "edge"), (3, 3)
    )
    sobel_kernel = np.outer([1, 2, 1], [-1, 0, 1])
    gx = np.einsum("yxij,ij->xy", windows, sobel_kernel)
    gy = np.einsum("yxij,ji->xy", windows, sobel_kernel)
    magnitude = np.pad(abs(gx) + abs(gy), (0, 1))
    candidates = set()
    for x, y in np.argwhere(magnitude > 50).tolist():
        angle = math.degrees(math.atan2(abs(gy[x, y]), abs(gx[x, y])))
        dx, dy = (
            (1, 0)
            if angle < 22.5
            else (0, 1) if angle > 67.5 else (1 if gx[x, y] * gy[x, y] > 0 else -1, 1)
        )
        if (
            magnitude[x - dx, y - dy]
            < magnitude[x, y]
            >= magnitude[x + dx, y + dy] + abs(dx * dy)
        ):
            candidates.add((x, y))
    strong = {pixel for pixel in candidates if magnitude[pixel] > 150}
    visited, frontier = set(), strong
    while frontier:
        visited |= frontier
        neighbours = {
            (x + dx, y + dy)
            for x, y in frontier
            for dx, dy in product((-1, 0, 1), repeat=2)
        }
        frontier = (neighbours & candidates) - visited
    return strong, visited


def find_hough_peaks(points: set) -> list[dict]:
    x, y = np.array(list(points)).reshape(-1, 2).T
    cells = []
    for theta in range(180):
        rho = np.floor(
            x * math.cos(math.radians(theta))
            + y * math.sin(math.radians(theta))
            + 0.500000001
        )
        vote_counts = zip(*np.unique(rho, return_counts=True))
        cells += [
            (-int(votes), theta, int(rho_bin))
            for rho_bin, votes in vote_counts
            if votes >= 40
        ]
    cells.sort()
    return [
        {"theta": theta, "rho": rho, "votes": -negated_votes}
        for rank, (negated_votes, theta, rho) in enumerate(cells)
        if not any(
            abs(theta - other[1]) <= 12 and abs(rho - other[2]) <= 20
            for other in cells[:rank]
        )
    ]


def compute_line_features(
    segments: list[dict], width: int = 400, height: int = 300
) -> dict:
    """Compute line features from one image's segments, which must already be ordered."""
    unclustered, roads = [], []
    for segment in segments:
        x = segment["x1"]
        y = segment["y1"]
        dx = segment["x2"] - segment["x1"]
        dy = segment["y2"] - segment["y1"]
        angle = math.atan2(dy, dx) % math.pi
        unclustered.append(
            (
                math.degrees(angle),
                y * math.cos(angle) - x * math.sin(angle),
                x,
                y,
                dx,
                dy,
            )
        )
    while unclustered:
        angle, rho, *_ = unclustered[0]
        parallel = [
            line
            for line in unclustered
            if abs(math.remainder(line[0] - angle, 180)) <= 12
        ]
        cluster = [line for line in parallel if abs(line[1] - rho) <= 20 + 1e-9]
        roads.append(max(cluster, key=lambda line: line[4] ** 2 + line[5] ** 2))
        unclustered = [line for line in unclustered if line not in cluster]
    intersection_count = 0
    for (angle, _, x, y, dx, dy), (other_angle, _, u, v, du, dv) in combinations(
        roads, 2
    ):
        if abs(math.remainder(angle - other_angle, 180)) >= 25 and dx * dv != dy * du:
            t = Fraction((u - x) * dv - (v - y) * du, dx * dv - dy * du)
            intersection_count += 0 <= x + t * dx <= width and 0 <= y + t * dy <= height
    angles = [road[0] for road in roads] or [0.0]
    return {
        "line_count": len(roads),
        "line_angle_mean": statistics.fmean(angles),
        "line_angle_std": statistics.pstdev(angles),
        "line_intersection_count": intersection_count,
    }


def with_risk_attributes(row: dict) -> dict:
    road_types = {
        "urbana_com_edificacoes": row["pct_area_construida"] >= 12,
        "urbana_com_cruzamento": row["line_intersection_count"] > 0,
        "aberta_rural_arborizada": row["pct_vegetacao"] >= 30,
        "via_simples": True,
    }
    return row | {
        "possui_cruzamento": road_types["urbana_com_cruzamento"],
        "curva_via": row["line_angle_std"] >= 20,
        "tipo_via": max(road_types, key=road_types.get),
        "low_light_flag": row["brightness_mean"] < 90,
    }
