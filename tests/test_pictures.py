"""Image features match a per-pixel reference implementation, and the detectors find shapes in synthetic images."""

import math
from collections import Counter, defaultdict
from unittest.mock import Mock

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from incident_lake.jobs.location_attributes import build_location_attributes
from incident_lake.kernels import edges, hough, png
from incident_lake.operators import lines
from incident_lake.operators.pictures import with_basic_features
from incident_lake.plans import pictures as queries
from incident_lake.plans import pictures_sql
from incident_lake.plans.incidents_sql import SEVERITY_LABELS
from incident_lake.sources.tables import read_table
from incident_lake.sources.versions import Output
from tests.by_hand import files, pictures
from tests.by_hand.learning import get_incident_images
from tests.helpers import (
    assert_rows,
    collect_rows,
    encode_png,
    read_rows,
    run_sql,
    write_tables,
)


@settings(deadline=None, database=None)
@given(
    arrays(
        np.uint8, st.tuples(st.integers(1, 9), st.integers(1, 9), st.integers(1, 4))
    ),
    st.lists(st.integers(0, 4), min_size=1, max_size=5),
)
def test_png_round_trips_with_any_filters(pixels, filters):
    mode, planes = png.decode(encode_png(pixels, filters))
    assert len(mode) == pixels.shape[2]
    assert np.array_equal(
        planes.transpose(1, 2, 0),
        pixels[..., [0, 1, 2] if len(mode) > 2 else [0, 0, 0]],
    )


def test_truncated_or_corrupt_files_are_unreadable():
    # Synthetic corruption: truncate at every offset, and flip a bit in each byte in turn.
    content = encode_png(np.arange(12).reshape(3, 4))
    assert all(png.decode(content[:length]) is None for length in range(len(content)))
    corrupted = (
        content[:i] + bytes([byte ^ 1]) + content[i + 1 :]
        for i, byte in enumerate(content)
    )
    assert not any(map(png.decode, corrupted))
    assert png.decode(encode_png(np.array([[0, 2]]), palette=np.zeros((2, 3)))) is None


def test_metadata(spark, data_dir):
    unreadable = {"readable": False} | dict.fromkeys(
        ("format", "width", "height", "mode")
    )
    expected = [
        pictures.get_file_metadata(row["file_path"], len(row["content"]))
        | pictures.features(data_dir).get(row["file_path"], unreadable)
        for row in read_rows(data_dir, "map_images")
    ]
    assert_rows(queries.image_metadata(spark, data_dir), expected)


@pytest.mark.parametrize(
    "query",
    [
        queries.image_basic_features,
        queries.colour_segmentation,
        queries.road_vegetation_shares,
        queries.texture_features,
    ],
)
def test_features(spark, data_dir, query):
    assert_rows(query(spark, data_dir), pictures.features(data_dir).values())


def test_solid_colour_has_zero_std_and_contrast(spark, awkward_dir):
    solid_rows = (
        queries.image_basic_features(spark, awkward_dir)
        .filter("file_path rlike 'green|flat'")
        .collect()
    )
    assert {(row.brightness_std, row.contrast) for row in solid_rows} == {(0, 0)}


def test_colour_table(spark, data_dir):
    result_df = queries.image_colour_table(spark, data_dir)
    expected = []
    for path, (_, pixels) in pictures.decoded(data_dir).items():
        _, first_indices, counts = np.unique(
            pixels @ [1 << 16, 1 << 8, 1], return_index=True, return_counts=True
        )
        colours, (y, x) = pixels.reshape(-1, 3)[first_indices], np.divmod(
            first_indices, pixels.shape[1]
        )
        table = np.column_stack(
            [
                colours,
                counts,
                x,
                y,
                pictures.grey(colours),
                *pictures.rgb_to_hsv(colours),
            ]
        )
        expected += [
            dict(zip(result_df.columns, (path, *row))) for row in table.tolist()
        ]
    assert_rows(result_df, expected)


def test_edge_counts_and_hough_peaks(spark, data_dir):
    expected_counts, expected_peaks = [], []
    for path, (_, pixels) in pictures.decoded(data_dir).items():
        strong_edges, traced_edges = pictures.edges(pixels)
        density = len(traced_edges) / pixels[..., 0].size
        counts = {"strong_count": len(strong_edges), "edge_count": len(traced_edges)}
        expected_counts.append(counts | {"file_path": path, "edge_density": density})
        expected_peaks += [
            peak | {"file_path": path}
            for peak in pictures.find_hough_peaks(traced_edges)
        ]
    assert_rows(queries.edge_tracing(spark, data_dir), expected_counts)
    assert_rows(queries.line_vote_peaks(spark, data_dir), expected_peaks)


def test_hysteresis_traces_full_length_of_weak_edge():
    planes = np.zeros((3, 20, 900), np.uint8)
    planes[:, 10:] = 20
    assert edges.detect_edges(planes)[0].size == 0
    planes[:, 10:, :30] = np.arange(50, 20, -1)
    assert edges.detect_edges(planes)[0][0].max() == 899


def test_smoothing_keeps_one_thin_outline_and_removes_noise():
    y, x = np.indices((120, 120))
    disc = np.where(np.hypot(x - 60, y - 60) < 40, 200, 100)
    noise = np.random.default_rng(0).integers(-8, 9, (3, 120, 120))
    x, y = edges.detect_smoothed_edges(disc + noise)
    assert np.abs(np.hypot(x - 60, y - 60) - 40).max() < 1.5
    assert 4 * math.sqrt(2) * 40 <= len(x) <= 8 * 40
    assert edges.detect_smoothed_edges(np.full((3, 30, 30), 255)).size == 0


def test_smoothed_density_covers_every_readable_image(spark, data_dir):
    rows = queries.smoothed_edge_density(spark, data_dir).collect()
    assert sorted(row.file_path for row in rows) == sorted(pictures.decoded(data_dir))
    assert all(
        row.edge_density == row.edge_count / (row.width * row.height) for row in rows
    )


@pytest.mark.parametrize(
    ("columns", "expected"),
    [
        (range(39), []),
        (range(40), [(0, 39)]),
        ([*range(30), *range(45, 75)], [(0, 74)]),
        ([*range(30), *range(46, 76)], [(0, 29), (46, 75)]),
        ([*range(26), *range(50, 75)], [(0, 25)]),
    ],
)
def test_segments_respect_min_votes_min_length_and_max_gap(columns, expected):
    segments = hough.segments(np.array([(x, 7) for x in columns]).T)
    assert (
        sorted((min(x1, x2), max(x1, x2)) for x1, _, x2, *_ in segments.tolist())
        == expected
    )


@pytest.mark.parametrize("degrees", [0, 17.5, 45, 90, 133])
def test_synthetic_road_yields_one_segment_per_side(degrees):
    y, x = np.indices((200, 200)) - 100
    road_mask = (
        abs(y * math.cos(math.radians(degrees)) - x * math.sin(math.radians(degrees)))
        < 5
    )
    segments = hough.segments(
        edges.detect_edges(np.stack([np.where(road_mask, 60, 230)] * 3))[0]
    )
    assert len(segments) == 2
    for x1, y1, x2, y2, _ in segments:
        assert (
            abs(
                math.remainder(
                    math.degrees(math.atan2(y2 - y1, x2 - x1)) - degrees, 180
                )
            )
            < 2
        )
        assert math.hypot(x2 - x1, y2 - y1) > 150


def test_pruning_oversized_segment_groups_preserves_clusters(spark, awkward_dir):
    clusters_df = lines.cluster_segments(
        read_table(spark, awkward_dir, "line_segments"), strokes_per_group=40
    )
    assert_rows(
        clusters_df, run_sql(awkward_dir, pictures_sql.SEGMENT_CLUSTERS).to_pylist()
    )


def test_segments_ordered_by_road_are_pruned_in_few_passes(
    spark, tmp_path, monkeypatch
):
    endpoints = [
        (x + jitter % 3, 0, x + jitter // 3, 299)
        for x in range(0, 2_000, 50)
        for jitter in range(12)
    ]
    segments = [
        {
            "segment_id": segment_id,
            "image_id": "wide",
            **dict(zip(("x1", "y1", "x2", "y2"), coords)),
        }
        for segment_id, coords in enumerate(endpoints)
    ]
    input_dir = write_tables(tmp_path, line_segments=segments)
    top_spy = Mock(wraps=lines.top)
    monkeypatch.setattr(lines, "top", top_spy)
    clusters_df = lines.cluster_segments(
        read_table(spark, input_dir, "line_segments"), strokes_per_group=6
    )
    assert_rows(
        clusters_df, run_sql(input_dir, pictures_sql.SEGMENT_CLUSTERS).to_pylist()
    )
    assert 1 <= top_spy.call_count <= 3


def test_risk_attributes_and_severity_by_road_type(spark, data_dir):
    segments_by_image = defaultdict(list)
    for segment in sorted(
        read_rows(data_dir, "line_segments"), key=lambda row: row["segment_id"]
    ):
        segments_by_image[segment["image_id"]].append(segment)
    roads = {
        path: pictures.with_risk_attributes(
            row | pictures.compute_line_features(segments_by_image[row["image_id"]])
        )
        for path, row in pictures.features(data_dir).items()
    }
    assert_rows(queries.road_risk_attributes(spark, data_dir), roads.values())

    incident_images = get_incident_images(data_dir)
    groups = defaultdict(list)
    for row in run_sql(data_dir, SEVERITY_LABELS).to_pylist():
        road = roads.get(
            incident_images[row["source_row"]]["image_path"],
            {"tipo_via": "sem_imagem", "curva_via": False},
        )
        groups[road["tipo_via"], road["curva_via"]].append(
            (row["label"], road.get("file_path"))
        )
    expected = [
        {
            "tipo_via": road_type,
            "curva_via": is_curved,
            "row_count": len(labels),
            "victim_rows": sum(labels),
            "victim_share": sum(labels) / len(labels),
            "pictures": len(set(paths) - {None}),
        }
        for (road_type, is_curved), (labels, paths) in (
            (key, zip(*rows)) for key, rows in groups.items()
        )
    ]
    assert_rows(queries.severity_by_road_type(spark, data_dir), expected)


def test_image_and_location_attributes(spark, data_dir, tmp_path):
    unique_locations = {}
    for location in sorted(
        files.parse_location_files(read_rows(data_dir, "location_files"))[0],
        key=lambda row: row["file_id"],
    ):
        if None not in (location["lat"], location["lon"]):
            unique_locations.setdefault((location["lat"], location["lon"]), location)
    edge_stats = {
        row["file_path"]: row
        for row in collect_rows(queries.smoothed_edge_density(spark, data_dir))
    }
    segments = collect_rows(
        queries.road_segment_detection(spark, data_dir).orderBy("segment_no")
    )
    attributes_by_path = {}
    for path, features in pictures.features(data_dir).items():
        image_segments = [
            segment for segment in segments if segment["file_path"] == path
        ]
        line_features = pictures.compute_line_features(
            image_segments, features["width"], features["height"]
        )
        attributes_by_path[path] = pictures.with_risk_attributes(
            features | edge_stats[path] | line_features
        )
    assert_rows(
        queries.picture_attributes(spark, data_dir), attributes_by_path.values()
    )

    location_paths = (
        (location, f"image_lab/raw/{location['id']}.png")
        for location in unique_locations.values()
    )
    expected = [
        location | attributes_by_path[path]
        for location, path in location_paths
        if path in attributes_by_path
    ]
    result_df = queries.location_attribute_dataset(spark, data_dir, str(tmp_path))
    assert_rows(result_df, expected)
    stored_df = Output(spark, f"{tmp_path}/attributes").read()
    csv_df = spark.read.csv(
        Output(spark, f"{tmp_path}/attributes_csv").current(),
        stored_df.schema,
        header=True,
    )
    assert stored_df.columns == [
        *result_df.columns,
        "metadata_extracted_at",
        "features_extracted_at",
    ]
    assert_rows(csv_df.select(*result_df.columns), expected)
    assert Output(spark, f"{tmp_path}/skipped_locations").read().count() == len(
        unique_locations
    ) - len(expected)


def test_batches_process_each_location_once(spark, awkward_dir, tmp_path):
    inputs = (
        read_table(spark, awkward_dir, "location_files"),
        read_table(spark, awkward_dir, "map_images"),
    )
    outcomes = Counter()
    for start, size in ((0, 4), (4, None)):
        outcomes.update(
            row.image_id
            for row in build_location_attributes(
                *inputs, str(tmp_path), start, size
            ).collect()
        )
        outcomes.update(
            row.reason
            for row in Output(spark, f"{tmp_path}/skipped_locations").read().collect()
        )
    assert outcomes == {
        "roads": 2,
        "green": 1,
        "flat": 2,
        "NO_ID": 1,
        "ABSENT": 2,
        "UNREADABLE": 1,
    }
