"""Test CSV ingestion and the warehouse layers against a reference parser."""

import re

import pyarrow.parquet as pq
import pytest

from incident_lake import cli
from incident_lake.functions.text import MISSING_MARKERS
from incident_lake.jobs import warehouse
from incident_lake.operators.deliveries import (
    RAW_COLUMNS,
    build_coordinate_locators,
    with_dialect,
)
from incident_lake.plans import files as queries
from incident_lake.plans.incidents_sql import INCIDENT_FEATURES
from incident_lake.sources.tables import read_table
from incident_lake.sources.versions import Output
from tests.by_hand import files
from tests.helpers import assert_rows, read_rows, run_sql, write_tables


def _expected_raw_incidents(data_dir):
    return files.parse_incident_files(
        read_rows(data_dir, "incident_files"), RAW_COLUMNS
    )


def _expected_typed_incidents(data_dir):
    return [
        {
            name: None if value in MISSING_MARKERS else value
            for name, value in row.items()
        }
        | {
            "id": (
                int(row["id"]) if re.fullmatch("[0-9]{1,18}", row["id"] or "") else None
            )
        }
        for row in _expected_raw_incidents(data_dir)[0]
    ]


def test_detects_csv_dialects(spark, data_dir):
    expected = [
        file | files.detect_dialect(file["content"])
        for file in read_rows(data_dir, "location_files")
    ]
    assert_rows(queries.csv_dialect_detection(spark, data_dir), expected)


def test_encoding_detection_accepts_truncated_but_not_invalid_utf8_at_sample_boundary(
    spark,
):
    # Synthetic UTF-8 byte sequences, deliberately truncated or invalid.
    valid_prefixes = [
        character.encode()[:num_bytes]
        for character in "éࠀ퟿\U00010000\U0010ffff"
        for num_bytes in (1, 2, 3)
    ]
    invalid_prefixes = [
        b"\x80",
        b"\xc0",
        b"\xe0\x80",
        b"\xed\xa0",
        b"\xf4\x90",
        b"\xf5",
    ]
    rows = [
        (tail in valid_prefixes, b"x" * (65_536 - len(tail)) + tail + b"\xff")
        for tail in valid_prefixes + invalid_prefixes
    ]
    encodings_df = with_dialect(
        spark.createDataFrame(rows, "sound boolean, content binary")
    ).select("sound", "encoding")
    assert set(encodings_df.collect()) == {(True, "utf-8-sig"), (False, "latin-1")}


def test_configured_delimiter_and_column_names_take_precedence(spark):
    files_df = spark.createDataFrame([(b"a;b;c",)], "content binary")
    assert with_dialect(files_df, r"\t").first().delimiter == "\t"
    with pytest.raises(ValueError, match="one character"):
        with_dialect(files_df, ";;")
    locate_latitude = build_coordinate_locators(latitude="Coord. Y")["latitude"]
    assert (
        locate_latitude(["lat", "coord_y"]),
        locate_latitude(["lat", "y"]),
        locate_latitude(["y"]),
    ) == (1, 0, None)


def test_resolves_coordinate_headers(spark, data_dir):
    expected = []
    for file in read_rows(data_dir, "location_files"):
        if header := files.parse_csv_bytes(file["content"])[0]:
            names = [
                None if index is None else header[index]
                for index in files.find_coordinate_columns(header)
            ]
            expected.append(
                file
                | {
                    "latitude_column": names[0],
                    "longitude_column": names[1],
                    "resolved": all(names),
                }
            )
    assert_rows(queries.coordinate_header_resolution(spark, data_dir), expected)


def test_incident_scan_and_rejections_match_reference(spark, data_dir):
    assert_rows(
        queries.incident_csv_scan(spark, data_dir), _expected_typed_incidents(data_dir)
    )
    assert_rows(
        queries.incident_file_rejections(spark, data_dir),
        _expected_raw_incidents(data_dir)[1],
    )


def test_bare_carriage_return_is_preserved_in_field(spark, tmp_path):
    content = b'id;uf;br;km\r\n1;SP;a\rb;5\n2;"\r";\r;6\r\r\n'
    input_dir = write_tables(
        tmp_path, incident_files=[{"file_id": 1, "content": content}]
    )
    result_df = queries.incident_csv_scan(spark, input_dir).select(
        "record_no", "id", "uf", "br", "km"
    )
    assert sorted(result_df.collect()) == [
        (1, 1, "SP", "a\rb", "5"),
        (2, 2, "\r", "\r", "6\r"),
    ]


def test_header_detection_skips_bom_and_empty_lines_in_any_encoding(spark, tmp_path):
    # The first file is deliberately corrupted: a Latin-1 byte follows a UTF-8 byte-order mark.
    contents = [
        b"\xef\xbb\xbfid;lat;lon\n\xe9;1;2\n",
        b"\nid,lat,lon\nb,1,2",
        b"\xef\xbb\xbf\r\n\nid|lat|lon\nc|1|2",
        b'"a;b;c;d;\nnote",id,lat,lon\n,d,1,2\n',
    ]
    input_dir = write_tables(
        tmp_path,
        location_files=[
            {"file_id": n, "content": data} for n, data in enumerate(contents)
        ],
    )
    assert sorted(
        queries.csv_dialect_detection(spark, input_dir).drop("status").collect()
    ) == [
        (0, "latin-1", ";"),
        (1, "utf-8-sig", ","),
        (2, "utf-8-sig", "|"),
        (3, "utf-8-sig", ","),
    ]
    assert sorted(queries.location_file_scan(spark, input_dir).collect()) == [
        (n, 1, "ébcd"[n], 1, 2) for n in range(4)
    ]
    assert (
        queries.coordinate_header_resolution(spark, input_dir)
        .filter("resolved")
        .count()
        == 4
    )


def test_location_scan_and_rejections_match_reference(spark, data_dir, tmp_path):
    locations, rejections = files.parse_location_files(
        read_rows(data_dir, "location_files")
    )
    assert_rows(queries.location_file_scan(spark, data_dir, str(tmp_path)), locations)
    assert_rows(Output(spark, f"{tmp_path}/rejected_files").read(), rejections)
    assert_rows(queries.location_file_rejections(spark, data_dir), rejections)


def test_staging_view_shows_the_latest_load(spark, tiny_dir, data_dir, tmp_path):
    queries.warehouse_staging_load(spark, tiny_dir, str(tmp_path))
    records, rejections = _expected_raw_incidents(data_dir)
    assert_rows(queries.warehouse_staging_load(spark, data_dir, str(tmp_path)), records)
    assert_rows(spark.table(warehouse.RAW_TABLE), records)
    assert_rows(spark.table(warehouse.REJECTIONS_TABLE), rejections)


def test_feature_mart_matches_reference_sql(spark, data_dir, tmp_path):
    typed_rows = [
        row | {"source_row": i}
        for i, row in enumerate(_expected_typed_incidents(data_dir))
    ]
    features = run_sql(
        write_tables(tmp_path / "typed", incidents=typed_rows), INCIDENT_FEATURES
    ).to_pylist()
    for _ in range(2):
        mart_df = queries.incident_feature_mart(
            spark, data_dir, str(tmp_path / "it's here")
        )
    assert_rows(mart_df, [typed_rows[row["source_row"]] | row for row in features])

    table_names = (
        warehouse.RAW_TABLE,
        warehouse.STAGING_VIEW,
        warehouse.TYPED_VIEW,
        warehouse.MART_TABLE,
    )
    assert [spark.catalog.getTable(name).tableType for name in table_names] == [
        "EXTERNAL",
        "VIEW",
        "VIEW",
        "EXTERNAL",
    ]
    schemas_df = Output(spark, f"{tmp_path}/it's here/schemas").read()
    assert {row.namespace for row in schemas_df.collect()} >= {
        "raw",
        "staging",
        "mart",
        "ml",
    }


@pytest.mark.parametrize("table", ["downloads", "map_images"])
def test_reimporting_directory_appends_only_new_files(spark, tmp_path, capsys, table):
    (tmp_path / "inbox").mkdir()
    for names in ("ab", "c", ""):
        for name in names:
            (tmp_path / "inbox" / name).write_text(name)
        cli.main(["import", table, str(tmp_path / "inbox"), str(tmp_path)])
        assert f"{table}: {len(names)} rows added" in capsys.readouterr().out
    assert sorted(
        row.content for row in read_table(spark, str(tmp_path), table).collect()
    ) == [b"a", b"b", b"c"]


def test_imported_files_are_stored_in_id_order(spark, tmp_path):
    (tmp_path / "inbox").mkdir()
    for i in range(60):
        (tmp_path / "inbox" / f"{i}.zip").touch()
    cli.main(["import", "downloads", str(tmp_path / "inbox"), str(tmp_path)])
    part_files = sorted((tmp_path / "downloads.parquet").glob("part-*"))
    ids = [
        download_id
        for path in part_files
        for download_id in pq.read_table(path)["download_id"].to_pylist()
    ]
    assert len(ids) == 60 and ids == sorted(ids)
