"""Test archive validation against a reference implementation, and landing area contents against the manifest."""

import hashlib
import io

import pyarrow as pa
import pytest
from incident_lake.jobs.landing import land_archives, land_files
from incident_lake.plans import files as queries
from incident_lake.sources.object_store import LandingArea, put_objects
from tests import awkward
from tests.by_hand import files
from tests.helpers import (
    to_arrow_table,
    assert_rows,
    at,
    collect_rows,
    read_all_files,
    read_rows,
)


def test_lists_archive_members(spark, data_dir):
    expected = [
        download
        | {
            "member_no": member_no,
            "member_path": entry.filename,
            "size_bytes": entry.file_size,
            "is_csv": entry.filename.lower().endswith(".csv"),
        }
        for download in read_rows(data_dir, "downloads")
        for member_no, entry in enumerate(files.members(download["content"]) or [], 1)
    ]
    assert_rows(queries.archive_members(spark, data_dir), expected)


def test_selects_archive_member(spark, data_dir):
    expected = map(files.member_choice, read_rows(data_dir, "downloads"))
    assert_rows(queries.archive_member_choice(spark, data_dir), expected)


def test_archive_csvs_land_byte_for_byte(spark, data_dir, tmp_path):
    expected = files.landed_archives(read_rows(data_dir, "downloads"))
    assert_rows(queries.land_archive_csvs(spark, data_dir, str(tmp_path)), expected)
    expected_objects = {
        row["object_key"]: row["data"] for row in expected if row["status"] == "LANDED"
    }
    assert read_all_files(tmp_path / "landing") == expected_objects


def test_edge_case_downloads_cover_every_status():
    assert {row["status"] for row in files.landed_archives(awkward.downloads())} == {
        "BAD_NAME",
        "EMPTY_FILE",
        "NOT_ZIP",
        "NO_CSV",
        "NOT_FOUND",
        "AMBIGUOUS",
        "EMPTY_CSV",
        "TOO_LARGE",
        "DAMAGED",
        "HTML",
        "REPLACED",
        "LANDED",
    }


def test_rerun_rewrites_corrupted_objects_and_skips_intact_objects(
    spark, awkward_dir, tmp_path
):
    output_dir = tmp_path / "with space"
    contents = {
        row["download_id"]: row["content"]
        for row in read_rows(awkward_dir, "downloads")
    }
    initial_manifest = collect_rows(
        queries.land_raw_files(spark, awkward_dir, str(output_dir))
    )
    expected = {
        row["object_key"]: contents[row["download_id"]]
        for row in initial_manifest
        if row["status"] == "LANDED"
    }
    assert read_all_files(output_dir / "landing") == expected

    corrupted_path, intact_path = (
        output_dir / "landing" / key for key in list(expected)[:2]
    )
    corrupted_path.write_bytes(corrupted_path.read_bytes()[::-1])
    original_mtime = intact_path.stat().st_mtime_ns
    assert_rows(
        queries.land_raw_files(spark, awkward_dir, str(output_dir)), initial_manifest
    )
    assert read_all_files(output_dir / "landing") == expected
    assert intact_path.stat().st_mtime_ns == original_mtime


def test_prefix_and_size_limit_are_configurable(spark, tmp_path):
    downloads_df = spark.createDataFrame(
        to_arrow_table("downloads", awkward.downloads())
    )
    manifest = collect_rows(
        land_archives(
            downloads_df, str(tmp_path / "landing"), prefix="/in/", size_limit=60
        )
    )
    assert set(read_all_files(tmp_path / "landing")) == {
        "in/c.csv",
        "in/relatório #1 100%.csv",
    }
    assert sum(row["status"] == "TOO_LARGE" for row in manifest) == 6


def test_files_with_invalid_names_land_under_manifest_object_key(spark, tmp_path):
    names = ["..", "folder/", "n" * 300, "kept.gz"]
    rows = [
        {
            "download_id": download_id,
            "file_name": name,
            "downloaded_at": at(0),
            "content": b"%d" % download_id,
        }
        for download_id, name in enumerate(names)
    ]
    manifest_df = land_files(
        spark.createDataFrame(to_arrow_table("downloads", rows)),
        str(tmp_path / "landing"),
        prefix="",
    )
    assert read_all_files(tmp_path / "landing") == {
        row.object_key: b"%d" % row.download_id for row in manifest_df.collect()
    }
    assert len(read_all_files(tmp_path)) == 4


def test_interrupted_write_preserves_existing_object(spark, tmp_path):
    class FailingStream(io.BytesIO):
        def read(self, size):
            if self.tell():
                raise OSError("connection lost")
            return super().read(2)

    landing_area = LandingArea(spark, str(tmp_path / "landing"))
    landing_area.put("a.csv", io.BytesIO(b"old"))
    with pytest.raises(OSError, match="connection lost"):
        landing_area.put("a.csv", FailingStream(b"newer"))
    assert read_all_files(tmp_path / "landing") == {"a.csv": b"old"}


def test_object_size_mismatch_fails_job(spark, tmp_path):
    objects_df = spark.createDataFrame(
        [("a.csv", 9, "", b"short")], ["object_key", "size_bytes", "sha256", "content"]
    )
    with pytest.raises(OSError, match="wrong size, such as a.csv"):
        put_objects(objects_df, LandingArea(spark, str(tmp_path / "landing")))
