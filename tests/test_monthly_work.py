"""Tests for the monthly workflow: ingest an export, claim requests, fetch images and prepare them as model input."""

import hashlib
import re
from functools import partial
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import col, udf, when

from incident_lake import cli
from incident_lake.functions.text import MISSING_MARKERS
from incident_lake.jobs.fetching import StoredLedger, fetch_and_store
from incident_lake.operators.deliveries import RAW_COLUMNS, parse_incident_records
from incident_lake.operators.ledger import LEDGER_COLUMNS, recover
from incident_lake.operators.skew import joined_in_place
from incident_lake.plans import ledger, ledger_sql, pictures, places_sql
from incident_lake.plans.inputs import AS_OF, DEFAULT_FETCH_POLICY, open_ledger
from incident_lake.sources.tables import read_table
from incident_lake.sources.versions import Output
from tests import awkward
from tests.helpers import (
    assert_rows,
    at,
    collect_rows,
    read_all_files,
    encode_png,
    read_rows,
    run_sql,
    write_tables,
)


def test_claims_are_persisted_and_recoverable(spark, data_dir, tmp_path):
    manifest = run_sql(data_dir, ledger_sql.REQUEST_MANIFEST).to_pylist()
    seq_by_key = {
        row["request_key"]: row["seq"] for row in manifest if row["run_no"] == 1
    }
    expected = []
    for row in run_sql(data_dir, ledger_sql.LEDGER_RECOVERY).to_pylist():
        if row["request_key"] in seq_by_key:
            row |= {
                "status": "PROCESSING",
                "attempts": row["attempts"] + 1,
                "error": None,
                "updated_at": AS_OF,
            }
        expected.append(
            row
            | {
                "claim_seq": seq_by_key.get(row["request_key"]),
                "recovered": row["request_key"] in seq_by_key,
            }
        )
    assert_rows(ledger.ledger_claim(spark, data_dir, str(tmp_path)), expected)
    assert_rows(
        ledger.ledger_recovery(spark, data_dir, str(tmp_path)).drop("status"), expected
    )


def test_settlement_matches_fetch_run_outcomes(spark, awkward_dir, tmp_path):
    claimed = (
        ledger.ledger_claim(spark, awkward_dir, str(tmp_path))
        .filter("claim_seq is not null")
        .collect()
    )
    logged_attempts = {
        (row["request_key"], row["attempt"])
        for row in read_rows(awkward_dir, "fetch_responses")
    }
    ledger_rows = collect_rows(
        ledger.ledger_settlement(spark, awkward_dir, str(tmp_path))
    )
    settled = {row["request_key"]: row for row in ledger_rows}
    for row in claimed:
        assert (settled[row.request_key]["status"] != "PROCESSING") == (
            (row.request_key, row.attempts) in logged_attempts
        )
    fetch_run_rows = run_sql(awkward_dir, ledger_sql.LEDGER_FETCH_RUN).to_pylist()
    assert all(
        settled[row["request_key"]] == row
        for row in fetch_run_rows
        if row["status"] == "UPLOADED"
    )


def test_claims_persist_after_fetch_run_crashes(
    spark, awkward_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        "incident_lake.operators.fetching.run_attempts", lambda *_: 1 / 0
    )
    with pytest.raises(ZeroDivisionError):
        ledger.ledger_fetch_run(spark, awkward_dir, str(tmp_path))
    assert_rows(
        StoredLedger(spark, str(tmp_path)).read(),
        collect_rows(ledger.ledger_claim(spark, awkward_dir)),
    )


def test_images_are_stored_before_ledger_is_updated(
    spark, awkward_dir, tmp_path, monkeypatch
):
    body_col = col("response_id").cast("string").cast("binary")
    responses_df = read_table(spark, awkward_dir, "fetch_responses").withColumn(
        "body", body_col
    )
    request_ledger = open_ledger(spark, awkward_dir, str(tmp_path))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr("incident_lake.jobs.fetching.put_objects", lambda *_: 1 / 0)
        fetch_and_store(request_ledger, responses_df, str(tmp_path))
    assert_rows(request_ledger.read(), read_rows(awkward_dir, "request_ledger"))

    stored_df = fetch_and_store(request_ledger, responses_df, str(tmp_path))
    drained = run_sql(awkward_dir, ledger_sql.LEDGER_DRAIN).to_pylist()
    uploaded = [row for row in drained if row["status"] == "UPLOADED" and row["tries"]]
    assert_rows(stored_df.select("request_key", "attempts", "object_key"), uploaded)
    assert_rows(
        Output(spark, f"{tmp_path}/pictures/base").read(), collect_rows(stored_df)
    )
    assert fetch_and_store(request_ledger, responses_df, str(tmp_path)).isEmpty()
    assert read_all_files(tmp_path / "store") == {
        row.object_key: b"%d" % row.response_id for row in stored_df.collect()
    }


def test_response_bodies_are_read_at_most_once(spark, awkward_dir, tmp_path):
    log_df = read_table(spark, awkward_dir, "fetch_responses")
    read_count = spark.sparkContext.accumulator(0)

    @udf("binary")
    def read_body(response_id):
        read_count.add(1)
        return b"%d" % response_id

    responses_df = log_df.withColumn("body", read_body("response_id"))
    assert fetch_and_store(
        open_ledger(spark, awkward_dir, str(tmp_path)), responses_df, str(tmp_path)
    ).collect()
    assert 0 < read_count.value <= log_df.count()


@pytest.mark.parametrize("rows_per_part", [2, 100])
def test_metadata_matches_stored_objects_with_nulls_and_duplicates(
    spark, tmp_path, monkeypatch, rows_per_part
):
    monkeypatch.setattr(
        "incident_lake.jobs.fetching.joined_in_place",
        partial(joined_in_place, rows=rows_per_part),
    )
    queue = [awkward.make_request(coordinate) for coordinate in awkward.COORDINATES[:4]]
    keys = [row["request_key"] for row in queue]
    # Synthetic responses: a duplicate, a null body, a null response ID and a null request key.
    responses = [
        {
            "response_id": response_id,
            "request_key": key,
            "attempt": 1,
            "http_status": 200,
            "content_type": "image/png",
        }
        for response_id, key in [
            (1, keys[0]),
            (1, keys[0]),
            (2, keys[1]),
            (3, keys[2]),
            (None, keys[3]),
            (4, None),
        ]
    ]
    input_dir = write_tables(
        tmp_path / "inputs", request_ledger=queue, fetch_responses=responses
    )
    responses_df = read_table(spark, input_dir, "fetch_responses").withColumn(
        "body", when(col("response_id") != 2, b"map")
    )
    stored_df = fetch_and_store(
        open_ledger(spark, input_dir, str(tmp_path)), responses_df, str(tmp_path)
    )
    bodies = {1: b"map", 2: b"", 3: b"map"}
    expected = [
        (response_id, len(body), hashlib.sha256(body).hexdigest())
        for response_id, body in bodies.items()
    ]
    assert (
        sorted(stored_df.select("response_id", "size_bytes", "sha256").collect())
        == expected
    )
    assert read_all_files(tmp_path / "store") == {
        row.object_key: bodies[row.response_id] for row in stored_df.collect()
    }


def test_incidents_are_linked_only_to_intact_images(spark, data_dir, tmp_path):
    findings = run_sql(data_dir, ledger_sql.LEDGER_STORE_RECONCILIATION).to_pylist()
    intact_keys = {row["request_key"] for row in findings if row["finding"] == "OK"}
    object_keys = {
        row["coordinate_key"]: row["object_key"]
        for row in read_rows(data_dir, "request_ledger")
        if row["request_key"] in intact_keys
        and row["render_signature"] == DEFAULT_FETCH_POLICY.rendering.signature
    }
    normalized = run_sql(data_dir, places_sql.COORDINATE_NORMALIZATION).to_pylist()
    coordinate_keys = {row["source_row"]: row["coordinate_key"] for row in normalized}
    expected = []
    for row in read_rows(data_dir, "incidents"):
        key = coordinate_keys[row["source_row"]]
        path = row["caminho_imagem"]
        source = "OWN"
        if path is None or path in MISSING_MARKERS or not path.strip():
            path = object_keys.get(key)
            source = "LEDGER" if key in object_keys else "NONE"
        expected.append(
            row | {"coordinate_key": key, "link_source": source, "caminho_imagem": path}
        )
    assert_rows(ledger.incident_picture_links(spark, data_dir, str(tmp_path)), expected)
    assert_rows(Output(spark, f"{tmp_path}/linked_incidents").read(), expected)


def test_cli_ingests_two_exports_with_custom_zoom_and_reads_jpeg(spark, tmp_path):
    tables_dir = str(tmp_path / "tables")
    output_dir = str(tmp_path / "output")

    def run_query(query, *options):
        cli.main(
            [query, tables_dir, "--output-dir", output_dir, "--zoom", "15", *options]
        )
        return Output(spark, f"{output_dir}/results/{query}").read()

    for export_no, text in enumerate(
        ["id;y;longitude\n1;1;2\n2;3;4\n", "id;y;longitude\n3;5;6\n4;3;4\n"], start=1
    ):
        (tmp_path / "export.csv").write_text(text)
        cli.main(
            [
                "import",
                "incidents",
                str(tmp_path / "export.csv"),
                tables_dir,
                "--latitude-column",
                "y",
            ]
        )
        merged_df = run_query(
            "ledger_merge", "--export-no", str(export_no), "--decimal-places", "0"
        )
    incidents_df = read_table(spark, tables_dir, "incidents").select(
        "source_row", "export_no", "id"
    )
    assert sorted(incidents_df.collect()) == [
        (2, 1, 1),
        (3, 1, 2),
        (4, 2, 3),
        (5, 2, 4),
    ]
    assert dict(
        merged_df.select("coordinate_key", "present_in_current_csv").collect()
    ) == {"1,2": 0, "3,4": 1, "5,6": 1}
    (claimed,) = (
        run_query("ledger_claim", "--run-size", "1")
        .filter("status = 'PROCESSING'")
        .collect()
    )
    assert claimed.coordinate_key == "3,4" and "zoom=15.00" in claimed.render_signature
    assert run_query("ledger_recovery").filter("recovered").select(
        "status", "attempts"
    ).collect() == [("PENDING", 1)]
    assert (
        run_query("ledger_claim", "--run-size", "0")
        .filter("status = 'PROCESSING'")
        .count()
        == 2
    )

    (tmp_path / "maps").mkdir()
    (tmp_path / "maps" / "a.png").write_bytes(encode_png(awkward.make_street_map()))
    image_io = spark._jvm.javax.imageio.ImageIO
    java_file = spark._jvm.java.io.File
    image_io.write(
        image_io.read(java_file(f"{tmp_path}/maps/a.png")),
        "jpg",
        java_file(f"{tmp_path}/maps/a.jpg"),
    )
    cli.main(["import", "map_images", str(tmp_path / "maps"), tables_dir])
    jpeg_row, png_row = sorted(
        pictures.road_vegetation_shares(spark, tables_dir).collect()
    )
    assert jpeg_row.file_path == "a.jpg" and jpeg_row[1:] == pytest.approx(
        png_row[1:], abs=0.03
    )
