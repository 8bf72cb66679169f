"""Streaming results match batch results regardless of micro-batch boundaries, even when a micro-batch is replayed."""

import random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from incident_lake.operators.deliveries import RAW_COLUMNS
from incident_lake.plans import ledger, streams, streams_sql
from incident_lake.sources.tables import SCHEMAS, empty_frame
from incident_lake.streaming.sinks import BatchTable
from tests.by_hand import files, pictures
from tests.helpers import (
    to_arrow_table,
    assert_rows,
    collect_rows,
    read_all_files,
    read_rows,
    run_sql,
    write_tables,
)


def _expected_landed_archives(data_dir):
    return [
        row
        for row in files.landed_archives(read_rows(data_dir, "downloads"))
        if row["status"] == "LANDED"
    ]


def _expected_raw_records(data_dir):
    return files.parse_incident_files(
        read_rows(data_dir, "incident_files"), RAW_COLUMNS
    )[0]


def _expected_image_features(data_dir):
    unreadable = {"readable": False, "prop_via_principal": 0.0, "prop_vegetacao": 0.0}
    unreadable |= dict.fromkeys(
        ("brightness_mean", "pct_area_construida", "pct_vegetacao")
    )
    features_by_path = pictures.features(data_dir)
    return [
        features_by_path.get(row["file_path"], row | unreadable)
        for row in read_rows(data_dir, "map_images")
    ]


def _expected_from_sql(sql):
    return lambda data_dir: run_sql(data_dir, sql).to_pylist()


FILE_STREAMS = [
    (streams.stream_archive_landing, "downloads", _expected_landed_archives),
    (streams.stream_incident_file_load, "incident_files", _expected_raw_records),
    (streams.stream_image_features, "map_images", _expected_image_features),
]
RECORD_STREAMS = [
    (
        streams.stream_ledger_merge,
        "incidents",
        _expected_from_sql(streams_sql.STREAM_LEDGER_MERGE),
    ),
    (
        streams.stream_coordinate_dedupe,
        "incidents",
        _expected_from_sql(streams_sql.STREAM_COORDINATE_DEDUPE),
    ),
    (
        streams.stream_incident_scoring,
        "incidents",
        _expected_from_sql(streams_sql.STREAM_INCIDENT_SCORING),
    ),
    (
        streams.stream_fetch_outcomes,
        "fetch_responses",
        _expected_from_sql(streams_sql.STREAM_FETCH_OUTCOMES),
    ),
    (
        streams.stream_request_rate,
        "fetch_responses",
        _expected_from_sql(streams_sql.STREAM_REQUEST_RATE),
    ),
]


def _simulate_file_arrivals(source_dir, target_dir, table, num_files):
    """Copy the other tables, then split `table` randomly into files, yielding after each is written."""
    (target_dir / f"{table}.parquet").mkdir(parents=True)
    for name in SCHEMAS.keys() - {table}:
        pq.write_table(
            pq.read_table(f"{source_dir}/{name}.parquet"),
            target_dir / f"{name}.parquet",
        )
    rows = read_rows(source_dir, table)
    random.Random(5).shuffle(rows)
    for i in range(num_files):
        pq.write_table(
            to_arrow_table(table, rows[i::num_files]),
            target_dir / f"{table}.parquet" / f"{i}.parquet",
        )
        yield i


@pytest.mark.parametrize(("query", "table", "expected"), FILE_STREAMS)
def test_single_micro_batch(spark, data_dir, query, table, expected):
    assert_rows(query(spark, data_dir), expected(data_dir))


@pytest.mark.parametrize(("query", "table", "expected"), FILE_STREAMS + RECORD_STREAMS)
def test_restarts_and_micro_batch_replay(
    spark, awkward_dir, tmp_path, query, table, expected
):
    input_dir = tmp_path / "inputs"
    output_dir = tmp_path / "output"
    for batch_id in _simulate_file_arrivals(awkward_dir, input_dir, table, 3):
        result_df = query(spark, str(input_dir), str(output_dir))
        if batch_id == 1:
            # Simulate a crash after writing the output but before committing the batch to the checkpoint.
            (commits_dir,) = output_dir.rglob("checkpoint/commits")
            for name in ("1", ".1.crc"):
                (commits_dir / name).unlink()
    assert_rows(result_df, expected(awkward_dir))
    if table == "downloads":
        objects = {row["object_key"]: row["data"] for row in expected(awkward_dir)}
        assert read_all_files(output_dir / "archives" / "landing") == objects
        rejected = (
            row
            for row in files.landed_archives(read_rows(awkward_dir, table))
            if row["object_key"] is None
        )
        stored = BatchTable(
            empty_frame(spark, "download_id bigint, reason string"),
            f"{output_dir}/archives/rejected",
        )
        assert_rows(
            stored.read(), (row | {"reason": row["status"]} for row in rejected)
        )
    if table == "incident_files":
        stored = spark.read.parquet(f"{output_dir}/raw_records/table").filter(
            "reason is not null"
        )
        _, rejected = files.parse_incident_files(
            read_rows(awkward_dir, table), RAW_COLUMNS
        )
        assert_rows(stored.select("file_id", "record_no", "reason"), rejected)


def test_state_is_in_rocksdb_with_one_entry_per_key(spark, tiny_dir, tmp_path):
    streams.stream_coordinate_dedupe(spark, tiny_dir, str(tmp_path))
    checkpoint = tmp_path / "new_requests" / "checkpoint"
    assert (
        "RocksDB" in (checkpoint / "offsets" / "0").read_text()
        and len(list(checkpoint.glob("state/*"))) == 1
    )
    entry_count = spark.read.format("statestore").load(str(checkpoint)).count()
    assert (
        entry_count == ledger.queue_summary(spark, tiny_dir).first().unique_coordinates
    )


def test_fetch_progress_is_preserved_between_micro_batches(
    spark, awkward_dir, tmp_path
):
    dirs = str(tmp_path / "inputs"), str(tmp_path / "output")
    arrivals = _simulate_file_arrivals(awkward_dir, tmp_path / "inputs", "incidents", 2)
    next(arrivals)
    streams.stream_ledger_merge(spark, *dirs)
    fetched = collect_rows(
        ledger.ledger_fetch_run(spark, *dirs).filter("status = 'UPLOADED'")
    )
    next(arrivals)
    merged_df = streams.stream_ledger_merge(spark, *dirs).filter("status = 'UPLOADED'")
    assert len(fetched) > sum(
        row["status"] == "UPLOADED" for row in read_rows(awkward_dir, "request_ledger")
    )
    assert_rows(merged_df.select("request_key", "attempts", "object_key"), fetched)


def test_scoring_fails_when_forest_model_is_missing(spark, awkward_dir, tmp_path):
    input_dir = write_tables(tmp_path, incidents=read_rows(awkward_dir, "incidents"))
    with pytest.raises(StreamingQueryException, match="no stored forest"):
        streams.stream_incident_scoring(spark, input_dir)


def test_streams_can_share_an_output_directory(spark, awkward_dir, tmp_path):
    for query, _, expected in RECORD_STREAMS[-2:]:
        assert_rows(query(spark, awkward_dir, str(tmp_path)), expected(awkward_dir))
