"""The stored ledger survives interruptions and reruns, and its bulk operations match step-by-step execution."""

import csv
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from incident_lake.jobs.fetching import StoredLedger
from incident_lake.operators import fetching, ledger
from incident_lake.operators.coordinates import aggregate_by_coordinate
from incident_lake.plans import ledger as queries
from incident_lake.plans import ledger_sql, places_sql
from incident_lake.plans.inputs import AS_OF, read_incidents_with_coordinates
from incident_lake.settings import FetchPolicy, Rendering
from incident_lake.sources.tables import read_table
from incident_lake.sources.versions import Output
from tests import awkward
from tests.by_hand import files
from tests.helpers import (
    to_arrow_table,
    assert_rows,
    collect_rows,
    read_rows,
    run_sql,
    write_tables,
)


def _read_output(spark, output_dir, name=None):
    return (
        Output(spark, f"{output_dir}/{name}")
        if name
        else StoredLedger(spark, str(output_dir))
    ).read()


def test_merge_is_idempotent(spark, awkward_dir, tmp_path):
    first_rows = collect_rows(queries.ledger_merge(spark, awkward_dir, str(tmp_path)))
    assert_rows(queries.ledger_merge(spark, awkward_dir, str(tmp_path)), first_rows)
    assert_rows(_read_output(spark, tmp_path), first_rows)


def test_recovery_is_persisted_and_idempotent(spark, awkward_dir, tmp_path):
    first_rows = collect_rows(
        queries.ledger_recovery(spark, awkward_dir, str(tmp_path))
    )
    assert sum(row["recovered"] for row in first_rows) == 2
    rerun_df = queries.ledger_recovery(spark, awkward_dir, str(tmp_path))
    assert_rows(rerun_df, [row | {"recovered": False} for row in first_rows])


def test_drain_equals_repeated_runs(spark, awkward_dir, tmp_path):
    initial_df = read_table(spark, awkward_dir, "request_ledger")
    responses_df = read_table(spark, awkward_dir, "fetch_responses")
    policy = FetchPolicy(run_size=4)
    incremental_ledger = StoredLedger(
        spark, str(tmp_path / "stepwise"), initial_df, policy, AS_OF
    )
    while not incremental_ledger.read().filter(ledger.is_outstanding(policy)).isEmpty():
        incremental_ledger.run_once(responses_df)
    drained_ledger = StoredLedger(
        spark, str(tmp_path / "at_once"), initial_df, policy, AS_OF
    )
    drained_ledger.drain(responses_df)
    assert_rows(drained_ledger.read(), collect_rows(incremental_ledger.read()))
    assert drained_ledger.drain(responses_df).filter("tries <> 0").isEmpty()


def test_replay_equals_incremental_merges(spark, awkward_dir, tmp_path):
    incidents_df = read_incidents_with_coordinates(spark, awkward_dir)
    incremental_ledger = StoredLedger(spark, str(tmp_path / "stepwise"), now=AS_OF)
    for export_no in sorted(
        {row["export_no"] for row in read_rows(awkward_dir, "incidents")}
    ):
        incremental_ledger.merge(
            aggregate_by_coordinate(incidents_df.filter(col("export_no") == export_no))
        )
    queries.ledger_export_replay(spark, awkward_dir, str(tmp_path))
    assert_rows(
        _read_output(spark, tmp_path / "replayed"),
        collect_rows(incremental_ledger.read()),
    )


@pytest.mark.parametrize(("run_size", "attempted"), [(500, 500), (None, 551)])
def test_run_stops_at_size_limit_or_first_abort(spark, run_size, attempted):
    queue = [
        awkward.make_request((f"{i}.0", "1.0"), first_source_row=i) for i in range(600)
    ]
    responses = [
        request
        | {
            "response_id": i,
            "attempt": 1,
            "http_status": 503 if i in (550, 580) else 404,
        }
        for i, request in enumerate(queue)
    ]
    dfs = map(
        spark.createDataFrame,
        (
            to_arrow_table("request_ledger", queue),
            to_arrow_table("fetch_responses", responses),
        ),
    )
    attempts_df = fetching.run_attempts(*dfs, FetchPolicy(run_size=run_size))
    assert sorted(row.first_source_row for row in attempts_df.collect()) == list(
        range(attempted)
    )


def test_request_plan_follows_fetch_policy(spark):
    policy = FetchPolicy(
        Rendering("team/night", 9.5, 64, 48),
        run_size=None,
        requests_per_minute=40,
        picture_prefix="",
    )
    queue = [
        awkward.make_request((f"-{i}.5", "2.0"), policy.rendering, first_source_row=i)
        for i in range(3)
    ]
    plan_df = ledger.plan_requests(
        spark.createDataFrame(to_arrow_table("request_ledger", queue)), policy
    )
    last_request = plan_df.filter("seq = 3").first()
    assert (last_request.run_no, last_request.start_offset_ms) == (1, 3000)
    assert (
        last_request.url_path == "/styles/v1/team/night/static/2.0,-2.5,9.50,0,0/64x48"
    )
    assert last_request.object_stem == f"lat_m2p5_lon_2p0_{policy.rendering.tag}"


def test_report_preserves_order_and_replaces_previous_version(
    spark, many_partitions, tiny_dir, data_dir, tmp_path
):
    queries.ledger_report(spark, tiny_dir, str(tmp_path))
    report_df = queries.ledger_report(spark, data_dir, str(tmp_path))
    csv_rows = []
    for part_path in sorted(
        Path(Output(spark, f"{tmp_path}/report").current()).glob("*.csv")
    ):
        with part_path.open(encoding="utf-8", newline="") as csv_file:
            header, *lines = csv.reader(csv_file, delimiter=";")
        assert header == report_df.columns[1:]
        csv_rows += lines
    assert csv_rows == [
        ["" if value is None else str(value) for value in row[1:]]
        for row in sorted(report_df.collect())
    ]


def test_archive_pipeline_matches_individual_steps(spark, data_dir, tmp_path):
    records = []
    for download in files.landed_archives(read_rows(data_dir, "downloads"), 500 << 20):
        header, *lines = (
            files.parse_csv_bytes(download["data"])
            if download["status"] == "LANDED"
            else [[]]
        )
        lat_index, lon_index = files.find_coordinate_columns(header)
        for fields in (
            dict(enumerate(line))
            for line in lines
            if None not in (lat_index, lon_index)
        ):
            coordinate = {
                "latitude": fields.get(lat_index),
                "longitude": fields.get(lon_index),
            }
            records.append(coordinate | {"source_row": len(records) + 2})

    def run_step(sql, ledger_rows):
        responses = read_rows(data_dir, "fetch_responses")
        input_dir = write_tables(
            tmp_path / "step",
            incidents=records,
            request_ledger=ledger_rows,
            fetch_responses=responses,
        )
        return run_sql(input_dir, sql).to_pylist()

    merged = run_step(ledger_sql.LEDGER_MERGE, read_rows(data_dir, "request_ledger"))
    fetched = run_step(ledger_sql.LEDGER_FETCH_RUN, merged)
    output_dir = str(tmp_path / "output")
    assert_rows(
        queries.archives_to_fetch_report(spark, data_dir, output_dir),
        run_step(ledger_sql.LEDGER_REPORT, fetched),
    )
    assert_rows(_read_output(spark, output_dir), fetched)
    assert_rows(
        _read_output(spark, output_dir, "queue_counters"),
        run_step(ledger_sql.QUEUE_SUMMARY, merged),
    )
    assert_rows(
        _read_output(spark, output_dir, "run_counters"),
        run_step(ledger_sql.FETCH_RUN_SUMMARY, merged),
    )
    assert_rows(
        _read_output(spark, output_dir, "invalid_coordinates"),
        run_step(places_sql.INVALID_COORDINATE_EXAMPLES, []),
    )


def test_rerun_does_not_refetch_uploaded_images(spark, awkward_dir, tmp_path):
    first_df = queries.archives_to_fetch_report(spark, awkward_dir, str(tmp_path))
    uploaded = collect_rows(first_df.filter("status = 'UPLOADED'"))
    rerun_rows = collect_rows(
        queries.archives_to_fetch_report(spark, awkward_dir, str(tmp_path))
    )
    assert uploaded and all(row in rerun_rows for row in uploaded)
    rejected = [
        row
        for row in files.landed_archives(awkward.downloads())
        if row["object_key"] is None
    ]
    assert_rows(
        _read_output(spark, tmp_path, "rejected_downloads"),
        [row | {"reason": row["status"]} for row in rejected],
    )
    assert _read_output(spark, tmp_path, "files_without_coordinates").count() == 1
