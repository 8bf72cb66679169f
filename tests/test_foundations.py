"""Test ordering, key salting, output storage, settings validation and the CLI."""

from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, row_number

from incident_lake import cli
from incident_lake.jobs.fetching import StoredLedger, current_time
from incident_lake.operators.ordering import with_row_number, with_running_totals
from incident_lake.operators.skew import joined_in_place, lookup_join, salt_hot_keys
from incident_lake.settings import FetchPolicy, ForestSettings, Rendering
from incident_lake.sources.keyed import KeyedTable, filter_by_keys
from incident_lake.sources.scratch import new_scratch_dir, get_scratch_root
from incident_lake.sources.versions import Output
from tests.helpers import assert_rows, collect_rows, read_all_files


@pytest.fixture
def skewed(spark):
    return spark.range(9_000).selectExpr(
        "id", "if(id % 3 = 0, -1, nullif(id % 50, 7)) as key", "id % 11 as amount"
    )


@pytest.mark.parametrize("by", [[], ["key"]])
def test_running_totals_match_window_function(skewed, many_partitions, by):
    window = Window.partitionBy(*by)
    expected_df = skewed.withColumns(
        {
            "sum": F.sum("amount").over(window.orderBy(desc("id"))),
            "sum_total": F.sum("amount").over(window),
        }
    )
    assert_rows(
        with_running_totals(skewed, [desc("id")], {"sum": col("amount")}, by),
        collect_rows(expected_df),
    )


def test_salting_splits_hot_key_and_replicates_only_its_lookup_row(spark, skewed):
    lookup_df = spark.range(-1, 40).selectExpr("id as key", "id * 2 as twice")
    salted_df, replicated_df = salt_hot_keys(
        skewed, lookup_df, "key", "id", rows_per_salt=300
    )
    assert (
        salted_df.groupBy("key", "_salt").count().agg(F.max("count")).first()[0] < 400
    )
    assert replicated_df.count() == lookup_df.count() + 9
    expected = collect_rows(skewed.join(lookup_df, "key", "left"))
    assert_rows(
        salted_df.join(replicated_df, ["key", "_salt"], "left").drop("_salt"), expected
    )
    for broadcast_rows in (40, 41):
        assert_rows(
            lookup_join(skewed, lookup_df, "key", "id", broadcast_rows=broadcast_rows),
            expected,
        )


def test_row_numbers_are_consecutive_across_partitions(skewed, many_partitions):
    expected_df = skewed.withColumn(
        "number", row_number().over(Window.orderBy("key", "id"))
    )
    assert collect_rows(
        with_row_number(skewed, ["key", "id"], "number")
    ) == collect_rows(expected_df)


def test_keyed_table_compacts_only_after_many_rows_change(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "id", "id bigint, step int")
    base = Output(spark, f"{tmp_path}/base")
    assert table.read().isEmpty()
    expected, versions = {}, []
    for step, keys in enumerate(
        [range(100), range(98, 102), range(99, 104), range(20), range(1)]
    ):
        table.upsert(spark.range(keys.start, keys.stop).withColumn("step", lit(step)))
        expected |= dict.fromkeys(keys, step)
        assert sorted(table.read().collect()) == sorted(expected.items())
        versions.append(base.current()[-1])
    assert versions == ["1", "1", "1", "2", "2"]


def test_small_key_set_uses_predicate_pushdown(spark, tmp_path, capsys):
    table_df = KeyedTable(spark, str(tmp_path), "id", "id bigint").replace(
        spark.range(5_000)
    )
    small_df, large_df = (
        filter_by_keys(table_df, spark.range(-3, size), "id") for size in (20, 2_000)
    )
    small_df.explain("formatted")
    assert "PushedFilters: [In(id" in capsys.readouterr().out and (
        small_df.count(),
        large_df.count(),
    ) == (20, 2_000)


def test_large_rows_are_joined_in_batches_without_shuffle(spark, no_broadcasts, capsys):
    batches = list(
        joined_in_place(spark.range(100), spark.range(0, 200, 3), "id", rows=20)
    )
    for batch_df in batches:
        batch_df.explain()
    assert len(batches) == 4 and " Exchange" not in capsys.readouterr().out
    assert sorted(row.id for batch_df in batches for row in batch_df.collect()) == list(
        range(0, 100, 3)
    )


def test_failed_write_preserves_previous_version(spark, tmp_path):
    output = Output(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        output.read()
    output.replace(spark.range(3))
    with pytest.raises(InterruptedError), output.new_version() as version_dir:
        spark.range(99).write.parquet(version_dir)
        raise InterruptedError
    assert output.read().count() == 3
    assert (
        output.replace(output.read().filter("id > 0")).count()
        == output.read().count()
        == 2
    )


def test_scratch_dirs_use_configured_checkpoint_dir(spark):
    root = spark.conf.get("spark.checkpoint.dir", None) or get_scratch_root(spark)
    scratch_dirs = {new_scratch_dir(spark, "trial") for _ in range(2)}
    assert len(scratch_dirs) == 2 and all(
        path.startswith(root) for path in scratch_dirs
    )


def test_scratch_root_falls_back_to_warehouse_dir():
    session = Mock(**{"sparkContext.getCheckpointDir.return_value": None})
    session.conf = {"spark.sql.warehouse.dir": "hdfs://head/warehouse/"}
    assert get_scratch_root(session) == "hdfs://head/warehouse/checkpoints"


@pytest.mark.parametrize(
    ("settings", "values"),
    [
        (Rendering, {"style": "plain"}),
        (Rendering, {"zoom": 23}),
        (Rendering, {"width": 0}),
        (FetchPolicy, {"run_size": 0}),
        (FetchPolicy, {"max_attempts": 21}),
        (ForestSettings, {"features_tried": "half"}),
        (ForestSettings, {"rows_per_tree": 10**6}),
    ],
)
def test_invalid_settings_are_rejected(settings, values):
    with pytest.raises(ValueError):
        settings(**values)


def test_cli_runs_job_and_writes_results(spark, awkward_dir, tmp_path, capsys):
    cli.main(
        ["ledger_report", awkward_dir, "--output-dir", str(tmp_path), "--show", "1"]
    )
    assert "occurrences_no_csv" in capsys.readouterr().out
    assert Output(spark, f"{tmp_path}/results/ledger_report").read().count() == 17
    assert list(Path(Output(spark, f"{tmp_path}/report").current()).glob("*.csv"))


def test_cli_jobs_resume_from_stored_ledger(spark, awkward_dir, tmp_path):
    dir_args = [awkward_dir, "--output-dir", str(tmp_path)]
    started_at = current_time()
    cli.main(["ledger_drain", *dir_args])
    timestamps = {
        row.updated_at for row in StoredLedger(spark, str(tmp_path)).read().collect()
    }
    assert any(started_at <= timestamp <= current_time() for timestamp in timestamps)
    cli.main(["request_manifest", *dir_args])
    assert Output(spark, f"{tmp_path}/results/request_manifest").read().isEmpty()


def test_cli_forwards_options_to_job(spark, awkward_dir, tmp_path):
    cli.main(
        [
            "land_archive_csvs",
            awkward_dir,
            "--output-dir",
            str(tmp_path),
            "--prefix",
            "in",
            "--size-limit",
            "20",
        ]
    )
    assert list(read_all_files(tmp_path / "landing")) == ["in/relatório #1 100%.csv"]


def test_cli_builds_request_manifest_from_raw_export(spark, tmp_path):
    (tmp_path / "export.csv").write_text(
        "id;latitude;longitude\n1;-1,5;2\n2;-1.50;2,0\n3;;\n4;7;8\n"
    )
    tables_dir = str(tmp_path / "tables")
    output_dir = str(tmp_path / "output")
    cli.main(["import", "incidents", str(tmp_path / "export.csv"), tables_dir])
    for query in ("ledger_merge", "request_manifest"):
        cli.main([query, tables_dir, "--output-dir", output_dir])
    manifest = (
        Output(spark, f"{output_dir}/results/request_manifest")
        .read()
        .orderBy("seq")
        .collect()
    )
    assert [row.url_path.split("/")[-2][:17] for row in manifest] == [
        "2.000000,-1.50000",
        "8.000000,7.000000",
    ]
