"""Physical plans use column pruning and predicate pushdown, and avoid unnecessary shuffles."""

import re
from functools import partial
from unittest.mock import Mock

import pytest

from incident_lake.jobs import landing, location_attributes
from incident_lake.operators import lines
from incident_lake.plans import evaluation, files, incidents, ledger, pictures, places


@pytest.fixture
def explain(spark, tiny_dir, capsys):
    def get_plan(query, mode="formatted"):
        query(spark, tiny_dir).explain(mode)
        return capsys.readouterr().out

    return get_plan


@pytest.mark.parametrize(
    ("query", "shuffles"),
    [
        (incidents.incident_features, 0),
        (incidents.incident_preview, 0),
        (places.coordinate_normalization, 0),
        (files.archive_member_choice, 0),
        (files.csv_dialect_detection, 0),
        (pictures.incident_map_features, 0),
        (places.unique_locations, 1),
        (evaluation.class_report, 1),
        (evaluation.threshold_sweep, 1),
    ],
)
def test_plan_has_single_scan_and_no_extra_shuffles(explain, query, shuffles):
    nodes = re.findall(r"^\(\d+\) (\w+(?: parquet)?)", explain(query), re.MULTILINE)
    assert (nodes.count("Scan parquet"), nodes.count("Exchange")) == (1, shuffles)


@pytest.mark.parametrize(
    ("query", "columns"),
    [
        (incidents.cause_groups, "source_row causa_acidente"),
        (incidents.class_distribution, "classificacao_acidente"),
        (ledger.queue_summary, "latitude longitude"),
        (
            ledger.response_classification,
            "response_id request_key attempt http_status content_type",
        ),
        (evaluation.binary_metrics, "model_name label score"),
    ],
)
def test_unused_columns_are_pruned(explain, query, columns):
    assert (
        re.findall(r"(\w+):", re.search("ReadSchema: struct<(.*)>", explain(query))[1])
        == columns.split()
    )


@pytest.mark.parametrize(
    ("query", "pushed"),
    [
        (incidents.incident_preview, "LessThanOrEqual(source_row,"),
        (ledger.queue_summary, "EqualTo(render_signature,"),
        (files.landing_verification, "StringStartsWith(object_key,"),
        (evaluation.confusion_matrix, "LessThanOrEqual(score,"),
    ],
)
def test_filters_are_pushed_down(explain, query, pushed):
    assert pushed in explain(query)


def test_each_archive_is_opened_once(explain):
    assert explain(files.archive_member_choice, "simple").count("ArrowEvalPython") == 1


def _capture_step_input(module, step_name, monkeypatch, job):
    """Run the job and return the DataFrame it passes to the named step."""
    spy = Mock(wraps=getattr(module, step_name))
    monkeypatch.setattr(module, step_name, spy)
    job()
    return spy.call_args.args[0]


def test_selected_archives_are_not_shuffled_or_reinspected(
    spark, tiny_dir, no_broadcasts, monkeypatch, capsys
):
    _capture_step_input(
        landing,
        "put_objects",
        monkeypatch,
        lambda: files.land_archive_csvs(spark, tiny_dir),
    ).explain()
    assert not re.search(" Exchange|ArrowEvalPython", capsys.readouterr().out)


@pytest.mark.parametrize("broadcast_rows", [0, 10**6])
def test_images_are_decoded_without_shuffle(
    spark, tiny_dir, no_broadcasts, monkeypatch, capsys, broadcast_rows
):
    monkeypatch.setattr(location_attributes, "BROADCAST_ROWS", broadcast_rows)
    monkeypatch.setattr("incident_lake.sources.tables.fan_out", lambda df: df)
    job = partial(pictures.location_attribute_dataset, spark, tiny_dir)
    _capture_step_input(
        location_attributes, "describe_pictures", monkeypatch, job
    ).explain()
    assert " Exchange" not in capsys.readouterr().out


def test_segments_without_an_image_are_not_clustered(spark, tiny_dir, monkeypatch):
    segments_df = _capture_step_input(
        lines,
        "road_lines",
        monkeypatch,
        lambda: pictures.road_risk_attributes(spark, tiny_dir),
    )
    assert segments_df.join(
        pictures.image_metadata(spark, tiny_dir), "image_id", "left_anti"
    ).isEmpty()


def test_category_rule_codegen_stays_below_jit_method_size_limit(explain):
    method_sizes = re.findall(
        r"maxMethodCodeSize:(\d+)", explain(incidents.incident_features, "codegen")
    )
    assert 0 < max(map(int, method_sizes)) < 6_000
