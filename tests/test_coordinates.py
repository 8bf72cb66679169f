"""Test coordinate normalisation across input formats, location batching and approximate distinct counts."""

import random

import numpy as np
import pytest

from incident_lake.operators import coordinates
from incident_lake.plans import places
from incident_lake.plans.places_sql import COORDINATE_NORMALIZATION, UNIQUE_LOCATIONS
from tests.by_hand.files import normalise_coordinate
from tests.helpers import assert_rows, collect_rows, run_sql


def _normalise_coordinates(spark, raw_values, decimals=6):
    df = spark.createDataFrame(
        [[raw] * 3 for raw in raw_values],
        "raw string, latitude string, longitude string",
    )
    return coordinates.with_coordinates(df, decimals)


@pytest.mark.parametrize("decimals", [0, 6, 10])
def test_parsed_coordinates_match_exact_arithmetic(spark, decimals):
    rng = random.Random(decimals)
    fragments = [
        *"0123456789",
        "5",
        "00",
        "85",
        "0511",
        "180",
        *"..,,--+ \xa0\t",
        "e-",
        "E+0",
        "nan",
        "Inf",
    ]
    raw_values = {
        "".join(rng.choices(fragments, k=rng.randint(0, 5))) for _ in range(6000)
    }
    raw_values = {
        raw for raw in raw_values if len(raw.lower().partition("e")[2]) < 5
    } | {
        None,
        "85.0511" + "0" * 60 + "1",
        "85.0510" + "9" * 60,
        "-1.8e2",
        "0018000e-2",
        "180." + "0" * 50,
        "0.0000004" + "9" * 60,
        "-0.0000005",
        "1" + "0" * 70 + "e-70",
        "0." + "0" * 70 + "5e71",
        "0e99",
        "12\n",
    }
    expected = []
    for raw in raw_values:
        (latitude, lat_error), (longitude, lon_error) = (
            normalise_coordinate(raw, limit, decimals) for limit in ("85.0511", "180")
        )
        key = latitude and longitude and f"{latitude},{longitude}"
        expected.append(
            {
                "raw": raw,
                "latitude": latitude,
                "longitude": longitude,
                "latitude_error": lat_error,
                "longitude_error": lon_error,
                "coordinate_key": key,
            }
        )
    assert_rows(_normalise_coordinates(spark, raw_values, decimals), expected)


def test_extreme_exponents_are_handled_without_expansion(spark):
    rows = _normalise_coordinates(
        spark, ["1e-999999999", "-7e-99999999999999", "0e999999999", "1e999999999"]
    ).collect()
    assert [row.latitude or row.latitude_error for row in rows] == ["0.000000"] * 3 + [
        "OUT_OF_RANGE"
    ]


def test_normalisation_is_idempotent(spark, sample_dir):
    valid_df = places.coordinate_normalization(spark, sample_dir).where(
        "coordinate_key is not null"
    )
    assert_rows(coordinates.with_coordinates(valid_df), collect_rows(valid_df))


def test_error_lists_missing_location_columns(spark):
    with pytest.raises(ValueError, match="missing columns: id, lon"):
        coordinates.standardize_locations(
            spark.createDataFrame([], "lat string, longitude string")
        )


def test_batches_are_a_random_permutation_of_unique_locations(spark, sample_dir):
    batches_df = places.location_batches(spark, sample_dir)
    assert_rows(
        batches_df.select("source_row", "lat", "lon"),
        run_sql(sample_dir, UNIQUE_LOCATIONS).to_pylist(),
    )
    batches_pdf = batches_df.toPandas().sort_values("shuffle_position")
    assert batches_pdf.shuffle_position.tolist() == list(range(len(batches_pdf)))
    assert (batches_pdf.batch_no == batches_pdf.shuffle_position // 50).all()
    assert (
        batches_pdf.rank()
        .corr()
        .shuffle_position[["source_row", "lat", "lon"]]
        .abs()
        .max()
        < 0.15
    )

    repartitioned_df = places.unique_locations(spark, sample_dir).repartition(5)
    for start, size in ((0, None), (100, 30), (len(batches_pdf) - 7, None)):
        selected_ids = {
            row.source_row
            for row in coordinates.select_location_batch(
                repartitioned_df, start, size
            ).collect()
        }
        assert selected_ids == set(batches_pdf.source_row.tolist()[start:][:size])


def test_distinct_location_estimates_are_exact_for_small_exports(spark, data_dir):
    sql = """
    SELECT export_no, count(coordinate_key) AS valid_rows, count(DISTINCT coordinate_key) AS unique_estimate,
        (SELECT count(DISTINCT coordinate_key) FROM keyed e WHERE e.export_no <= keyed.export_no) AS cumulative_estimate
    FROM keyed GROUP BY export_no
    """
    keyed_cte = f"WITH keyed AS (FROM incidents JOIN ({COORDINATE_NORMALIZATION}) USING (source_row))"
    assert_rows(
        places.approx_unique_coordinates(spark, data_dir),
        run_sql(data_dir, keyed_cte + sql).to_pylist(),
    )


def test_distinct_location_estimates_for_large_exports_are_within_tolerance_and_ignore_duplicates(
    spark,
):
    locations_df = spark.range(600_000).selectExpr(
        "int(id div 200000) export_no", "string(id % 300000) coordinate_key"
    )
    estimates_df = coordinates.estimate_distinct_locations(locations_df).drop(
        "valid_rows"
    )
    exact_counts = [(0, 200_000, 200_000), (1, 200_000, 300_000), (2, 200_000, 300_000)]
    assert np.allclose(sorted(estimates_df.collect()), exact_counts, rtol=0.03)
    estimates_with_duplicates_df = coordinates.estimate_distinct_locations(
        locations_df.union(locations_df).repartition(3)
    )
    assert_rows(
        estimates_with_duplicates_df.drop("valid_rows"), collect_rows(estimates_df)
    )
