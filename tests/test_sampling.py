"""Splits, folds and bootstrap samples preserve all rows, and random ordering follows a seeded hash."""

import re

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql.functions import lit, nullif, row_number

from incident_lake.functions.numbers import seeded_hash
from incident_lake.operators.ordering import with_random_position
from incident_lake.plans import learning
from tests.helpers import assert_rows, collect_rows, read_rows


@pytest.fixture
def rows(spark):
    return spark.range(4_565).selectExpr(
        "id as row_id", "case when id = 0 then 2 else int(id > 807) end as label"
    )


def _count_by(df, *columns):
    return {
        tuple(row)[:-1]: row["count"] for row in df.groupBy(*columns).count().collect()
    }


@pytest.mark.parametrize(
    "query",
    [
        learning.stratified_split,
        learning.random_split,
        learning.stratified_folds,
        learning.bootstrap_samples,
    ],
)
def test_preserves_all_rows(spark, data_dir, query):
    assert_rows(
        query(spark, data_dir).select("row_id", "label"),
        read_rows(data_dir, "training_vectors"),
    )


@pytest.mark.parametrize("by", [[], ["label"]])
def test_random_position_uses_numeric_sort_key_and_keeps_null_groups(
    rows, no_broadcasts, capsys, by
):
    rows = rows.withColumn("label", nullif("label", lit(0)))
    ranked_df = with_random_position(rows, ["row_id"], 1, "test", by).drop(
        "position_total"
    )
    ranked_df.explain()
    assert re.search(r"Sort \[_slice_no#.*_draw#", capsys.readouterr().out)
    window = Window.partitionBy(*by).orderBy(seeded_hash(1, "test", "row_id"))
    assert_rows(
        ranked_df, collect_rows(rows.withColumn("position", row_number().over(window)))
    )
