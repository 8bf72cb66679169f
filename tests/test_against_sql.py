"""Test each query that has reference SQL against the result of running that SQL in DuckDB."""

import importlib
import importlib.util

import pytest

from incident_lake.cli import discover_queries
from tests.helpers import assert_rows, run_sql


def _queries_with_reference_sql():
    for name, query in discover_queries().items():
        module_name = f"{query.__module__}_sql"
        if importlib.util.find_spec(module_name) and (
            sql := getattr(importlib.import_module(module_name), name.upper(), None)
        ):
            yield pytest.param(query, sql, id=name)


@pytest.mark.parametrize(("query", "sql"), list(_queries_with_reference_sql()))
def test_query_matches_reference_sql(spark, data_dir, query, sql):
    result_df = query(spark, data_dir)
    expected = run_sql(data_dir, sql)
    assert result_df.columns == expected.column_names
    assert_rows(result_df, expected.to_pylist())
