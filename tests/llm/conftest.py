"""Corpus fixtures shared by all operator tests."""

from typing import NamedTuple

import pytest
from pyspark.sql import DataFrame

from incident_lake.llm.corpus import read_benchmark
from tests.helpers import read_rows
from tests.llm.corpora import make_documents_df, make_edge_case_df, texts_by_id


class Corpus(NamedTuple):
    folder: str
    docs: DataFrame
    texts: dict[int, str]


@pytest.fixture(scope="session", params=["sample", "odd", "empty"])
def corpus(request, spark, tiny_dir, tmp_path_factory):
    """Parametrize over the smallest sample corpus, edge-case rows with extra columns and an empty table."""
    data_dir = tiny_dir
    if request.param != "sample":
        data_dir = str(tmp_path_factory.mktemp(request.param))
        docs_df = (
            make_edge_case_df(spark)
            if request.param == "odd"
            else make_documents_df(spark, [])
        )
        docs_df.write.parquet(f"{data_dir}/documents.parquet")
        read_benchmark(spark, tiny_dir).write.parquet(f"{data_dir}/benchmark.parquet")
    texts = texts_by_id(
        (row["doc_id"], row["text"]) for row in read_rows(data_dir, "documents")
    )
    return Corpus(data_dir, spark.read.parquet(f"{data_dir}/documents.parquet"), texts)
