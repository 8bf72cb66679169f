"""The documents table, and the null and duplicate handling shared by all operators and pipeline stages.

* ``doc_id`` is the primary key. Rows with a null ``doc_id`` cannot be referenced and are dropped.
* Rows are deduplicated by ``doc_id``, keeping the one with the lexicographically greatest text.
* Null text is treated as an empty string. Texts are never truncated.
* An operator reads only the columns it references, so other columns may be null and have any name.
* Empty input produces empty output.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    crc32,
    lit,
    max_by,
    struct,
    to_json,
)

from incident_lake.functions.numbers import seeded_hash, to_unit_interval
from incident_lake.sources.scratch import spool

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
BENCHMARK_SCHEMA = "item_id bigint, text string"

BROADCAST_BYTES = 32 << 20
# Below this many documents per core, a corpus usually has too few input splits to use all cores.
_DOCUMENTS_PER_CORE = 2_000


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``<data_dir>/documents.parquet``."""
    return spark.read.schema(DOCUMENTS_SCHEMA).parquet(f"{data_dir}/documents.parquet")


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``<data_dir>/benchmark.parquet``, the test items that training data must not contain."""
    return spark.read.schema(BENCHMARK_SCHEMA).parquet(f"{data_dir}/benchmark.parquet")


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Return one row per ``doc_id``, with all columns. A large corpus is shuffled only if it has duplicate ids."""
    valid_docs = docs.filter(col("doc_id").isNotNull())
    doc_count, row_count = valid_docs.agg(count_distinct("doc_id"), count("*")).first()
    if row_count > doc_count:
        row = struct("*")
        valid_docs = valid_docs.groupBy("doc_id").agg(
            max_by(row, struct("text", to_json(row))).alias("row")
        )
        valid_docs = valid_docs.select("row.*")
    cores = docs.sparkSession.sparkContext.defaultParallelism
    return (
        valid_docs.repartition(cores, "doc_id")
        if doc_count < cores * _DOCUMENTS_PER_CORE
        else valid_docs
    )


def select_texts(docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select ``doc_id``, ``text`` (empty if null) and any extra columns, deduplicated by ``doc_id``."""
    text = coalesce(col("text").cast("string"), lit(""))
    return deduplicate_by_id(
        docs.select(col("doc_id").cast("bigint"), text.alias("text"), *extra_cols)
    )


def in_fold(num_folds: int, fold: int) -> Column:
    """Return whether a document is in ``fold``, using the CRC-32 of its id string modulo ``num_folds``."""
    return crc32(col("doc_id").cast("string").cast("binary")) % num_folds == fold


def deterministic_uniform(salt: str) -> Column:
    """Return a deterministic value in [0, 1) by hashing ``salt`` and ``doc_id``."""
    return to_unit_interval(seeded_hash(0, salt, "doc_id"))


def materialize_with_broadcast_hint(
    df: DataFrame, row_bytes: Column | int = 16
) -> DataFrame:
    """Materialize per-document results and add a broadcast hint if they are small, to avoid shuffling text."""
    materialized = spool(df)
    total_bytes = materialized.agg(F.sum(lit(row_bytes))).first()[0] or 0
    return broadcast(materialized) if total_bytes <= BROADCAST_BYTES else materialized


def exclude_documents(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Return the documents whose ``doc_id`` is not in ``rejected``, with all their columns."""
    unique_docs = deduplicate_by_id(docs)
    rejected_ids = materialize_with_broadcast_hint(rejected.select("doc_id"))
    return unique_docs.join(
        rejected_ids, unique_docs["doc_id"] == rejected_ids["doc_id"], "left_anti"
    )
