"""Skew handling: salted joins for hot keys, size-checked broadcast joins and task sizing."""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from incident_lake.operators.ordering import with_row_number
from incident_lake.sources.scratch import checkpoint_frame, spool

# Target maximum number of rows per key in a single task of a salted join.
ROWS_PER_SALT = 250_000
# Maximum number of narrow rows, or plain 64-bit ids, to broadcast.
BROADCAST_ROWS = 200_000
MAX_BROADCAST_IDS = 4_000_000
_MAX_TASKS = 1 << 17


def choose_task_count(spark: SparkSession, requested_tasks: int) -> int:
    """Return a task count, at least one per core, for a stage whose cost Spark cannot estimate from its input."""
    return max(spark.sparkContext.defaultParallelism, min(requested_tasks, _MAX_TASKS))


def broadcast_if_small(
    frame: DataFrame, rows: int | None, max_rows: int = BROADCAST_ROWS
) -> DataFrame:
    """Add a broadcast hint if the row count is known and within ``max_rows``; otherwise leave the join to a shuffle."""
    return broadcast(frame) if rows is not None and rows <= max_rows else frame


def salt_hot_keys(
    facts: DataFrame,
    lookup: DataFrame,
    key: str,
    spread_by: Column | str,
    rows_per_salt: int = ROWS_PER_SALT,
    weight: Column | int = 1,
) -> tuple[DataFrame, DataFrame]:
    """Add ``_salt`` to both sides of a join to distribute each hot key across multiple tasks.

    A hot key's salt count scales with the total ``weight`` of its facts, and only hot keys' lookup rows are replicated.
    Facts are salted by a hash of ``spread_by``. At most the ``BROADCAST_ROWS`` hottest keys are broadcast;
    any other key has too small a share of the rows to cause skew and is joined unsalted.
    """
    salt_counts = facts.groupBy(key).agg(
        ceil(F.sum(lit(weight)) / rows_per_salt).alias("_salts")
    )
    hot_keys = broadcast(
        salt_counts.filter(col("_salts") > 1)
        .orderBy(desc("_salts"), key)
        .limit(BROADCAST_ROWS)
    )
    num_salts = coalesce(col("_salts"), lit(1))
    return (
        facts.join(hot_keys, key, "left")
        .withColumn("_salt", pmod(xxhash64(spread_by), num_salts))
        .drop("_salts"),
        lookup.join(hot_keys, key, "left")
        .withColumn("_salt", explode(sequence(lit(0), num_salts - 1)))
        .drop("_salts"),
    )


def joined_in_place(
    large: DataFrame, narrow: DataFrame, key: str, rows: int = BROADCAST_ROWS
) -> Iterator[DataFrame]:
    """Inner-join rows that are too large to shuffle, such as file contents, with narrow rows that have unique keys.

    Yields batches that should be consumed sequentially. Each batch broadcasts at most ``rows`` narrow rows and
    filters ``large`` to their key range, which allows Parquet data skipping when ``large`` is stored in key order.
    """
    row_count = narrow.count()
    if row_count <= rows:
        yield large.join(broadcast(narrow), key)
        return
    numbered = spool(with_row_number(narrow, [key], "_place"))
    for start in range(1, row_count + 1, rows):
        batch = numbered.filter(col("_place").between(start, start + rows - 1)).drop(
            "_place"
        )
        yield large.filter(
            col(key).between(*batch.agg(F.min(key), F.max(key)).first())
        ).join(broadcast(batch), key)


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    key: str,
    spread_by: Column | str,
    row_size: Column | int = 1,
    broadcast_rows: int = BROADCAST_ROWS,
) -> DataFrame:
    """Left-join facts to a lookup table, using a broadcast join if it is small and a salted shuffle join otherwise.

    ``row_size`` is the size of a lookup row in narrow-row equivalents, for rows that contain arrays.
    """
    lookup = checkpoint_frame(lookup)
    if (lookup.agg(F.sum(lit(row_size))).first()[0] or 0) <= broadcast_rows:
        return facts.join(broadcast(lookup), key, "left")
    facts, lookup = salt_hot_keys(facts, lookup, key, spread_by)
    return facts.join(lookup, [key, "_salt"], "left").drop("_salt")
