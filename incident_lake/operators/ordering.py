"""Row numbers, running totals and random ordering over groups of any size.

A plain window sends each group to a single task. Here each group is split into consecutive slices of its sort
order. Each slice is windowed independently and then offset by the subtotals of the preceding slices.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    monotonically_increasing_id,
    row_number,
    shiftright,
    spark_partition_id,
    struct,
)

from incident_lake.functions.numbers import seeded_hash, to_unit_interval
from incident_lake.sources.scratch import checkpoint_frame

# Random orderings are sliced by the leading bits of the hash, giving 16,384 uniform slices per group.
_SLICE_BITS = 14


def _add_cumulative_sums(
    frame: DataFrame,
    by: Sequence[str],
    order: Sequence[Column | str],
    measures: Mapping[str, Column],
) -> DataFrame:
    """Add running totals and group totals. ``_slice_no`` must be non-decreasing in the sort order."""
    # The integer key comes first because Spark sorts it much faster than a struct. The struct makes the join null-safe.
    slice_keys = ["_slice_no", "_group"] if by else ["_slice_no"]
    sliced = frame.withColumn("_group", struct(*by)) if by else frame
    subtotals = sliced.groupBy(*slice_keys).agg(
        *(F.sum(measure).alias(name) for name, measure in measures.items())
    )
    group_window = Window.partitionBy(*slice_keys[1:]).orderBy("_slice_no")
    total_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = subtotals.select(
        *slice_keys,
        *(
            (F.sum(name).over(group_window) - col(name)).alias(f"_before_{name}")
            for name in measures
        ),
        *(F.sum(name).over(total_window).alias(f"{name}_total") for name in measures),
    )
    slice_window = (
        Window.partitionBy(*slice_keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_totals = {
        name: col(f"_before_{name}") + F.sum(measure).over(slice_window)
        for name, measure in measures.items()
    }
    # Every slice has an offset. The left join is only there to stop Spark from broadcasting the input rows.
    with_offsets = sliced.join(offsets, slice_keys, "left")
    return with_offsets.withColumns(running_totals).drop(
        *slice_keys, *(f"_before_{name}" for name in measures)
    )


def with_running_totals(
    frame: DataFrame,
    order: Sequence[Column | str],
    measures: Mapping[str, Column],
    by: Sequence[str] = (),
) -> DataFrame:
    """For each measure, add its inclusive running total as ``<name>`` and its group total as ``<name>_total``.

    ``order`` should be unique within a group. Range boundaries are sampled and could change on a retry,
    so the slices are checkpointed before they are summed.
    """
    partitioned = frame.repartitionByRange(*by, *order).withColumn(
        "_slice_no", spark_partition_id()
    )
    return _add_cumulative_sums(checkpoint_frame(partitioned), by, order, measures)


def with_row_number(
    frame: DataFrame, order: Sequence[Column | str], name: str
) -> DataFrame:
    """Add a global 1-based row number using a single shuffle. The output partitions follow the sort order."""
    id_columns = {
        "_slice_no": spark_partition_id(),
        "_serial": monotonically_increasing_id(),
    }
    indexed = checkpoint_frame(frame.orderBy(*order).withColumns(id_columns))
    slice_stats = indexed.groupBy("_slice_no").agg(
        F.count("*").alias("rows"), F.max("_serial").alias("last")
    )
    # This global window sees only one row per partition, regardless of the input size.
    offset = F.sum("rows").over(Window.orderBy("_slice_no")) - col("last")
    with_offsets = indexed.join(
        broadcast(slice_stats.select("_slice_no", offset.alias("_shift"))), "_slice_no"
    )
    return with_offsets.select(
        *frame.columns, (col("_serial") + col("_shift")).alias(name)
    )


def with_random_position(
    frame: DataFrame,
    keys: Sequence[str],
    seed: int,
    purpose: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add a 1-based ``position``, ordered by a seeded hash of the unique keys, and the group size ``position_total``."""
    hashed = frame.withColumn("_draw", seeded_hash(seed, purpose, *keys))
    sliced = hashed.withColumn("_slice_no", shiftright("_draw", 64 - _SLICE_BITS))
    return _add_cumulative_sums(
        sliced, by, ["_draw", *keys], {"position": lit(1)}
    ).drop("_draw")


def sample_rows(
    frame: DataFrame, key: str, sample_size: int, rows: int, seed: int
) -> DataFrame:
    """Deterministically sample up to ``sample_size`` of the ``rows`` input rows, for choosing partition boundaries."""
    random_value = to_unit_interval(seeded_hash(seed, "sample", key))
    return (
        frame.filter(random_value * rows < 2 * sample_size)
        .orderBy(random_value, key)
        .limit(sample_size)
    )


def take_first_by_key(frame: DataFrame, key: str, count: int) -> DataFrame:
    """Return the rows with the smallest unique keys. Only the key column is fully scanned; Parquet can prune the rest."""
    max_key = frame.select(key).orderBy(key).limit(count).agg(F.max(key)).first()[0]
    return frame.filter(col(key) <= max_key).orderBy(key).limit(count)


def top(
    frame: DataFrame,
    order: Sequence[Column | str],
    count: int,
    name: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return the top ``count`` rows per group with their rank. Spark limits each partition before the shuffle."""
    rank = row_number().over(Window.partitionBy(*by).orderBy(*order))
    if not by:
        return frame.orderBy(*order).limit(count).withColumn(name, rank)
    return frame.withColumn(name, rank).filter(col(name) <= count)
