"""Numeric helpers for ratios, exact percentages and deterministic pseudorandom values."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    lit,
    shiftrightunsigned,
    try_divide,
    when,
    xxhash64,
)


def wide(count: Column) -> Column:
    """Cast a count to ``decimal(38,0)`` so that products of very large counts stay exact."""
    return count.cast("decimal(38,0)")


def sum_or_zero(value: Column) -> Column:
    """Sum a column, returning 0 instead of null for empty input."""
    return coalesce(F.sum(value), lit(0))


def deterministic_sum(value: Column) -> Column:
    """Sum doubles using decimal arithmetic so that the result does not depend on row order."""
    return F.sum(value.cast("decimal(38,22)")).cast("double")


def share(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator is 0."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform integer division without converting to floating point."""
    return call_function("div", dividend, lit(divisor))


def percentage(count: Column, total: Column, decimal_places: int) -> Column:
    """Return ``count`` as a percentage of ``total``, rounded half up, or null if the total is 0."""
    scale = 10**decimal_places
    return when(
        total > 0,
        integer_divide(wide(count) * (200 * scale) + total, total * 2) / scale,
    )


def seeded_hash(seed: int, namespace: str, *keys: Column | str) -> Column:
    """Hash the keys to a pseudorandom 64-bit integer that is stable across retries and row orderings.

    Different namespaces produce independent values.
    """
    return xxhash64(lit(f"{namespace}:{seed}"), *keys)


def to_unit_interval(bits: Column) -> Column:
    """Map a random 64-bit integer uniformly onto [0, 1)."""
    return shiftrightunsigned(bits, 11) / float(1 << 53)
