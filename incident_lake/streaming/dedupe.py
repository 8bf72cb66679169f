"""Deduplication for streams with heavily skewed keys."""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame


def deduplicate_by_key(stream: DataFrame, key: str) -> DataFrame:
    """Emit one row per key, no matter how late duplicates arrive. Rows with the same key must be identical.

    Streaming deduplication has no map-side step and would shuffle every row for a key to one task, so each Arrow
    batch is deduplicated locally first. The state store holds one entry per key.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            batch.take(pc.index_in(pc.unique(batch[key]), batch[key]))
            for batch in batches
        )

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates([key])
