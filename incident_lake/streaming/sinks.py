"""Exactly-once streaming sinks. Each call resumes from its checkpoint, processes all available data and stops."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from incident_lake.sources.keyed import KeyedTable
from incident_lake.sources.tables import empty_frame
from incident_lake.sources.versions import Output, list_dir_numbers

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
_CHANGELOG_CHECKPOINTING_KEY = (
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"
)


def _create_writer(stream: DataFrame) -> DataStreamWriter:
    """Return a stream writer. State is never evicted, so default to RocksDB with changelog checkpointing."""
    conf = stream.sparkSession.conf
    if conf.get(_STATE_STORE_PROVIDER_KEY, None) is None:
        conf.set(_STATE_STORE_PROVIDER_KEY, _ROCKSDB_PROVIDER)
        conf.set(_CHANGELOG_CHECKPOINTING_KEY, "true")
    return stream.writeStream


def _run_to_completion(writer: DataStreamWriter, output_dir: str) -> None:
    query = (
        writer.option("checkpointLocation", f"{output_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def for_each_batch(
    stream: DataFrame, output_dir: str, handler: Callable[[DataFrame, int], None]
) -> None:
    """Call ``handler`` with each micro-batch and its ID. It must be idempotent, as the last batch may be replayed."""
    _run_to_completion(
        _create_writer(stream).outputMode("update").foreachBatch(handler), output_dir
    )


def append_to_table(
    stream: DataFrame, output_dir: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Append a stream to ``<output_dir>/table`` through Spark's file sink and return the table."""
    path = f"{output_dir}/table"
    _run_to_completion(
        _create_writer(stream)
        .format("parquet")
        .option("path", path)
        .partitionBy(*partition_by),
        output_dir,
    )
    return stream.sparkSession.read.schema(stream.schema).parquet(path)


class BatchTable:
    """A table with one directory per micro-batch, so a replay overwrites its rows instead of duplicating them."""

    def __init__(self, template_df: DataFrame, root: str) -> None:
        self._spark = template_df.sparkSession
        self._schema = template_df.schema
        self._root = root

    def _batch(self, batch_id: int) -> Output:
        return Output(self._spark, f"{self._root}/batch-{batch_id}")

    def write(self, rows: DataFrame, batch_id: int) -> None:
        """Write one micro-batch, replacing any previous output for its ID."""
        self._batch(batch_id).replace(rows)

    def read(self) -> DataFrame:
        """Return the rows of all committed micro-batches."""
        paths = (
            self._batch(batch_id).current()
            for batch_id in list_dir_numbers(self._spark, self._root, "batch-")
        )
        return self._spark.read.schema(self._schema).parquet(*filter(None, paths))


def append_batches(
    stream: DataFrame, output_dir: str, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``transform`` to each micro-batch, append the result to ``<output_dir>/table`` and return the table."""
    table = BatchTable(
        transform(empty_frame(stream.sparkSession, stream.schema)),
        f"{output_dir}/table",
    )
    for_each_batch(
        stream,
        output_dir,
        lambda batch_df, batch_id: table.write(transform(batch_df), batch_id),
    )
    return table.read()


def upsert_into_table(updates: DataFrame, key: str, output_dir: str) -> DataFrame:
    """Upsert a streaming aggregation into ``<output_dir>/table`` by key and return the table."""
    table = KeyedTable(updates.sparkSession, f"{output_dir}/table", key, updates.schema)
    for_each_batch(updates, output_dir, lambda batch_df, _: table.upsert(batch_df))
    return table.read()
