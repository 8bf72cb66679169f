"""A merge-on-read table that supports upserts without a full rewrite."""

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from incident_lake.sources.scratch import checkpoint_frame
from incident_lake.sources.tables import empty_frame
from incident_lake.sources.versions import Output

# Compact the table once the changed rows exceed this fraction of the base.
_COMPACTION_RATIO = 0.1
# Maximum number of keys to push down to a scan as an IN filter.
_MAX_PUSHDOWN_KEYS = 1_000


def filter_by_keys(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Return rows whose key is in ``keys_df``. Small key sets are pushed down to skip pages in files sorted by key."""
    keys = keys_df.select(key).limit(_MAX_PUSHDOWN_KEYS + 1).toArrow()[key].to_pylist()
    return (
        df.filter(col(key).isin(keys))
        if len(keys) <= _MAX_PUSHDOWN_KEYS
        else df.join(keys_df, key, "left_semi")
    )


class KeyedTable:
    """A table with one row per key: ``base`` under ``root``, overridden by ``changes-since-<base version>``.

    Each layer is replaced in full, so commits are atomic and idempotent. Before the first commit, reads return
    ``opening`` if given, or an empty DataFrame.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        key: str,
        schema: StructType | str,
        opening: DataFrame | None = None,
    ) -> None:
        self._spark = spark
        self._root = root
        self._key = key
        self._schema = schema
        self._opening = opening
        self._base = Output(spark, f"{root}/base")

    def _layers(self) -> tuple[str | None, Output]:
        base_path = self._base.current()
        return base_path, Output(
            self._spark,
            f"{self._root}/changes-since-{posixpath.basename(base_path or 'opening')}",
        )

    def _scan(self, path: str | None) -> DataFrame | None:
        return self._spark.read.schema(self._schema).parquet(path) if path else None

    def _overlay(
        self, existing: DataFrame | None, updates: DataFrame | None
    ) -> DataFrame | None:
        if existing is None or updates is None:
            return updates if existing is None else existing
        return updates.unionByName(
            existing.join(updates.select(self._key), self._key, "left_anti")
        )

    def read(self) -> DataFrame:
        """Return the latest committed snapshot."""
        base_path, changes = self._layers()
        rows = self._overlay(
            self._scan(base_path) if base_path else self._opening,
            self._scan(changes.current()),
        )
        return empty_frame(self._spark, self._schema) if rows is None else rows

    def replace(self, rows: DataFrame) -> DataFrame:
        """Overwrite the table, sorting each file by key, and read it back."""
        return self._base.replace(rows.sortWithinPartitions(self._key))

    def upsert(self, rows: DataFrame) -> None:
        """Insert or replace rows by key. The input is evaluated only once."""
        base_path, changes = self._layers()
        if base_path is None and self._opening is None:
            self.replace(rows)
            return
        previous_changes = self._scan(changes.current())
        merged_changes = changes.replace(
            rows
            if previous_changes is None
            else self._overlay(previous_changes, checkpoint_frame(rows))
        )
        if (
            base_path is None
            or merged_changes.count()
            > _COMPACTION_RATIO * self._scan(base_path).count()
        ):
            self.replace(self.read())
