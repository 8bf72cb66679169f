"""Versioned outputs with atomic overwrites on any Hadoop file system.

Spark's overwrite mode deletes existing files first, so a failed write loses the table, and a table cannot be
overwritten by a query that reads it. Instead, each write goes to a new ``v000001``, ``v000002``, ... directory and
becomes visible once its ``_COMMITTED`` marker exists. Readers use the latest committed version. Cleanup of older
versions is left to the storage retention policy. Each output supports only one writer at a time.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from incident_lake.sources.scratch import write_table

COMMIT_MARKER = "_COMMITTED"

# Use standard CSV quoting and preserve leading and trailing whitespace.
CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, as Spark would resolve it."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def list_entries(spark: SparkSession, parent: str) -> list[str]:
    """Return a directory's sorted entry names, or an empty list if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, parent)
    entries = (
        file_system.listStatus(hadoop_path) if file_system.exists(hadoop_path) else []
    )
    return sorted(entry.getPath().getName() for entry in entries)


def list_dir_numbers(spark: SparkSession, parent: str, prefix: str) -> list[int]:
    """Return the sorted numeric suffixes of entries named ``<prefix><number>``. The directory need not exist."""
    suffixes = (
        name.removeprefix(prefix)
        for name in list_entries(spark, parent)
        if name.startswith(prefix)
    )
    return sorted(int(suffix) for suffix in suffixes if suffix.isdecimal())


@dataclass(frozen=True)
class Output:
    """A versioned output directory whose readers see the latest committed version."""

    spark: SparkSession
    root: str

    def _version(self, version: int) -> str:
        return f"{self.root}/v{version:06d}"

    def current(self) -> str | None:
        """Return the path of the latest committed version, or None before the first commit."""
        for version in reversed(list_dir_numbers(self.spark, self.root, "v")):
            if exists(self.spark, f"{self._version(version)}/{COMMIT_MARKER}"):
                return self._version(version)
        return None

    @contextmanager
    def new_version(self) -> Iterator[str]:
        """Yield the path of a new version and commit it if the block exits without an error."""
        version_dir = self._version(
            max(list_dir_numbers(self.spark, self.root, "v"), default=0) + 1
        )
        yield version_dir
        file_system, marker_path = _resolve_hadoop_path(
            self.spark, f"{version_dir}/{COMMIT_MARKER}"
        )
        file_system.create(marker_path, False).close()

    def read(self, if_absent: DataFrame | None = None) -> DataFrame:
        """Read the latest committed version, falling back to ``if_absent`` before the first commit."""
        version_dir = self.current()
        if version_dir is None and if_absent is None:
            raise FileNotFoundError(f"nothing is stored under {self.root}")
        if version_dir is None:
            return if_absent
        reader = (
            self.spark.read
            if if_absent is None
            else self.spark.read.schema(if_absent.schema)
        )
        return reader.parquet(version_dir)

    def replace(self, df: DataFrame) -> DataFrame:
        """Commit a DataFrame as a new Parquet version and read it back."""
        with self.new_version() as version_dir:
            return write_table(df, version_dir)

    def replace_with_csv(self, df: DataFrame, delimiter: str = ",") -> None:
        """Commit a DataFrame as CSV part files, each with a header. File names follow the DataFrame's row order."""
        with self.new_version() as version_dir:
            df.write.options(**CSV_OPTIONS).csv(version_dir, sep=delimiter)
