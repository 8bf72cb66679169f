"""Read and write individual files by key from executors, since Spark has no writer for single objects."""

import hashlib
import io
import posixpath
import shutil
import uuid
from collections.abc import Iterator, Sequence
from functools import cached_property
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, count, lit, octet_length, sha2, when

from incident_lake.functions.text import base_name
from incident_lake.sources.archives import open_member
from incident_lake.sources.scratch import checkpoint_frame
from incident_lake.sources.versions import qualify_path

_MAX_FILE_NAME_LENGTH = 255
# Flat-namespace stores limit only the full key, to 1,024 bytes. Part of that is reserved for the landing prefix.
_FLAT_STORES = ("s3:", "s3a:", "gs:")
_LONGEST_KEY = 768


def resolve_arrow_path(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a qualified Hadoop path to an Arrow file system and a path within it."""
    scheme, location = uri.split(":", 1)
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(location, safe='/:@')}"
    )


class LandingArea:
    """An object store rooted at a directory on a local or shared disk, HDFS, S3 or GCS.

    Objects are staged in the sibling directory ``<root>.incoming`` and then moved into place, so the landing
    directory never contains a partial object, even if a task fails or runs twice.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.root = qualify_path(spark, root)

    @cached_property
    def _store(self) -> tuple[fs.FileSystem, str]:
        return resolve_arrow_path(self.root)

    def storable(self, key: Column) -> Column:
        """Return the key, or a hash-based replacement if it is unsafe (such as '..') or too long for the store."""
        file_name = base_name(key)
        is_too_long = octet_length(key) > _LONGEST_KEY
        if not self.root.startswith(_FLAT_STORES):
            is_too_long = octet_length(file_name) > _MAX_FILE_NAME_LENGTH
        is_unsafe = (
            file_name.isin("", ".", "..") | file_name.contains("\0") | is_too_long
        )
        return when(is_unsafe, concat(lit("_unsafe_names/"), sha2(key, 256))).otherwise(
            key
        )

    def _path(self, key: str) -> str:
        if ".." in key.split("/"):
            raise ValueError(f"the key {key!r} would leave the landing folder")
        return f"{self._store[1]}/{key}"

    def size(self, key: str) -> int | None:
        """Return an object's size in bytes, or None if it does not exist."""
        return self._store[0].get_file_info(self._path(key)).size

    def open(self, key: str) -> BinaryIO:
        """Open an object as a binary input stream."""
        return self._store[0].open_input_stream(self._path(key), compression=None)

    def holds(self, key: str, size: int, sha256: str) -> bool:
        """Return whether the object exists with the given size and SHA-256 checksum."""
        if self.size(key) != size:
            return False
        with self.open(key) as stream:
            return hashlib.file_digest(stream, "sha256").hexdigest() == sha256

    def put(self, key: str, source: BinaryIO) -> None:
        """Write a stream to a key, overwriting any existing object."""
        file_system, root = self._store
        staging_path = f"{root}.incoming/{uuid.uuid4().hex}"
        target_path = self._path(key)
        for path in (staging_path, target_path):
            file_system.create_dir(posixpath.dirname(path))
        with file_system.open_output_stream(staging_path, compression=None) as sink:
            shutil.copyfileobj(source, sink)
        file_system.move(staging_path, target_path)


def put_objects(
    objects: DataFrame, area: LandingArea, keep: Sequence[str] = ()
) -> DataFrame | None:
    """Write one object per row from the executors, and raise OSError if any is missing or has the wrong size.

    Rows must have ``object_key``, ``size_bytes``, ``sha256`` and ``content``. If ``member_path`` is also present,
    the content is an archive and that member is extracted. If ``keep`` names any columns, they are checkpointed
    and returned, so callers can use them without reading the contents again.
    """
    passthrough_schema = objects.select(*dict.fromkeys(["object_key", *keep])).schema

    def write_object(row: dict) -> bool:
        key, content = row["object_key"], row["content"]
        if not area.holds(key, row["size_bytes"], row["sha256"]):
            with (
                open_member(content, row["member_path"])
                if "member_path" in row
                else io.BytesIO(content)
            ) as source:
                area.put(key, source)
        return area.size(key) == row["size_bytes"]

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size_matches = pa.array(map(write_object, batch.to_pylist()), pa.bool_())
            yield batch.select(passthrough_schema.names).append_column(
                "intact", size_matches
            )

    results = objects.mapInArrow(
        write_batches, f"{passthrough_schema.toDDL()}, intact boolean"
    )
    if keep:
        results = checkpoint_frame(results)
    failure_count, example_key = (
        results.filter("not intact").agg(count("*"), F.min("object_key")).first()
    )
    if failure_count:
        raise OSError(
            f"{failure_count} objects under {area.root} are missing or of the wrong size, such as {example_key}"
        )
    return results.select(*keep) if keep else None
