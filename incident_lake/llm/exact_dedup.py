"""Exact deduplication using an extendible hash index on shared storage. Only DataFrame functions are used.

Each text is keyed by its hash. The *directory* maps the leading bits of a key to a *bucket*, which is a range of
keys. A bucket that exceeds its capacity is split on one more bit, and the directory doubles to address both halves.
Each bucket is then processed by one task, which sorts its texts by key and bytes. Hash collisions are resolved by
chaining: different texts with the same key get successive ``link`` numbers, so they are never merged.

Splitting a bucket cannot separate copies of the same text. Hot keys are therefore salted (the ``lane`` column) to
spread them across tasks, and representative texts are then compared across salts.
"""

import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    dense_rank,
    explode,
    expr,
    length,
    lit,
    lower,
    octet_length,
    pmod,
    sha2,
    shiftright,
    shiftrightunsigned,
    sqrt,
    translate,
    when,
    xxhash64,
)

from incident_lake.llm.corpus import select_texts
from incident_lake.operators.skew import (
    MAX_BROADCAST_IDS,
    BROADCAST_ROWS,
    ROWS_PER_SALT,
    broadcast_if_small,
    salt_hot_keys,
)
from incident_lake.sources.scratch import resolve_output_dir, spool, write_table

# The default bucket capacity scales with the corpus, which caps the directory at about twice this many slots.
_MAX_BUCKETS = 1 << 19
_MIN_CAPACITY = 128


def fold_ascii_case(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(octet_length(text) == length(text), lower(text)).otherwise(translated)


def _with_hash_key(docs: DataFrame, key_bits: int) -> DataFrame:
    folded = select_texts(docs).select(
        "doc_id", fold_ascii_case(col("text")).alias("text")
    )
    return folded.withColumn("key", shiftrightunsigned(xxhash64("text"), 64 - key_bits))


def _grow_directory(
    keys: DataFrame, key_count: int, capacity: int, key_bits: int
) -> tuple[DataFrame, int]:
    """Return the directory (``slot``, ``bucket``, ``local_depth``) and its global depth.

    A bucket's id is the lower bound of its key range.
    """
    # At any smaller depth, the average bucket would exceed its capacity.
    depth = max((key_count // capacity).bit_length() - 1, 0)
    slots = keys.sparkSession.range(1 << depth).select(
        col("id").alias("slot"), lit(depth).alias("local_depth")
    )
    while True:
        slot_counts = keys.groupBy(
            shiftright("key", key_bits - depth).alias("slot")
        ).count()
        over_capacity = spool(slot_counts.filter(col("count") > capacity))
        if over_capacity.isEmpty():
            bucket = expr(
                f"shiftleft(shiftright(slot, {depth} - local_depth), {key_bits} - local_depth)"
            )
            return slots.withColumn("bucket", bucket), depth
        depth += 1
        slots = slots.join(over_capacity, "slot", "left").select(
            explode(array(col("slot") * 2, col("slot") * 2 + 1)).alias("slot"),
            when(col("count").isNull(), col("local_depth"))
            .otherwise(depth)
            .alias("local_depth"),
        )


def _assign_buckets(
    rows: DataFrame, directory: DataFrame, depth: int, key_bits: int
) -> DataFrame:
    """Add a ``bucket`` column by looking up each row's key in the directory."""
    slots = broadcast_if_small(
        directory.select("slot", "bucket"), 1 << depth, MAX_BROADCAST_IDS
    )
    return (
        rows.withColumn("slot", shiftright("key", key_bits - depth))
        .join(slots, "slot", "left")
        .drop("slot")
    )


@dataclass(frozen=True)
class HashIndex:
    """A persisted hash index: the ``directory``, and ``pages`` with one row per document, sorted by bucket and key.

    The document with the largest id in each chain link is its ``head``, and only that row stores the text.
    """

    directory: DataFrame
    pages: DataFrame

    @classmethod
    def build(
        cls,
        docs: DataFrame,
        index_dir: str,
        capacity: int | None = None,
        key_bits: int = 62,
    ) -> "HashIndex":
        """Index all documents in a new ``index_dir``, with at most ``capacity`` distinct keys per bucket."""
        rows = _with_hash_key(docs, key_bits)
        keys = spool(rows.groupBy("key").agg(count("*").alias("rows")))
        key_count, row_count = keys.agg(
            count("*"), coalesce(F.sum("rows"), lit(0))
        ).first()
        capacity = capacity or max(_MIN_CAPACITY, key_count // _MAX_BUCKETS)
        directory, depth = _grow_directory(keys, key_count, capacity, key_bits)
        metadata = {"depth": lit(depth), "key_bits": lit(key_bits)}
        directory = write_table(
            directory.withColumns(metadata), f"{index_dir}/directory"
        )

        # Fewer than BROADCAST_ROWS keys can exceed this threshold, so they are safe to broadcast.
        # The square root bounds both the rows per salt and the number of salts.
        hot_keys = keys.filter(col("rows") > max(capacity, row_count // BROADCAST_ROWS))
        salts = broadcast(hot_keys.select("key", ceil(sqrt("rows")).alias("lanes")))
        salt = coalesce(1 + pmod(xxhash64("doc_id"), col("lanes")), lit(0))
        salted = (
            _assign_buckets(rows, directory, depth, key_bits)
            .join(salts, "key", "left")
            .withColumn("lane", salt)
        )

        key_window = Window.partitionBy("bucket", "lane", "key").orderBy("text")
        text_window = key_window.rangeBetween(Window.currentRow, Window.currentRow)
        ranked = salted.repartition("bucket", "lane").select(
            "bucket",
            "lane",
            "key",
            "doc_id",
            "text",
            dense_rank().over(key_window).alias("link"),
            F.max("doc_id").over(text_window).alias("head"),
            count("*").over(text_window).alias("copies"),
        )
        pages = ranked.withColumn("text_sha256", sha2("text", 256))
        pages = pages.withColumn(
            "text", when(col("doc_id") == col("head"), col("text"))
        )
        pages.write.parquet(f"{index_dir}/pages", compression="zstd")
        return cls.open(docs.sparkSession, index_dir)

    @classmethod
    def open(cls, spark: SparkSession, index_dir: str) -> "HashIndex":
        """Load an index that ``build`` wrote to ``index_dir``."""
        return cls(
            spark.read.parquet(f"{index_dir}/directory"),
            spark.read.parquet(f"{index_dir}/pages"),
        )

    def _heads(self) -> DataFrame:
        return self.pages.filter(col("text").isNotNull())

    def groups(self) -> DataFrame:
        """Return every indexed document with its ``keep_id``, ``group_size`` and ``text_sha256``."""
        is_salted = col("lane") > 0
        window = Window.partitionBy("key", "text")
        merged = (
            self._heads()
            .filter(is_salted)
            .select(
                "head",
                F.max("head").over(window).alias("keep_id"),
                F.sum("copies").over(window).alias("group_size"),
            )
        )
        unsalted = self.pages.filter(~is_salted).withColumnsRenamed(
            {"head": "keep_id", "copies": "group_size"}
        )
        columns = ["doc_id", "keep_id", "group_size", "text_sha256"]
        return unsalted.select(columns).union(
            self.pages.filter(is_salted).join(merged, "head").select(columns)
        )

    def look_up(
        self, docs: DataFrame, copies_per_task: int = ROWS_PER_SALT
    ) -> DataFrame:
        """Return ``doc_id`` and ``keep_id`` for each document in ``docs`` whose text is already in the index.

        Hot keys in ``docs`` are salted across several tasks, with ``copies_per_task`` rows in each.
        """
        depth, key_bits = self.directory.select("depth", "key_bits").first()
        entries = (
            self._heads()
            .groupBy("bucket", "key", "text")
            .agg(F.max("head").alias("keep_id"))
        )
        probes = _assign_buckets(
            _with_hash_key(docs, key_bits), self.directory, depth, key_bits
        )
        probes, entries = salt_hot_keys(
            probes, entries, "key", "doc_id", copies_per_task
        )
        return probes.join(entries, ["bucket", "key", "_salt", "text"]).select(
            "doc_id", "keep_id"
        )


def find_exact_duplicates(
    docs: DataFrame,
    index_dir: str | None = None,
    capacity: int | None = None,
    key_bits: int = 62,
) -> DataFrame:
    """Group documents with identical text after ASCII case folding, marking each group's largest ``doc_id`` as kept.

    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and the case-folded text's ``text_sha256`` for every
    document. Null and duplicate handling follows ``corpus``, so null and empty texts form one group. The index is
    written to ``index_dir``.
    """
    groups = HashIndex.build(
        docs, resolve_output_dir(docs.sparkSession, index_dir), capacity, key_bits
    ).groups()
    is_canonical = col("doc_id") == col("keep_id")
    return groups.select(
        "doc_id", "keep_id", "group_size", is_canonical.alias("kept"), "text_sha256"
    )
