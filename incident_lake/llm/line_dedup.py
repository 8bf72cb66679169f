"""Exact and near-duplicate line detection with a deletion-neighbourhood join, using only DataFrame functions.

Two lines within edit distance k can be made equal by deleting at most k characters from each. Each line therefore
emits a hashed join key per deletion variant. Lines are joined on that key, their edit distance is verified, and the
first occurrence is kept. Two lossless steps reduce the cost: exact duplicates are collapsed to their first
occurrence, and lines that share no segment with another line are pruned, since they cannot have a near-duplicate.
"""

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    array_max,
    array_min,
    array_remove,
    bit_xor,
    btrim,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    floor,
    get,
    lead,
    least,
    left,
    levenshtein,
    lit,
    overlay,
    posexplode,
    regexp_extract_all,
    right,
    sequence,
    sha2,
    sort_array,
    split,
    struct,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
)

from incident_lake.llm.corpus import (
    deduplicate_by_id,
    materialize_with_broadcast_hint,
    select_texts,
)
from incident_lake.operators.skew import lookup_join, choose_task_count
from incident_lake.sources.scratch import spool

_LINE_KEYS = ["doc_id", "line_no"]
_BLOCK_CHARS = 32
_CHARS_PER_TASK = 2_000_000


def _explode_lines(texts: DataFrame) -> DataFrame:
    """Explode texts into trimmed, non-blank lines with their zero-based line numbers."""
    lines = texts.select(
        "doc_id", posexplode(split("text", "\n")).alias("line_no", "line")
    )
    return lines.withColumn("line", _trim_line(col("line"))).filter(col("line") != "")


def _trim_line(line: Column) -> Column:
    return btrim(line, lit(" \t\r"))


def _segment_probes(line: Column, length: Column, max_edits: int) -> Column:
    """Return segment hashes to use as blocking keys: lines within ``max_edits`` edits share at least one.

    The longer line is split into ``max_edits + 1`` segments. At least one must appear unchanged in the shorter
    line, with its shift bounded by the number of edits before and after it.
    """
    probes, num_segments = [], max_edits + 1
    for length_diff in range(num_segments):
        longer_length = length + length_diff
        for segment in range(num_segments):
            start, end = (
                floor(longer_length / num_segments * bound).cast("int")
                for bound in (segment, segment + 1)
            )
            for shift in range(-segment, segment + 1):
                if abs(shift + length_diff) <= max_edits - segment:
                    probes.append(
                        xxhash64(
                            longer_length,
                            lit(segment),
                            line.substr(start + shift + 1, end - start),
                        )
                    )
    return array(*probes)


def _find_candidate_lines(texts: DataFrame, distinct_lines: DataFrame) -> DataFrame:
    """Return the key and text of each distinct line that shares a probe with another line."""
    probes = distinct_lines.select(
        *_LINE_KEYS, explode(array_distinct("probes")).alias("probe")
    )
    shared_probes = probes.groupBy("probe").count().filter(col("count") > 1)
    matched = lookup_join(probes, shared_probes, "probe", "doc_id").filter(
        col("count").isNotNull()
    )
    line_numbers = materialize_with_broadcast_hint(
        matched.groupBy("doc_id").agg(collect_set("line_no").alias("wanted")),
        48 + 4 * F.size("wanted"),
    )
    doc_lines = texts.join(line_numbers, "doc_id").select(
        "doc_id", "wanted", split("text", "\n").alias("lines")
    )
    candidates = doc_lines.select("doc_id", "lines", explode("wanted").alias("line_no"))
    return spool(
        candidates.select(
            *_LINE_KEYS, _trim_line(get("lines", col("line_no"))).alias("line")
        )
    )


def _delete_char(text: Column, position: Column) -> Column:
    return overlay(text, lit(""), position, 1)


def _generate_deletion_variants(lines: DataFrame, gap_cols: list[str]) -> DataFrame:
    """Return one row per deletion variant, with its hash and the gap positions within it (0 if unused).

    A variant's hash is the XOR of its indexed block hashes. Blocks before the last deletion are unchanged and those
    after it shift by one character, so each variant rehashes only one block, regardless of line length.
    """
    prev_gap = lit(0)
    for gap in gap_cols[:-1]:
        lines = lines.withColumn(
            gap, explode(sequence(lit(0), F.length("line")))
        ).filter(col(gap) >= prev_gap)
        line, prev_gap = col("line"), col(gap)
        lines = lines.withColumn(
            "line", when(prev_gap > 0, _delete_char(line, prev_gap)).otherwise(line)
        )

    def hash_block(block: Column) -> Column:
        return xxhash64("block_no", block).bitwiseXOR(xxhash64("block_no", lit("")))

    block_array = regexp_extract_all("line", lit(f"(?s).{{1,{_BLOCK_CHARS}}}"), 0)
    blocks = lines.select(
        *_LINE_KEYS, *gap_cols[:-1], posexplode(block_array).alias("block_no", "block")
    )
    running_window = Window.partitionBy(*_LINE_KEYS, *gap_cols[:-1]).orderBy("block_no")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    blocks = blocks.withColumn(
        "wide", concat("block", left(lead("block", 1, "").over(running_window), lit(1)))
    )
    block_hash = hash_block(col("block"))
    shifted_hash = hash_block(substring("wide", 2, _BLOCK_CHARS))
    prefix_hash = bit_xor(block_hash).over(running_window).bitwiseXOR(block_hash)
    suffix_hash = (
        bit_xor(shifted_hash)
        .over(full_window)
        .bitwiseXOR(bit_xor(shifted_hash).over(running_window))
    )
    blocks = blocks.withColumns(
        {
            "others": prefix_hash.bitwiseXOR(suffix_hash),
            "intact": bit_xor(block_hash).over(full_window),
        }
    )

    block_pos = col("at")
    gap = col("block_no") * _BLOCK_CHARS + col("at")
    deletions = blocks.withColumn(
        "at", explode(sequence(least("block_no", lit(1)), F.length("block")))
    )
    deletion_hash = col("others").bitwiseXOR(
        hash_block(_delete_char(col("wide"), block_pos))
    )
    variant = when(block_pos == 0, col("intact")).otherwise(deletion_hash)
    return deletions.filter(gap >= prev_gap).select(
        variant.alias("variant"), *_LINE_KEYS, *gap_cols[:-1], gap.alias(gap_cols[-1])
    )


def _find_candidate_pairs(variants: DataFrame, gap_cols: list[str]) -> DataFrame:
    """Return (``later``, ``earlier``) pairs of lines that share a variant, with each line's key and gaps.

    A gap is either *paired* with the other line's gap at the same position (a substitution) or unpaired (a deletion).
    Lines that produce a variant with the same paired gaps and unpaired count match the same lines on that variant.
    Only the earliest of each such group is joined, giving a few pairs per line instead of a quadratic number.
    """
    shared = variants.withColumn(
        "lines", count("*").over(Window.partitionBy("variant"))
    ).filter(col("lines") > 1)
    shared = spool(shared.drop("lines"))
    gap_subsets = [
        subset
        for size in range(len(gap_cols) + 1)
        for subset in combinations(gap_cols, size)
    ]
    pairings = array_distinct(
        array(*(array_remove(array(lit(0), *subset), 0) for subset in gap_subsets))
    )
    line = struct(*_LINE_KEYS, array_remove(array(*gap_cols), 0).alias("gaps"))
    alignments = shared.select(
        "variant", line.alias("later"), explode(pairings).alias("paired")
    )
    num_unpaired = F.size("later.gaps") - F.size("paired")
    earliest = alignments.groupBy("variant", "paired", num_unpaired.alias("lone")).agg(
        F.min("later").alias("earlier")
    )
    earlier, later = (
        struct(f"{side}.doc_id", f"{side}.line_no") for side in ("earlier", "later")
    )
    is_candidate = (F.size("later.gaps") + col("lone") <= len(gap_cols)) & (
        earlier < later
    )
    # Force a sort-merge join: repetitive lines compress so well in Parquet that Spark would broadcast their variants.
    pairs = alignments.join(earliest.hint("merge"), ["variant", "paired"]).filter(
        is_candidate
    )
    return (
        pairs.groupBy(earlier, later)
        .agg(F.min(struct("later", "earlier")).alias("pair"))
        .select("pair.*")
    )


def _find_near_duplicates(
    texts: DataFrame, distinct_lines: DataFrame, max_edits: int
) -> DataFrame:
    """Return the keys of distinct lines that are within ``max_edits`` edits of an earlier line."""
    lines = _find_candidate_lines(texts, distinct_lines)
    gap_cols = [f"gap_{i}" for i in range(max_edits)]
    total_chars = lines.agg(F.sum(F.length("line"))).first()[0] or 0
    partitioned = lines.repartition(
        choose_task_count(texts.sparkSession, total_chars // _CHARS_PER_TASK),
        *_LINE_KEYS,
    )
    pairs = _find_candidate_pairs(
        _generate_deletion_variants(partitioned, gap_cols), gap_cols
    )
    for side in ("later", "earlier"):
        side_lines = lines.select(
            *(col(name).alias(f"{side}_{name}") for name in lines.columns)
        )
        pairs = pairs.join(
            side_lines.hint("merge"),
            [col(f"{side}.{name}") == col(f"{side}_{name}") for name in _LINE_KEYS],
        )

    # Use equality instead of Levenshtein before the first gap and after the last, which keeps long lines cheap.
    later = col("later_line")
    earlier = col("earlier_line")
    all_gaps = concat("later.gaps", "earlier.gaps")
    prefix_len = array_min(all_gaps) - 1
    suffix_len = F.length(later) - F.size("later.gaps") - array_max(all_gaps) + 1
    edit_spans = (
        line.substr(prefix_len + 1, F.length(line) - prefix_len - suffix_len)
        for line in (later, earlier)
    )
    ends_match = (left(later, prefix_len) == left(earlier, prefix_len)) & (
        right(later, suffix_len) == right(earlier, suffix_len)
    )
    return pairs.filter(ends_match & (levenshtein(*edit_spans, max_edits) >= 0)).select(
        "later.doc_id", "later.line_no"
    )


def find_repeated_lines(
    docs: DataFrame, max_edits: int = 1, min_chars: int = 10
) -> DataFrame:
    """Return ``doc_id`` and ``removed_lines`` (sorted, zero-based) for each document that has duplicate lines.

    A line is a duplicate if an earlier input line, ordered by ``doc_id`` and line number, is within ``max_edits``
    character insertions, deletions or substitutions. Lines are split on LF and trimmed of spaces, tabs and CRs before
    comparison. Blank lines are always kept. Lines shorter than ``min_chars`` characters require an exact match, since
    they are often similar by chance. A line of n characters has about n ** ``max_edits`` variants.
    """
    if not 0 <= max_edits < min_chars:
        raise ValueError("max_edits must be at least 0 and less than min_chars")
    texts = select_texts(docs)
    lines = _explode_lines(texts)
    digest = substring(unhex(sha2("line", 256)), 1, 16)
    probes = when(
        col("chars") >= min_chars, _segment_probes(col("line"), col("chars"), max_edits)
    )
    fingerprints = lines.withColumn("chars", F.length("line")).select(
        *_LINE_KEYS, digest.alias("digest"), probes.alias("probes")
    )
    distinct_lines = spool(
        fingerprints.groupBy("digest")
        .agg(F.min(struct(*_LINE_KEYS, "probes")).alias("first"))
        .select("first.*")
    )
    duplicates = lines.select(_LINE_KEYS).join(distinct_lines, _LINE_KEYS, "left_anti")
    if max_edits:
        duplicates = duplicates.union(
            _find_near_duplicates(texts, distinct_lines, max_edits)
        )
    by_document = duplicates.groupBy("doc_id").agg(
        sort_array(collect_set("line_no")).alias("removed_lines")
    )
    return materialize_with_broadcast_hint(
        by_document, 48 + 4 * F.size("removed_lines")
    )


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    def filter_lines(lines: Column) -> Column:
        return transform(
            array_except(sequence(lit(0), F.size(lines) - 1), line_numbers),
            lambda i: lines[i],
        )

    # Wrap the lines in a single-element array so that Spark splits the text only once.
    remaining_lines = transform(array(split(text, "\n")), filter_lines)[0]
    return when(line_numbers.isNull(), text).otherwise(
        array_join(remaining_lines, "\n")
    )


def build_line_report(
    docs: DataFrame, max_edits: int = 1, min_chars: int = 10
) -> DataFrame:
    """Return ``doc_id``, ``n_lines``, ``n_removed``, ``removed_lines`` and deduplicated ``text`` for every document.

    See ``find_repeated_lines`` for the matching rules and ``corpus`` for how irregular rows are handled.
    An empty text counts as one line, which is kept.
    """
    removed_lines = coalesce("removed_lines", array().cast("array<int>"))
    return (
        select_texts(docs)
        .join(find_repeated_lines(docs, max_edits, min_chars), "doc_id", "left")
        .select(
            "doc_id",
            F.size(split("text", "\n")).cast("bigint").alias("n_lines"),
            F.size(removed_lines).cast("bigint").alias("n_removed"),
            removed_lines.alias("removed_lines"),
            _remove_lines(col("text"), col("removed_lines")).alias("text"),
        )
    )


def drop_repeated_lines(
    docs: DataFrame, max_edits: int = 1, min_chars: int = 10
) -> DataFrame:
    """Remove the lines flagged by ``find_repeated_lines``, preserving all document columns.

    Documents left blank by the removal are dropped. Those with no duplicates are unchanged, even if their text is null.
    """
    unique_docs = deduplicate_by_id(docs)
    duplicates = find_repeated_lines(docs, max_edits, min_chars)
    joined = unique_docs.select("doc_id", struct("*").alias("row")).join(
        duplicates, "doc_id", "left"
    )
    cleaned = joined.withColumn(
        "text", _remove_lines(col("row.text"), col("removed_lines"))
    )
    retained = cleaned.filter(col("removed_lines").isNull() | col("text").rlike(r"\S"))
    return retained.select(
        col("row").withField("text", col("text")).alias("row")
    ).select("row.*")
