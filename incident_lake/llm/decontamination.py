"""Detect documents that contain an exact or approximate match of a benchmark item, using pigeonhole filtering.

An item that allows k edits is split into k + 1 seeds, so every occurrence contains at least one seed unchanged.
An Aho-Corasick automaton finds all exact seed hits in one pass over the texts, and Myers' algorithm verifies them
in two stages. The first checks only the *section* of up to four seeds around a hit: by the same principle, some
section of a true occurrence has fewer edits than seeds. The second checks the full item at the few remaining
candidate positions.

The corpus is never shuffled. Items are processed in blocks of bounded size, with one corpus scan per block.
"""

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_min,
    col,
    collect_list,
    explode,
    flatten,
    length,
    size,
    sort_array,
    split,
)

from incident_lake.functions.numbers import integer_divide
from incident_lake.llm.batches import (
    sizes_to_offsets,
    chunks,
    map_batches,
    chunk_by_size,
    concat_ranges,
)
from incident_lake.llm.corpus import select_texts
from incident_lake.llm.edit_search import min_edit_distance, min_edit_distances
from incident_lake.operators.ordering import with_running_totals
from incident_lake.sources.scratch import spool

_CHUNK_BYTES = 1 << 20
_HIT_BATCH_SIZE = 8_192
_SECTION_PIECES, _SECTION_CHARS = 4, 64
# Sections are compared by the low bits of each character, so collisions can only underestimate the distance.
_ALPHABET_SIZE = 128
_SEPARATORS = bytes(
    code if code >= 128 or chr(code).isalnum() else ord(" ") for code in range(256)
)


def normalise(text: str) -> str:
    """Lowercase the text and collapse each run of non-alphanumeric ASCII characters into a single space."""
    return b" ".join(text.lower().encode().translate(_SEPARATORS).split()).decode()


def _to_symbols(text: str) -> np.ndarray:
    return (np.frombuffer(text.encode("utf-32-le"), np.uint32) % _ALPHABET_SIZE).astype(
        np.uint8
    )


class _Matcher:
    """Approximate matcher that indexes the seeds and sections of one block of normalised items."""

    def __init__(self, items: list[tuple[int, str]], error_rate: float) -> None:
        self.items = [
            (item_id, text, int(len(text) * error_rate + 1e-9))
            for item_id, text in items
        ]
        sections = []
        masks = []
        postings = defaultdict(list)
        for item_idx, (_, text, max_edits) in enumerate(self.items):
            seeds = np.array(
                list(pairwise(np.arange(max_edits + 2) * len(text) // (max_edits + 1)))
            )
            seeds_per_section = np.clip(
                _SECTION_CHARS // np.diff(seeds).max(), 1, _SECTION_PIECES
            )
            for group in np.array_split(seeds, -(-len(seeds) // seeds_per_section)):
                start = group[0, 0]
                section = text[group[0, 0] : group[-1, 1]][:_SECTION_CHARS]
                for seed_start, seed_end in group:
                    postings[text[seed_start:seed_end]].append(
                        (len(sections), seed_end - 1 - start)
                    )
                sections.append((item_idx, start, len(section), len(group) - 1))
                masks.append(np.zeros(_ALPHABET_SIZE, np.uint64))
                np.bitwise_or.at(
                    masks[-1],
                    _to_symbols(section),
                    np.uint64(1) << np.arange(len(section), dtype=np.uint64),
                )
        (
            self.section_items,
            self.section_starts,
            self.section_lengths,
            self.section_budgets,
        ) = np.array(sections).T
        self.masks = np.array(masks)
        self.use_edges = sizes_to_offsets(
            np.array([len(entries) for entries in postings.values()])
        )
        self.use_sections, self.use_ends = np.concatenate(list(postings.values())).T
        self.automaton = ahocorasick.Automaton()
        for seed_idx, seed in enumerate(postings):
            self.automaton.add_word(seed, seed_idx)
        self.automaton.make_automaton()

    def _likely_places(self, text: str) -> Iterator[tuple[int, int, int]]:
        """Yield (hit position, item index, item start assuming no edits) for each hit whose section matches."""
        hits = np.fromiter(
            self.automaton.iter(text), [("end", np.int64), ("piece", np.int64)]
        )
        symbols = _to_symbols(text)
        counts = np.diff(self.use_edges)[hits["piece"]]
        for batch in chunk_by_size(counts, _HIT_BATCH_SIZE):
            postings = concat_ranges(
                self.use_edges[hits["piece"][batch]], counts[batch]
            )
            ends = np.repeat(hits["end"][batch], counts[batch])
            sections = self.use_sections[postings]
            starts = ends - self.use_ends[postings]
            max_edits = self.section_budgets[sections]
            span = (self.section_lengths[sections] + 2 * max_edits).max()
            dists = min_edit_distances(
                self.masks,
                self.section_lengths,
                sections,
                symbols,
                starts - max_edits,
                span,
            )
            matched = dists <= max_edits
            item_starts = starts[matched] - self.section_starts[sections[matched]]
            yield from zip(
                ends[matched].tolist(),
                self.section_items[sections[matched]].tolist(),
                item_starts.tolist(),
            )

    def search(self, texts: list[str]) -> Iterator[tuple[int, int, int]]:
        """Yield (text index, item id, minimum edit distance) for each item found in each normalised text."""
        offsets = sizes_to_offsets(np.array([len(text) + 1 for text in texts]))
        candidates = defaultdict(set)
        for position, item_idx, item_start in self._likely_places("\n".join(texts)):
            text_idx = int(offsets.searchsorted(position, side="right")) - 1
            candidates[text_idx, item_idx].add(item_start - int(offsets[text_idx]))
        for (text_idx, item_idx), item_starts in candidates.items():
            (item_id, pattern, max_edits), windows = self.items[item_idx], []
            for item_start in sorted(item_starts):
                overlaps = windows and item_start - max_edits <= windows[-1][1]
                start = windows.pop()[0] if overlaps else max(item_start - max_edits, 0)
                windows.append((start, item_start + len(pattern) + max_edits))
            distance = min(
                min_edit_distance(pattern, texts[text_idx][start:end])
                for start, end in windows
            )
            if distance <= max_edits:
                yield text_idx, item_id, distance


def _scan(
    texts: DataFrame, items: list[tuple[int, str]], error_rate: float
) -> DataFrame:
    def match_items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = _Matcher(items, error_rate) if items else None
        matches_type = pa.list_(
            pa.struct({"item_id": pa.int64(), "distance": pa.int32()})
        )
        for chunk in chunks(batches, _CHUNK_BYTES):
            matches = [[] for _ in range(len(chunk))]
            if matcher:
                for text_idx, *match in matcher.search(
                    [normalise(text) for text in chunk["text"].to_pylist()]
                ):
                    matches[text_idx].append(tuple(match))
            yield pa.record_batch(
                {"doc_id": chunk["doc_id"], "matches": pa.array(matches, matches_type)}
            )

    return spool(
        map_batches(
            texts,
            match_items,
            "doc_id bigint, matches array<struct<item_id: bigint, distance: int>>",
        )
    )


def with_long_lines(benchmark: DataFrame, min_chars: int = 50) -> DataFrame:
    """Add each item's long lines as extra rows with the same id, to match documents that had lines removed."""
    lines = benchmark.select("item_id", explode(split("text", "\n")).alias("text"))
    return benchmark.select("item_id", "text").union(
        lines.filter(length("text") >= min_chars)
    )


def detect_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    error_rate: float = 0.1,
    min_chars: int = 16,
    block_chars: int = 1 << 20,
) -> DataFrame:
    """Return each document's ``doc_id``, ``contaminated`` flag, matched ``item_ids`` and their ``least_distance``.

    A document matches an item (``item_id``, ``text``) if, after ``normalise``, it has a substring within
    ``floor(error_rate * item length)`` character edits of the item. Null items are ignored, as are items shorter
    than ``min_chars``, which would match by chance. An item with a null id flags the document but is not listed,
    and duplicate items are listed once. See ``corpus`` for null and duplicate handling in documents; an empty
    document is never contaminated.
    """
    if not 0 <= error_rate < 1 or min_chars < 1:
        raise ValueError(
            "error_rate must be from 0 to below 1, and min_chars at least 1"
        )
    texts = select_texts(docs)
    items = benchmark.select(col("item_id").cast("bigint"), "text").filter(
        col("text").isNotNull()
    )
    with_totals = with_running_totals(
        items.distinct(), ["item_id", "text"], {"chars": length("text")}
    )
    blocks = spool(
        with_totals.select(
            "item_id", "text", integer_divide(col("chars"), block_chars).alias("block")
        )
    )
    scans = []
    for block in [row.block for row in blocks.select("block").distinct().collect()] or [
        0
    ]:
        block_items = [
            (row.item_id, normalise(row.text))
            for row in blocks.filter(col("block") == block).collect()
        ]
        scans.append(
            _scan(
                texts,
                [item for item in block_items if len(item[1]) >= min_chars],
                error_rate,
            )
        )
    merged = (
        reduce(DataFrame.union, scans)
        .groupBy("doc_id")
        .agg(flatten(collect_list("matches")).alias("matches"))
    )
    return merged.select(
        "doc_id",
        (size("matches") > 0).alias("contaminated"),
        sort_array(array_distinct(array_compact("matches.item_id"))).alias("item_ids"),
        array_min("matches.distance").alias("least_distance"),
    )
