"""Test line deduplication against a brute-force comparison of each line with all earlier lines."""

import os
import random

import pytest

from incident_lake.llm.line_dedup import drop_repeated_lines, build_line_report
from tests.helpers import assert_rows
from tests.llm.corpora import apply_random_edits, make_documents_df, generate_text


def is_within_edit_distance(left: str, right: str, max_edits: int) -> bool:
    if abs(len(left) - len(right)) > max_edits or max_edits == 0:
        return left == right
    prefix_len = len(os.path.commonprefix([left, right]))
    return any(
        is_within_edit_distance(
            left[prefix_len + a :], right[prefix_len + b :], max_edits - 1
        )
        for a, b in ((1, 0), (0, 1), (1, 1))
    )


def expected_line_dedup(
    texts: dict[int, str], max_edits: int = 1, min_chars: int = 10
) -> list[dict]:
    seen_long, seen_short, rows = set(), set(), []
    for doc_id, text in texts.items():
        lines, removed = text.split("\n"), []
        for line_no, line in enumerate(line.strip(" \t\r") for line in lines):
            if len(line) >= min_chars:
                removed += [line_no] * any(
                    is_within_edit_distance(line, seen_line, max_edits)
                    for seen_line in seen_long
                )
                seen_long.add(line)
            elif line:
                removed += [line_no] * (line in seen_short)
                seen_short.add(line)
        deduped_text = "\n".join(
            line for line_no, line in enumerate(lines) if line_no not in removed
        )
        counts = {"n_lines": len(lines), "n_removed": len(removed)}
        rows.append(
            {"doc_id": doc_id, "removed_lines": removed, "text": deduped_text} | counts
        )
    return rows


def test_line_report_matches_brute_force(corpus):
    assert_rows(build_line_report(corpus.docs), expected_line_dedup(corpus.texts))


@pytest.mark.parametrize("max_edits", [0, 1, 2])
def test_detects_near_duplicates_for_any_edit_type_and_position(spark, max_edits):
    rng = random.Random(max_edits)
    originals = [
        generate_text(rng, 30)[:length] + "."
        for length in (9, 30, 31, 32, 33, 63, 64, 65)
    ]
    originals += [
        "".join(rng.choices("ab", k=length)) for length in (4, 6, 8, 8, 33)
    ] + ["-" * 40]
    lines = [
        apply_random_edits(rng, rng.choice(originals), rng.randint(0, 3))
        for _ in range(800)
    ]
    texts = {n: "\n".join(lines[n::200]) for n in range(200)}
    assert_rows(
        build_line_report(make_documents_df(spark, texts), max_edits, 3),
        expected_line_dedup(texts, max_edits, 3),
    )


def test_keeps_only_first_occurrence_of_short_footer(spark):
    rng = random.Random(3)
    bodies = {
        n: f"{generate_text(rng, 12)}\n\n{generate_text(rng, 12)}" for n in range(60)
    }
    texts = {n: f"{body}\n Share.\r" for n, body in bodies.items()}
    texts |= {60: texts[5], 61: "Shore.\nx\n \nx\n \nx"}
    deduped_df = drop_repeated_lines(make_documents_df(spark, texts))
    assert dict(deduped_df.select("doc_id", "text").collect()) == bodies | {
        0: texts[0],
        61: "Shore.\nx\n \n ",
    }


def test_drops_documents_left_blank_after_deduplication(spark):
    texts = {
        1: "the first line\n}",
        2: "  the first lime\r\n\n",
        3: None,
        4: "the first line\n}\nanother line",
    }
    expected = {1: texts[1], 3: None, 4: "another line"}
    deduped_df = drop_repeated_lines(make_documents_df(spark, texts))
    assert dict(deduped_df.select("doc_id", "text").collect()) == expected
    assert deduped_df.columns == ["doc_id", "text", "lang", "source", "n_chars"]
