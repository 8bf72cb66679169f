"""Small test corpora. All text is synthetic."""

import os
import random
from collections.abc import Iterable, Mapping
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit
from tokenizers import Tokenizer

_SYLLABLES = {
    "en": ("th", "er", "on", "ing", "wh", "sh", "ed", "ly", "st", "an", "ble", "ea"),
    "de": ("ung", "keit", "sch", "ü", "ge", "pf", "tz", "ein", "ß", "ver", "ich", "ö"),
    "es": ("ción", "ñ", "os", "ado", "ll", "rr", "í", "que", "ja", "ez", "mi", "ó"),
}
_DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
# Column names that collide with those the operators create.
CONFLICTING_COLUMNS = (
    "count",
    "score",
    "row",
    "line",
    "key",
    "bucket",
    "ids",
    "start",
    "removed_lines",
    "class_id",
    "n_tokens",
)


def generate_text(rng: random.Random, num_words: int, lang: str = "en") -> str:
    return " ".join(
        "".join(rng.choices(_SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def apply_random_edits(
    rng: random.Random, text: str, num_edits: int, alphabet: str = "abé😀"
) -> str:
    for _ in range(num_edits):
        position, (num_deleted, num_inserted) = rng.randint(0, len(text)), rng.choice(
            [(1, 0), (0, 1), (1, 1)]
        )
        text = (
            text[:position]
            + rng.choice(alphabet) * num_inserted
            + text[position + num_deleted :]
        )
    return text


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple] | Mapping[int, str | None]
) -> DataFrame:
    """Build a documents DataFrame from ``(doc_id, text[, lang])`` rows, leaving the other columns null."""
    rows = rows.items() if isinstance(rows, Mapping) else rows
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(_DOCUMENT_SCHEMA.names, row)) for row in rows], _DOCUMENT_SCHEMA
        )
    )


@cache
def odd_rows() -> list[tuple]:
    """Return edge cases: nulls in every column, empty and very long texts, and duplicate texts, rows and IDs."""
    rng = random.Random(1)
    passage = generate_text(rng, 80)
    long_line = generate_text(rng, 30_000)
    languages = enumerate([*_SYLLABLES] * 10, start=100)
    rows = [
        (doc_id, "\n".join(generate_text(rng, 30, lang) for _ in range(3)), lang)
        for doc_id, lang in languages
    ]
    return rows + [
        (1, None, "en"),
        (2, "", None),
        (3, " \n\t ", "en"),
        (4, "12345 67890 !!!", "de"),
        (5, "x", None),
        (6, passage, "en"),
        (7, passage, "en"),
        (8, passage.upper(), "en"),
        (9, f"{passage} one more", None),
        (10, f"{generate_text(rng, 40)}\n{passage}\r\n{generate_text(rng, 40)}", "en"),
        (11, long_line, "en"),
        (12, f"{long_line[:90_000]}#{long_line[90_000:]}", "en"),
        (13, "É é  é   ß İ ΟΔΟΣ 😀 it's  <|endoftext|>  x \0 end  ", "es"),
        (14, "é é  é   ß İ ΟΔΟΣ 😀 it's  <|endoftext|>  x \0 end  ", "es"),
        (15, "a" * 3_000, None),
        (16, "a" * 3_001, None),
        (-7, generate_text(rng, 20), "en"),
        (2**62, passage, "en"),
        (17, "the same row twice", "en"),
        (17, "the same row twice", "en"),
        (18, "one of two texts with an id", "en"),
        (18, "the greater of two texts with an id", "en"),
        (18, None, None),
        (None, passage, "en"),
        (None, None, None),
    ]


def make_edge_case_df(spark: SparkSession) -> DataFrame:
    extra_columns = {name: lit("extra") for name in CONFLICTING_COLUMNS} | {
        "tags": create_map(lit("a"), lit(1))
    }
    return make_documents_df(spark, odd_rows()).withColumns(extra_columns)


def texts_by_id(rows: Iterable[tuple]) -> dict[int, str]:
    """Map each non-null ID, in ascending order, to its lexicographically greatest text. Null text becomes empty."""
    return dict(
        sorted((doc_id, text or "") for doc_id, text, *_ in rows if doc_id is not None)
    )


def encode_reference_tokens(
    texts: Mapping[int, str], tokenizer_file: str
) -> dict[int, list[int]]:
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], tokenizer_file)
    )
    return {
        doc_id: [*tokenizer.encode(text, add_special_tokens=False).ids, 2]
        for doc_id, text in texts.items()
    }
