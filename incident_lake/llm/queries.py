"""Queries that run each corpus operator with its default settings on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, lit, sha2, shiftright, size

from incident_lake.llm.corpus import in_fold, read_benchmark, read_documents
from incident_lake.llm.decontamination import detect_contamination
from incident_lake.llm.exact_dedup import find_exact_duplicates
from incident_lake.llm.jaccard_join import cluster_by_similarity
from incident_lake.llm.language_id import LanguageIdentifier
from incident_lake.llm.language_model import LanguageModel
from incident_lake.llm.line_dedup import build_line_report
from incident_lake.llm.packing import pack_sequences
from incident_lake.llm.substring_dedup import remove_repeated_spans
from incident_lake.llm.token_counts import length_histogram
from incident_lake.llm.token_store import read_token_store, write_token_store
from incident_lake.llm.tokens import Vocabulary
from incident_lake.sources.scratch import resolve_output_dir

BYTE_LEVEL_VOCABULARY = "byte_bpe_50k.json"
WORD_END_VOCABULARY = "word_bpe_49k.json"


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, excluding one of five folds (``held_out``) from training."""
    docs = read_documents(spark, data_dir)
    held_out = in_fold(5, 0)
    predictions = LanguageIdentifier.fit(docs.filter(~held_out)).predict(docs)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def stored_token_ids(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all documents to a token store, read it back, and return each document's offset, length and checksum."""
    store_dir = resolve_output_dir(spark, output_dir)
    write_token_store(
        read_documents(spark, data_dir),
        Vocabulary.load(BYTE_LEVEL_VOCABULARY),
        store_dir,
    )
    n_tokens = shiftright(length("ids"), 2).cast("bigint")
    stored = read_token_store(spark, store_dir)
    return stored.select(
        "doc_id", "start", n_tokens.alias("n_tokens"), crc32("ids").alias("ids_crc32")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings found in an earlier document, and summarize the removed and retained bytes per document."""
    return remove_repeated_spans(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("starts").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which benchmark items each document contains, allowing up to one edit per ten characters."""
    return detect_contamination(
        read_documents(spark, data_dir), read_benchmark(spark, data_dir)
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicates by linking documents whose five-word shingles have a Jaccard similarity of at least 0.8."""
    return cluster_by_similarity(read_documents(spark, data_dir))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a language model, excluding one of seven folds (``held_out``) from training."""
    docs = read_documents(spark, data_dir)
    held_out = in_fold(7, 2)
    model = LanguageModel.fit(docs.filter(~held_out))
    train_tokens = lit(model.tokens).cast("bigint").alias("train_tokens")
    columns = (
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )
    return model.score(docs).select(*columns)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents by lexical similarity into 4,096-token sequences, and return one row per document fragment."""
    fragments = pack_sequences(
        read_documents(spark, data_dir), Vocabulary.load(WORD_END_VOCABULARY)
    )
    checksum = crc32("ids").alias("ids_crc32")
    return fragments.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def token_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count documents by token length, with the totals that would remain if that length were the context limit."""
    return length_histogram(
        read_documents(spark, data_dir), Vocabulary.load(BYTE_LEVEL_VOCABULARY)
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every line within edit distance 1 of an earlier line, and return the remaining texts."""
    return build_line_report(read_documents(spark, data_dir))


def exact_duplicate_groups(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Group documents with identical text, ignoring ASCII case, and identify the document to keep in each group."""
    return find_exact_duplicates(read_documents(spark, data_dir), output_dir)
