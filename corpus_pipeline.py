"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output, and the input table directory. All stages except the
last preserve the input schema. Edge cases follow ``incident_lake.llm.corpus``: rows with a null ``doc_id`` are
dropped, rows are deduplicated by id, extra columns pass through, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from incident_lake.llm.corpus import read_benchmark, read_documents, exclude_documents
from incident_lake.llm.decontamination import detect_contamination, with_long_lines
from incident_lake.llm.jaccard_join import cluster_by_similarity
from incident_lake.llm.language_id import LanguageIdentifier
from incident_lake.llm.line_dedup import drop_repeated_lines
from incident_lake.llm.packing import pack_sequences
from incident_lake.llm.queries import WORD_END_VOCABULARY
from incident_lake.llm.tokens import Vocabulary
from incident_lake.sources.scratch import spool

MIN_LANGUAGE_SCORE = 0.5


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language identifier on the labelled documents and drop documents scoring below ``MIN_LANGUAGE_SCORE``.

    Null texts and texts with no letters score 0 and are dropped. If no document is labelled, all are dropped.
    """
    predictions = LanguageIdentifier.fit(docs).predict(docs)
    return exclude_documents(
        docs, predictions.filter(col("score") < MIN_LANGUAGE_SCORE)
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines within edit distance 1 of an earlier line, and drop documents left empty as a result.

    Short lines are removed only if they are exact duplicates. Texts that were already null or empty are kept.
    ``n_chars`` is recomputed from the deduplicated text.
    """
    return drop_repeated_lines(docs).withColumn(
        "n_chars", length("text").cast("bigint")
    )


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate cluster. Texts with no words form one cluster."""
    return exclude_documents(
        docs, cluster_by_similarity(docs).filter(col("doc_id") != col("class_id"))
    )


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts never match.

    A single long line from an item also counts as a match, because line deduplication has already removed the inner
    lines of items that leaked more than once.
    """
    return exclude_documents(
        docs,
        detect_contamination(
            docs, with_long_lines(read_benchmark(spark, sf_dir))
        ).filter("contaminated"),
    )


def pack_with_neighbours(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Pack documents into 4,096-token sequences and return the chunks with their ids.

    A null or empty text is encoded as a single end token.
    """
    return pack_sequences(docs, Vocabulary.load(WORD_END_VOCABULARY))


STAGES = [
    ("language_id", keep_identified_languages),
    ("line_dedup", remove_repeated_lines),
    ("jaccard_join", keep_one_of_near_duplicates),
    ("decontamination", remove_contaminated),
    ("packing", pack_with_neighbours),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared directory."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = spool(stage(spark, docs, sf_dir))
    return docs
