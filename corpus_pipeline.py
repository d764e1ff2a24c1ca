"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. All but the last
return the ``documents`` schema. Every stage drops rows with a null ``doc_id``, deduplicates by ``doc_id``
(keeping the maximum text), ignores extra columns, never truncates text, and returns no rows for empty input.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from spinney.llm.corpus import deduplicate_by_id, read_corpus
from spinney.llm.decontamination import decontaminate
from spinney.llm.language import (
    UNDETERMINED,
    filter_by_language_confidence,
    train_language_model,
)
from spinney.llm.line_dedup import dedup_lines
from spinney.llm.near_dedup import drop_near_duplicates
from spinney.llm.packing import tokenize_and_split, pack_pieces
from spinney.llm.tokens import WordEncoder
from spinney.scratch import drop_materialized, materialize

logger = logging.getLogger(__name__)

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents that are confidently classified as one of the corpus's labelled languages.

    Null texts, texts without letters and ties between two languages are dropped. A document's own ``lang``
    is not used for prediction, so it may be null. If the corpus has no labels at all, the language filter
    is skipped and a warning is logged.
    """
    model = train_language_model(read_corpus(spark, sf_dir))
    if model.languages == (UNDETERMINED,):
        logger.warning(
            "no document of %s has a label in lang, so none is dropped for its language",
            sf_dir,
        )
        return deduplicate_by_id(docs.select(*DOCUMENT_COLUMNS))
    return filter_by_language_confidence(docs.select(*DOCUMENT_COLUMNS), model)


def remove_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove boilerplate lines and drop documents that become blank as a result.

    A duplicated line is kept in the document with the highest ``doc_id``. Null and empty texts are unchanged.
    """
    deduped_df = dedup_lines(docs.select(*DOCUMENT_COLUMNS))
    is_unchanged = col("n_dropped") == 0
    n_chars = when(is_unchanged, col("n_chars")).otherwise(length("text"))
    filtered_df = deduped_df.filter(is_unchanged | col("text").rlike(r"\S"))
    return filtered_df.withColumn("n_chars", n_chars).select(*DOCUMENT_COLUMNS)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents using five-word shingles and a similarity threshold of 0.8.

    The lowest ``doc_id`` in each group is kept. Null texts and texts without words never match and are kept.
    """
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS), words=5, similarity=0.8)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item or an excerpt of one. Null and empty texts are kept."""
    return decontaminate(
        deduplicate_by_id(docs.select(*DOCUMENT_COLUMNS)),
        read_corpus(spark, sf_dir, "benchmark"),
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and assign each piece, with its ids, a position in a 4,096-token sequence.

    A null or empty text encodes to just the end token. Pieces of equal length are packed in id order.
    """
    return pack_pieces(tokenize_and_split(docs, WordEncoder()))


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_shared_lines),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents``. Each result is written as Parquet and read by the next stage."""
    docs = read_corpus(spark, sf_dir)
    for _, stage in STAGES:
        previous_docs = docs
        docs = materialize(stage(spark, docs, sf_dir))
        drop_materialized(previous_docs)
    return docs
