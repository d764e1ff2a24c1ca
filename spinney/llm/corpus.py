"""Corpus table schemas and helpers for reading, deduplicating and joining documents."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, expr, max_by, struct

from spinney.limits import get_max_broadcast_rows
from spinney.scratch import materialize_with_aggregate

# Number of ids that count as one row toward the broadcast limit.
IDS_PER_ROW = 16
SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "pages": "page_id bigint, url string, html string",
    "benchmark": "item_id bigint, text string",
    "embeddings": "vec_id bigint, embedding array<float>",
}


def read_corpus(
    spark: SparkSession, directory: str, name: str = "documents"
) -> DataFrame:
    """Read ``<directory>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{directory}/{name}.parquet")


def deduplicate_by_id(
    df: DataFrame, id_col: str = "doc_id", content_col: str = "text"
) -> DataFrame:
    """Drop rows with a null id and keep the row with the greatest ``content_col`` value for each id.

    Only the ids are shuffled unless duplicates are found.
    """
    df = df.filter(col(id_col).isNotNull())
    if df.groupBy(id_col).count().filter("count > 1").isEmpty():
        return df
    return (
        df.groupBy(id_col)
        .agg(max_by(struct("*"), struct(content_col)).alias("row"))
        .select("row.*")
    )


def text_bytes() -> Column:
    """Return the ``text`` column as UTF-8 bytes, treating null as empty."""
    return expr("binary(coalesce(string(text), '')) AS text")


def select_document_bytes(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text`` as bytes, to avoid conflicts with other columns."""
    return docs.select(col("doc_id").cast("bigint"), text_bytes())


def join_annotations(
    docs: DataFrame, annotations: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join narrow annotation rows to documents, using a shuffle hash join to avoid sorting the text."""
    return docs.join(annotations.hint("shuffle_hash"), "doc_id", how)


def exclude_documents(docs: DataFrame, excluded_docs: DataFrame) -> DataFrame:
    """Anti-join on ``doc_id``, broadcasting the excluded ids when they fit to avoid shuffling the text."""
    ids, count = materialize_with_aggregate(
        excluded_docs.select("doc_id").distinct(), "count(*)"
    )
    if count <= IDS_PER_ROW * get_max_broadcast_rows(docs.sparkSession):
        return docs.join(broadcast(ids), "doc_id", "left_anti")
    return join_annotations(docs, ids, "left_anti")
