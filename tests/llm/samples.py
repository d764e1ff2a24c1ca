"""Small synthetic corpora for tests."""

import random

import duckdb
import pyarrow.parquet as pq
from pyspark.sql.functions import lit

from tests.support import assert_rows_equal, create_df, load

DOCUMENT_SCHEMA = "doc_id bigint, text string"
# Column names that the operators also use, included to test for name collisions.
CLASHING_COLUMNS = """start end length ids offset sequence_id rank key runs row kept n_lines bucket record before
    shard host path verdict score spans component tile language signature count task""".split()


def prose(seed, words=60, letters="abcdefghijklmnopqrstuvwxyzéß"):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(letters, k=rng.randint(2, 8))) for _ in range(words)
    )


def with_clashing_columns(df):
    return df.withColumns(
        {name: lit("extra") for name in CLASHING_COLUMNS if name not in df.columns}
    )


def documents(spark, texts):
    return with_clashing_columns(create_df(spark, texts.items(), DOCUMENT_SCHEMA))


def create_dirty_documents_df(spark, texts):
    """Create ``documents`` plus a duplicate row, a duplicate id whose text sorts first, and a row with a null id."""
    last_id = max(doc_id for doc_id, text in texts.items() if text)
    rows = [
        *texts.items(),
        (last_id, texts[last_id]),
        (last_id, ""),
        (None, texts[last_id]),
    ]
    return with_clashing_columns(create_df(spark, rows, DOCUMENT_SCHEMA))


def load_document_texts(data_dir):
    return {row.doc_id: row.text for row in load(data_dir, "documents")}


def assert_matches_sql(result_df, data_dir, sql):
    with duckdb.connect() as conn:
        for name in ("documents", "benchmark"):
            conn.register(name, pq.read_table(f"{data_dir}/{name}.parquet"))
        assert_rows_equal(result_df, conn.execute(sql).fetchall())
