"""Line-level deduplication of boilerplate shared by many documents, such as menus, footers and notices.

Only hashes and line positions are sorted. A run-length encoded bitmap of the lines to keep is joined
back to each document, so the text is never exploded into rows.
"""

from collections import defaultdict
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    desc,
    expr,
    inline,
    struct,
    when,
)
from xxhash import xxh3_128_digest

from spinney.llm.batches import batch_to_columns, group_start_mask, map_texts
from spinney.llm.corpus import (
    select_document_bytes,
    deduplicate_by_id,
    text_bytes,
    join_annotations,
)
from spinney.llm.sorted_scans import scan_adjacent_rows
from spinney.scratch import materialize, materialized

MIN_LINE_CHARS = 20
MIN_DOCUMENTS = 3


@materialized
def keep_bitmaps(
    docs: DataFrame, min_chars: int = MIN_LINE_CHARS, min_docs: int = MIN_DOCUMENTS
) -> DataFrame:
    """Return a run-length encoded keep bitmap (``runs``) for each document that has lines to drop.

    Run lengths alternate between kept and dropped lines; all lines after the last run are kept.

    Texts are split on line feeds. A line's deduplication key is the line with ASCII whitespace trimmed
    and ASCII letters lowercased. If a key has at least ``min_chars`` code points and appears in at least
    ``min_docs`` documents, only the document with the largest id keeps it, including any repeats.
    """
    if min_docs < 2:
        raise ValueError(f"min_docs must be at least 2, not {min_docs}")

    def hash_lines(doc_id: int, text: bytes) -> Iterator[tuple]:
        positions_by_key = defaultdict(list)
        for position, line in enumerate(text.lower().split(b"\n")):
            positions_by_key[line.strip()].append(position)
        for key, positions in positions_by_key.items():
            if (
                len(key) >= 4 * min_chars
                or len(key.decode(errors="replace")) >= min_chars
            ):
                yield xxh3_128_digest(key), doc_id, positions

    def select_duplicates(batch: pa.RecordBatch) -> dict:
        is_first = group_start_mask(batch, ["key"])
        group_ids = np.cumsum(is_first)
        return batch_to_columns(
            batch.filter(~is_first & (np.bincount(group_ids)[group_ids] >= min_docs))
        )

    schema = "doc_id bigint, lines array<int>"
    keys = materialize(
        map_texts(
            deduplicate_by_id(select_document_bytes(docs)),
            hash_lines,
            f"key binary, {schema}",
        )
    )
    dropped = scan_adjacent_rows(
        keys, ["key", desc("doc_id")], select_duplicates, schema, min_docs - 1
    )
    lines = dropped.groupBy("doc_id").agg(expr("flatten(collect_list(lines)) AS lines"))
    shifted = "transform(lines, line -> line + 1)"
    boundaries = f"sort_array(concat(array_except(lines, {shifted}), array_except({shifted}, lines))) AS flips"
    runs = "transform(flips, (flip, turn) -> flip - coalesce(get(flips, turn - 1), 0)) AS runs"
    return lines.selectExpr("doc_id", boundaries).selectExpr("doc_id", runs)


def dedup_lines(
    docs: DataFrame, min_chars: int = MIN_LINE_CHARS, min_docs: int = MIN_DOCUMENTS
) -> DataFrame:
    """Remove the duplicate lines found by ``keep_bitmaps`` and add ``n_lines`` and ``n_dropped``.

    Null or empty text counts as one empty line and is left unchanged. Rows are deduplicated with
    ``deduplicate_by_id``. Other columns are preserved, but existing ``n_lines`` and ``n_dropped`` columns
    are overwritten. Texts and lines are never truncated, and empty input returns no rows.
    """

    @arrow_udf("text binary, n_lines bigint, n_dropped bigint")
    def apply_bitmaps(texts: pa.Array, bitmaps: pa.Array) -> pa.Array:
        results = map(
            _filter_lines,
            *(column.to_numpy(zero_copy_only=False) for column in (texts, bitmaps)),
        )
        fields = {"text": pa.binary(), "n_lines": pa.int64(), "n_dropped": pa.int64()}
        return pa.array(results, pa.struct(fields))

    rows = deduplicate_by_id(docs).select("doc_id", struct("*").alias("row"))
    bitmaps = keep_bitmaps(docs, min_chars, min_docs)
    joined = join_annotations(rows, bitmaps, "left").select("row", "row.text", "runs")
    row = col("row").withField(
        "text", when(col("text").isNotNull(), col("kept.text").cast("string"))
    )
    for count_col in ("n_lines", "n_dropped"):
        row = row.withField(count_col, col(f"kept.{count_col}"))
    return joined.withColumn("kept", apply_bitmaps(text_bytes(), "runs")).select(
        inline(array(row))
    )


def _filter_lines(text: bytes, runs: np.ndarray | None) -> tuple[bytes, int, int]:
    if runs is None:
        return text, text.count(b"\n") + 1, 0
    lines, runs = text.split(b"\n"), runs.tolist()
    keep_mask = (
        i % 2 == 0
        for i, run_length in enumerate([*runs, len(lines)])
        for _ in range(run_length)
    )
    return b"\n".join(compress(lines, keep_mask)), len(lines), sum(runs[1::2])
