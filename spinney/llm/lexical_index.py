"""An inverted index for BM25, with documents stratified by length normalisation factor.

Within a stratum, a term's score contribution depends only on its term frequency ``tf``. Each term's
postings are therefore stored in runs of equal ``tf`` in descending order, so the first run gives an
upper bound for the rest.

Each corpus partition sorts its documents into strata locally and stores them in segments of bounded
size. Neither texts nor postings are shuffled, regardless of skew in document lengths or terms.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from spinney.limits import require_positive
from spinney.llm.batches import CHUNK_BYTES, map_chunks, slice_by_size, values
from spinney.llm.corpus import select_document_bytes, deduplicate_by_id
from spinney.llm.packed import small_batches
from spinney.llm.text_buffers import (
    build_byte_mask,
    split_words,
    to_text_buffer,
    find_word_starts,
)
from spinney.scratch import materialize

# Terms consist of ASCII letters, ASCII digits and any non-ASCII characters.
TERM_BYTE_MASK = build_byte_mask(rb"[0-9A-Za-z\x80-\xff]")
# Start a new segment after this many terms. Smaller segments give tighter score bounds.
SEGMENT_TERMS = 1 << 14
SEGMENT_SCHEMA = """m bigint, doc_ids array<bigint>,
    terms array<binary>, tfs array<int>, sizes array<int>, postings array<int>"""


@dataclass(frozen=True)
class LexicalIndex:
    """Materialized index ``segments`` and the number of ``documents`` with at least one term.

    Each segment holds the ``doc_ids`` of documents with length normalisation factor ``m`` / 100. ``terms``,
    ``tfs`` and ``sizes`` describe its runs, and ``postings`` lists their documents as indices into ``doc_ids``.
    """

    segments: DataFrame
    documents: int


def build_index(
    docs: DataFrame, b_percent: int = 90, segment_terms: int = SEGMENT_TERMS
) -> LexicalIndex:
    """Build an inverted index of all terms in ``text``, lower-casing ASCII letters.

    Given N documents with L terms in total, a document with n terms has m = 100 - b + b * n * N / L,
    rounded down. Null texts and texts without terms are neither counted nor indexed. Rows are deduplicated
    with ``deduplicate_by_id``, texts are never truncated, and other columns are ignored. Empty input
    produces an empty index.
    """
    if not 0 <= b_percent <= 100:
        raise ValueError(f"b_percent must lie between 0 and 100, not {b_percent}")
    require_positive("segment_terms", segment_terms)
    # Mark the UDF as nondeterministic so Catalyst doesn't evaluate it again for the filter on its result.
    count_terms = arrow_udf(_count_terms, "bigint").asNondeterministic()
    docs_with_length = deduplicate_by_id(select_document_bytes(docs)).withColumn(
        "n", count_terms("text")
    )
    num_docs, total_terms = docs_with_length.selectExpr(
        "count_if(n > 0)", "greatest(sum(n), 1)"
    ).first()
    norm_expr = f"{100 - b_percent} + cast(n AS decimal(12, 0)) * {b_percent * num_docs} DIV {total_terms} AS m"
    strata = (
        docs_with_length.filter("n > 0")
        .selectExpr(norm_expr, "doc_id", "text")
        .sortWithinPartitions("m", "doc_id")
    )
    with small_batches(docs.sparkSession):
        segments = materialize(
            map_chunks(
                strata,
                lambda chunk: _build_segments(chunk, segment_terms),
                SEGMENT_SCHEMA,
            )
        )
    return LexicalIndex(segments, num_docs)


def split_terms(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Tokenize the texts and return a flat array of terms and the term count of each text."""
    terms, starts = split_words(texts, TERM_BYTE_MASK)
    return terms, np.diff(np.searchsorted(starts, to_text_buffer(texts)[1]))


def _count_terms(texts: pa.Array) -> pa.Array:
    counts = [np.zeros(0, np.int64)]
    for chunk_slice in slice_by_size(np.diff(to_text_buffer(texts)[1]), CHUNK_BYTES):
        buffer, offsets = to_text_buffer(texts[chunk_slice])
        counts.append(
            np.diff(
                np.searchsorted(
                    np.flatnonzero(
                        find_word_starts(buffer, offsets, TERM_BYTE_MASK)[1]
                    ),
                    offsets,
                )
            )
        )
    return pa.array(np.concatenate(counts))


def _build_segments(chunk: pa.RecordBatch, segment_terms: int) -> dict:
    """Build inverted index segments from documents already sorted by stratum."""
    (terms, doc_lengths), length_norms = split_terms(chunk["text"]), values(chunk, "m")
    is_segment_start = _run_start_mask(
        length_norms, (np.cumsum(doc_lengths) - doc_lengths) // segment_terms
    )
    segment_starts = np.flatnonzero(is_segment_start)
    segment_by_doc = np.cumsum(is_segment_start) - 1

    doc = np.repeat(np.arange(len(chunk)), doc_lengths)
    doc_term_keys, tf = np.unique(
        doc * len(terms.dictionary) + terms.indices.to_numpy(), return_counts=True
    )
    doc, term = np.divmod(doc_term_keys, len(terms.dictionary))
    order = np.lexsort((-tf, segment_by_doc[doc] * len(terms.dictionary) + term))
    doc, term, tf = doc[order], term[order], tf[order]
    segment = segment_by_doc[doc]
    run_starts = np.flatnonzero(_run_start_mask(segment, term, tf))

    def group_by_segment(
        segment_ids: np.ndarray, items: np.ndarray | pa.Array
    ) -> pa.ListArray:
        return pa.ListArray.from_arrays(
            np.searchsorted(segment_ids, np.arange(len(segment_starts) + 1)), items
        )

    return {
        "m": length_norms[segment_starts],
        "doc_ids": group_by_segment(segment_by_doc, chunk["doc_id"]),
        "terms": group_by_segment(
            segment[run_starts], terms.dictionary.take(term[run_starts])
        ),
        "tfs": group_by_segment(segment[run_starts], tf[run_starts]),
        "sizes": group_by_segment(
            segment[run_starts], np.diff(run_starts, append=len(doc))
        ),
        "postings": group_by_segment(segment, doc - segment_starts[segment]),
    }


def _run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Mark the first row and each row that differs from the previous one. Values must be non-negative."""
    return np.logical_or.reduce(
        [np.diff(column, prepend=-1) != 0 for column in columns]
    )
