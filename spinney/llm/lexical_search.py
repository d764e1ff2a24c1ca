"""Exact top-k BM25 search over a length-stratified index, using integer arithmetic.

Queries are broadcast in bounded blocks, one block per index scan. Within each task, a query scores the
strata in descending order of upper bound and terminates early once a bound falls below its top-k threshold.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr

from spinney.limits import get_max_broadcast_rows, require_positive
from spinney.llm.batches import Batches, map_chunks, ranges, share, values
from spinney.llm.corpus import deduplicate_by_id, text_bytes
from spinney.llm.lexical_index import LexicalIndex, split_terms
from spinney.llm.packed import small_batches
from spinney.llm.sorted_scans import with_rank
from spinney.operators.grouping import union_all
from spinney.operators.lookup import Lookup
from spinney.operators.ordering import top_n_per_group
from spinney.scratch import drop_materialized, materialize, materialize_with_aggregate

HIT_SCHEMA = "item_id bigint, doc_id bigint, score bigint"
# Factor by which the number of segments scored grows from one round to the next.
ROUND_GROWTH_FACTOR = 4


class QueryBlock(NamedTuple):
    """A block of query ids (``items``) with their ``terms`` (``vocabulary`` indices) and ``weights``."""

    items: np.ndarray
    vocabulary: pa.Array
    terms: list[np.ndarray]
    weights: list[np.ndarray]

    @classmethod
    def of(cls, table: pa.Table) -> "QueryBlock":
        """Build a block from a table of ``item_id``, ``term`` and ``weight``."""
        table = table.sort_by("item_id")
        items, starts = np.unique(table["item_id"].to_numpy(), return_index=True)
        encoded = table["term"].combine_chunks().dictionary_encode()
        terms, weights = (
            np.split(col.to_numpy(), starts)[1:]
            for col in (encoded.indices, table["weight"])
        )
        return cls(items, encoded.dictionary, terms, weights)


class TopKCollector:
    """Tracks one query's running top-k documents and the minimum competitive score (``floor``)."""

    def __init__(self, k: int):
        self.k, self.floor = k, 1
        self.doc_ids = self.scores = np.zeros(0, np.int64)

    def offer(self, doc_ids: np.ndarray, scores: np.ndarray) -> None:
        """Merge candidate documents into the top k, breaking ties by lowest id."""
        hits = np.flatnonzero(scores >= self.floor)
        if len(hits):
            doc_ids = np.append(self.doc_ids, doc_ids[hits])
            scores = np.append(self.scores, scores[hits])
            top_k = np.lexsort((doc_ids, -scores))[: self.k]
            self.doc_ids, self.scores = doc_ids[top_k], scores[top_k]
            self.floor = self.scores[-1] if len(top_k) == self.k else 1


class ImpactStrata:
    """Posting runs for a vocabulary's terms in a batch of segments, with one ``impact`` score per run."""

    def __init__(self, segments: pa.RecordBatch, vocabulary: pa.Array, k1_tenths: int):
        self.doc_ids, self.postings, tf, size = (
            segments[name].flatten().to_numpy()
            for name in ("doc_ids", "postings", "tfs", "sizes")
        )
        doc_counts = pc.list_value_length(segments["doc_ids"]).to_numpy()
        self.first_doc = np.cumsum(doc_counts) - doc_counts
        term = (
            pc.index_in(segments["terms"].flatten(), vocabulary)
            .fill_null(-1)
            .to_numpy()
        )
        runs = np.flatnonzero(term >= 0)
        runs = runs[np.argsort(term[runs], kind="stable")]
        self.first_run = np.searchsorted(term[runs], np.arange(len(vocabulary) + 1))
        self.segment = pc.list_parent_indices(segments["tfs"]).to_numpy()[runs]
        self.start = (np.cumsum(size) - size)[runs]
        self.size = size[runs]
        self.highest = (np.diff(term[runs], prepend=-1) != 0) | (
            np.diff(self.segment, prepend=-1) != 0
        )

        packed_keys, inverse = np.unique(
            self.segment << 32 | tf[runs], return_inverse=True
        )
        segment, tf = np.divmod(packed_keys, 1 << 32)
        self.impact = (
            10**9 * tf // (1000 * tf + k1_tenths * values(segments, "m")[segment])
        )[inverse]

    def visit(
        self, terms: np.ndarray, weights: np.ndarray, collector: TopKCollector
    ) -> int:
        """Collect a query's hits, highest upper bound first, and return the number of segments read."""
        counts = self.first_run[terms + 1] - self.first_run[terms]
        runs = ranges(self.first_run[terms], counts)
        segment = self.segment[runs]
        run_scores = np.repeat(weights, counts) * self.impact[runs]
        bounds = np.zeros(len(self.first_doc), np.int64)
        np.add.at(bounds, segment, run_scores * self.highest[runs])

        pending = np.argsort(-bounds)
        limit = ROUND_GROWTH_FACTOR
        visited = 0
        while len(pending := pending[bounds[pending] >= collector.floor]):
            selected = np.zeros(len(bounds), bool)
            selected[pending[:limit]] = True
            run_idx = np.flatnonzero(selected[segment])
            collector.offer(
                self.doc_ids, self._scores(runs[run_idx], run_scores[run_idx])
            )
            pending = pending[limit:]
            limit = limit * ROUND_GROWTH_FACTOR
            visited = visited + selected.sum()
        return visited

    def _scores(self, runs: np.ndarray, run_scores: np.ndarray) -> np.ndarray:
        sizes = self.size[runs]
        scores = np.zeros(len(self.doc_ids), np.int64)
        doc_offsets = self.postings[ranges(self.start[runs], sizes)]
        segment_starts = np.repeat(self.first_doc[self.segment[runs]], sizes)
        np.add.at(scores, segment_starts + doc_offsets, np.repeat(run_scores, sizes))
        return scores


def search(
    index: LexicalIndex, queries: DataFrame, k: int = 10, k1_tenths: int = 8
) -> DataFrame:
    """Return the top k ``doc_id`` with a positive ``score`` per query ``item_id``, with a 1-based ``rank``.

    A term that occurs in df of N documents has weight 1000 * ln((2N + 2) / (2df + 1)). Each distinct term
    in the query's ``text`` contributes its weight times 10**9 * tf / (1000 * tf + k1_tenths * m), with both
    factors rounded down. Ties are broken by lowest id. Null queries, queries with no indexed terms and
    searches of an empty index return no rows. Queries are deduplicated with ``deduplicate_by_id`` and never
    truncated, and their other columns are ignored. Each index scan handles up to ``get_max_broadcast_rows``
    terms, plus the terms of at most one more query.
    """
    require_positive("k", k)
    require_positive("k1_tenths", k1_tenths)
    spark = queries.sparkSession
    order = [desc("score"), "doc_id"]
    ranked = with_rank(_weighted_terms(index, queries), ["item_id", "term"], "place")
    block = expr(
        f"min(place) OVER (PARTITION BY item_id) DIV {max(get_max_broadcast_rows(spark), 1)}"
    )
    terms, last_block = materialize_with_aggregate(
        ranked.withColumn("block", block), "max(block)"
    )
    results = []
    for block_id in range(last_block + 1):
        broadcast = share(
            spark, QueryBlock.of(terms.filter(F.col("block") == block_id).toArrow())
        )
        hits = index.segments.mapInArrow(
            lambda batches: _scan(batches, broadcast.value, k, k1_tenths), HIT_SCHEMA
        )
        with small_batches(spark):
            results.append(
                materialize(top_n_per_group(hits, ["item_id"], order, k, "rank"))
            )
        broadcast.unpersist()
    drop_materialized(terms)
    return union_all(results).selectExpr(
        "item_id", "int(rank) AS rank", "doc_id", "score"
    )


def _weighted_terms(index: LexicalIndex, queries: DataFrame) -> DataFrame:
    """Return each query's distinct indexed terms with their IDF ``weight``, omitting zero weights."""

    def extract_distinct_terms(chunk: pa.RecordBatch) -> dict:
        terms, counts = split_terms(chunk["text"])
        pairs = np.unique(
            np.repeat(np.arange(len(chunk)), counts) << 32 | terms.indices.to_numpy()
        )
        row, term = np.divmod(pairs, 1 << 32)
        return {
            "item_id": chunk["item_id"].take(row),
            "term": terms.dictionary.take(term),
        }

    texts = deduplicate_by_id(
        queries.select(F.col("item_id").cast("bigint"), text_bytes()), "item_id"
    )
    query_terms = map_chunks(
        texts, extract_distinct_terms, "item_id bigint, term binary"
    )
    query_terms, term_count = materialize_with_aggregate(query_terms, "count(*)")
    runs = index.segments.selectExpr("inline(arrays_zip(terms, sizes)) AS (term, size)")
    matched_runs = Lookup(
        query_terms.select("term").distinct(), ["term"], term_count
    ).join(runs, "left_semi")
    weight = f"floor(1000D * ln({2 * index.documents + 2}D / double(2 * sum(size) + 1))) AS weight"
    weights = Lookup.of(
        matched_runs.groupBy("term").agg(expr(weight)).filter("weight > 0"), ["term"]
    )
    return weights.join(query_terms)


def _scan(
    batches: Batches, block: QueryBlock, k: int, k1_tenths: int
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's top k hits per query. Collectors span batches, so thresholds keep rising."""
    collectors = [TopKCollector(k) for _ in block.items]
    for segments in filter(len, batches):
        strata = ImpactStrata(segments, block.vocabulary, k1_tenths)
        for query in zip(block.terms, block.weights, collectors):
            strata.visit(*query)
    if collectors:
        items = np.repeat(
            block.items, [len(collector.scores) for collector in collectors]
        )
        hits = np.concatenate(
            [(collector.doc_ids, collector.scores) for collector in collectors], axis=1
        )
        yield pa.record_batch([items, *hits], names=["item_id", "doc_id", "score"])
