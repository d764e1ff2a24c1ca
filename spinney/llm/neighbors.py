"""Approximate nearest neighbor search by cosine similarity, using cross-polytope LSH and exact reranking.

Vectors and queries are co-partitioned by bucket, so neither side is broadcast and both can be any size.
Hash tables are processed sequentially, so only one shuffled copy of the vectors exists at a time. The
numbers of tables, buckets and probes are tuned for each search on a bounded sample of the queries.
"""

import logging
import math
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, desc, expr, lit, shiftright, xxhash64

from spinney.limits import require_positive
from spinney.llm.batches import group_slices, map_batches, map_groups, ranges, values
from spinney.llm.corpus import deduplicate_by_id
from spinney.llm.cross_polytope import CrossPolytopeLSH
from spinney.llm.probe_tuning import ProbeConfig, TuningSample
from spinney.operators.grouping import union_all
from spinney.operators.lookup import Lookup
from spinney.operators.ordering import top_n_per_group
from spinney.scratch import (
    drop_materialized,
    materialize,
    materialize_with_aggregate,
    materialized,
)

logger = logging.getLogger(__name__)

# Hash tables grow with the index so that each bucket has at most about this many vectors.
BUCKET_ROWS = 128
# Skewed buckets are split into tiles of about this many vectors and this many queries.
TILE_ROWS = 1024
# Batch sizes for hashing vectors and for scoring pairs.
HASHED_AT_ONCE, PAIRS_AT_ONCE = 256, 4096
# Maximum difference between cosines from a matrix product and those summed in a fixed order.
ROUNDING_TOLERANCE = 1e-12
HIT_SCHEMA = "query_id bigint, vec_id bigint, score double"


class Vectors(NamedTuple):
    """One task's vectors as a matrix of doubles, with their ids and L2 norms."""

    ids: np.ndarray
    rows: np.ndarray
    norms: np.ndarray

    @classmethod
    def of(cls, ids: pa.Array, embeddings: pa.Array, dim: int) -> "Vectors":
        """Zero-pad the vectors and scale each by a power of two to avoid overflow when squaring."""
        rows = np.zeros((len(ids), dim))
        rows[np.arange(dim) < pc.list_value_length(embeddings).to_numpy()[:, None]] = (
            embeddings.flatten()
        )
        rows = np.ldexp(rows, -np.frexp(np.abs(rows).max(axis=1, keepdims=True))[1])
        return cls(ids.to_numpy(), rows, np.sqrt(np.square(rows).sum(axis=1)))

    @property
    def units(self) -> np.ndarray:
        """The vectors normalized to unit length."""
        return self.rows / self.norms[:, None]

    def take(self, indices: np.ndarray | slice) -> "Vectors":
        """Return the vectors at the given indices."""
        return Vectors(*(column[indices] for column in self))


@dataclass(frozen=True)
class VectorIndex:
    """A materialized table of ``size`` vectors and the LSH tables used to find the ``k`` nearest."""

    entries: DataFrame
    size: int
    hashing: CrossPolytopeLSH
    k: int

    @classmethod
    def build(
        cls, vectors: DataFrame, k: int, tables: int = 8, seed: int = 0
    ) -> "VectorIndex":
        """Build an index from the output of ``filter_valid_vectors``.

        Among identical vectors, only the k + 1 lowest ids are kept, since no others can appear in a result.
        """
        entries = top_n_per_group(
            vectors, ["embedding"], ["vec_id"], k + 1, "copy"
        ).drop("copy")
        entries, (count, max_dim) = materialize_with_aggregate(
            entries, "array(count(*), max(size(embedding)))"
        )
        dim = 1 << ((max_dim or 1) - 1).bit_length()
        bits = max(dim.bit_length(), round(math.log2(max(count, 1) / BUCKET_ROWS)))
        return cls(entries, count, CrossPolytopeLSH(dim, bits, tables, seed), k)

    def tune(self, queries: DataFrame, recall: float, sample_size: int) -> ProbeConfig:
        """Return the cheapest probe configuration found that reaches the target ``recall``.

        Recall is measured against brute force on at most ``sample_size`` queries. The occupancy of the
        probed buckets is estimated from at most ``sample_size`` indexed vectors.
        """
        lsh, k = self.hashing, self.k
        query_sample = self._drawn(queries, sample_size, lsh.seed)
        index_sample = self._drawn(self.entries, sample_size, lsh.seed + 1)

        def search_brute_force(batch: pa.RecordBatch) -> dict:
            candidates = Vectors.of(batch["vec_id"], batch["embedding"], lsh.axes)
            query_idx, vec_idx, scores = _cosine_top_k(query_sample, candidates, k)
            matches = batch.take(vec_idx)
            vectors = matches["embedding"].cast(pa.list_(pa.float64()))
            return {
                "query_id": query_idx,
                "vec_id": matches["vec_id"],
                "score": scores,
                "embedding": vectors,
            }

        hits = map_batches(
            self.entries, search_brute_force, f"{HIT_SCHEMA}, embedding array<double>"
        )
        if not len(query_sample.ids) or not len(exact := _rank_hits(hits, k).toArrow()):
            return ProbeConfig(lsh, lsh.tables, 0.0)
        sample = TuningSample(
            query_sample.units,
            self._vectors(exact).units,
            exact["query_id"].to_numpy(),
            index_sample.units,
        )
        best = sample.cheapest(lsh, recall, self.size, queries.count())
        logger.info(
            "%s: %d probes score %.1f%% of the index",
            best.hashing,
            best.probes,
            100 * best.share,
        )
        return best

    def _drawn(self, vectors: DataFrame, count: int, seed: int) -> Vectors:
        return self._vectors(
            vectors.orderBy(xxhash64("vec_id", lit(seed))).limit(count).toArrow()
        )

    def _vectors(self, table: pa.Table) -> Vectors:
        ids, embeddings = (
            table[name].combine_chunks() for name in ("vec_id", "embedding")
        )
        return Vectors.of(ids, embeddings, self.hashing.axes)

    def search(self, queries: DataFrame, probes: int) -> DataFrame:
        """Rank and materialize each query's k nearest vectors from its ``probes`` most likely buckets."""
        dim, k = self.hashing.axes, self.k

        def rerank(batch: pa.RecordBatch) -> dict:
            vectors = Vectors.of(batch["vec_id"], batch["embedding"], dim)
            is_query = values(batch, "asks")
            tile_hits = []
            for tile in group_slices(batch, "tile"):
                split = tile.stop - is_query[tile].sum()
                candidates = vectors.take(slice(tile.start, split))
                tile_queries = vectors.take(slice(split, tile.stop))
                query_idx, vec_idx, scores = _cosine_top_k(tile_queries, candidates, k)
                tile_hits.append(
                    (tile_queries.ids[query_idx], candidates.ids[vec_idx], scores)
                )
            hits = [np.concatenate(column) for column in zip(*tile_hits)]
            top_k = _top_k_hit_indices(*hits, k)
            return {
                name: column[top_k]
                for name, column in zip(("query_id", "vec_id", "score"), hits)
            }

        hashed_entries = _with_buckets(self.entries, self.hashing).withColumn(
            "asks", lit(False)
        )
        hashed_queries = _with_buckets(queries, self.hashing, probes).withColumn(
            "asks", lit(True)
        )
        combined = materialize(hashed_entries.union(hashed_queries))
        rows = combined.selectExpr(
            "vec_id", "embedding", "asks", "explode(buckets) AS bucket"
        )
        skewed_buckets, top_hits = _find_skewed_buckets(rows), []
        for table in range(self.hashing.tables):
            table_rows = rows.filter(shiftright("bucket", self.hashing.bits) == table)
            hits = map_groups(
                _replicate_to_tiles(table_rows, skewed_buckets),
                "tile",
                rerank,
                HIT_SCHEMA,
                ["asks"],
            )
            hits = union_all([hits, *(df.drop("rank") for df in top_hits)])
            previous, top_hits = top_hits, [
                materialize(_rank_hits(hits.repartition("query_id").distinct(), k))
            ]
            drop_materialized(*previous)
        drop_materialized(combined, skewed_buckets.table)
        return top_hits[0]


def filter_valid_vectors(df: DataFrame) -> DataFrame:
    """Deduplicate by id and return the ``vec_id`` and ``embedding`` of the finite, nonzero vectors."""
    is_finite = (
        "forall(embedding, value -> value IS NOT NULL AND abs(value) < double('inf'))"
    )
    df = deduplicate_by_id(
        df.selectExpr("bigint(vec_id) AS vec_id", "embedding"), "vec_id", "embedding"
    )
    return df.filter(f"{is_finite} AND exists(embedding, value -> value != 0)")


@materialized
def nearest_neighbors(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    recall: float = 0.96,
    tuning_queries: int = 256,
    tables: int = 8,
    seed: int = 0,
) -> DataFrame:
    """Return the approximate k nearest ``vec_id`` per ``query_id``, with ``rank`` and exact cosine ``score``.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. A query never matches its own
    id, and ties are broken by lowest id. The probe count is tuned to reach ``recall`` on a sample of
    ``tuning_queries`` queries. Queries with fewer than k hits are retried with more probes until they have
    k or have probed every bucket. At least ``tables`` hash tables are used; tuning may add tables or use
    finer buckets if that reduces cost.

    Vectors that are null or zero, or contain null or non-finite values, are excluded. Rows are deduplicated
    with ``deduplicate_by_id``. Shorter vectors are zero-padded, and a query with more dimensions than the
    index has no matches. Vectors are never truncated, and empty input returns no rows.
    """
    for name, value in (
        ("k", k),
        ("tuning_queries", tuning_queries),
        ("tables", tables),
    ):
        require_positive(name, value)
    if not 0 < recall <= 1:
        raise ValueError(f"recall must be above 0 and at most 1, not {recall}")
    index = VectorIndex.build(filter_valid_vectors(vectors), k, tables, seed)
    pending = materialize(
        filter_valid_vectors(queries).filter(F.size("embedding") <= index.hashing.axes)
    )
    lsh, probes, _ = index.tune(pending, recall, tuning_queries)
    index, results = replace(index, hashing=lsh), []
    while True:
        hits = index.search(pending, probes)
        completed = hits.filter(col("rank") == k).select("query_id")
        pending = pending.join(completed.toDF("vec_id"), "vec_id", "left_anti")
        pending, pending_count = materialize_with_aggregate(pending, "count(*)")
        if not pending_count or probes >= index.hashing.size:
            return union_all([*results, hits]).select(
                "query_id", "rank", "vec_id", "score"
            )
        results.append(hits.join(completed, "query_id", "left_semi"))
        probes *= 16


def _with_buckets(
    vectors: DataFrame, lsh: CrossPolytopeLSH, probes: int | None = None
) -> DataFrame:
    """Add a ``buckets`` column with each vector's index buckets, or its probe buckets if ``probes`` is set."""

    @arrow_udf("array<bigint>")
    def compute_buckets(ids: pa.Array, embeddings: pa.Array) -> pa.Array:
        unit_vectors = Vectors.of(ids, embeddings, lsh.axes).units
        chunks = np.array_split(
            unit_vectors, math.ceil(len(unit_vectors) / HASHED_AT_ONCE)
        )
        chunk_codes = [
            lsh.probes(chunk, probes) if probes else lsh.buckets(chunk)
            for chunk in chunks
        ]
        codes = np.vstack(chunk_codes)
        return pa.FixedSizeListArray.from_arrays(codes.ravel(), codes.shape[1]).cast(
            pa.list_(pa.int64())
        )

    return vectors.withColumn("buckets", compute_buckets("vec_id", "embedding"))


def _find_skewed_buckets(df: DataFrame) -> Lookup:
    """Return the buckets too large for one tile, with their grid dimensions (``across`` and ``down``)."""
    grids = df.groupBy("bucket").agg(
        expr(f"ceil(count_if(asks) / {TILE_ROWS}) AS across"),
        expr(f"ceil(count_if(NOT asks) / {TILE_ROWS}) AS down"),
    )
    return Lookup.of(grids.filter("greatest(across, down) > 1"), ["bucket"])


def _replicate_to_tiles(df: DataFrame, skewed_buckets: Lookup) -> DataFrame:
    """Assign vectors and queries to one ``tile`` per bucket, replicating skewed buckets across a grid."""
    with_grid = skewed_buckets.join(df, "left").fillna(1, ["across", "down"])
    replicated = with_grid.filter("least(across, down) > 0").selectExpr(
        *df.columns,
        "pmod(xxhash64(vec_id), if(asks, across, down)) AS own",
        "explode(sequence(0L, if(asks, down, across) - 1)) AS other",
    )
    tile = "xxhash64(bucket, if(asks, own, other), if(asks, other, own)) AS tile"
    return replicated.selectExpr(tile, "asks", "vec_id", "embedding")


def _cosine_top_k(
    queries: Vectors, candidates: Vectors, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the query indices, candidate indices and cosine scores of each query's k nearest neighbors.

    Scores are deterministic: a pair gets the same score in any tile or batch.
    """
    approx_scores = queries.units @ candidates.units.T
    approx_scores[queries.ids[:, None] == candidates.ids] = -np.inf
    threshold = (
        np.partition(approx_scores, -k, axis=1)[:, -k, None]
        if len(candidates.ids) > k
        else -1
    )
    query_idx, vec_idx = np.nonzero(approx_scores > threshold - ROUNDING_TOLERANCE)
    scores = np.empty(len(vec_idx))
    for start in range(0, len(vec_idx), PAIRS_AT_ONCE):
        chunk = slice(start, start + PAIRS_AT_ONCE)
        scores[chunk] = (
            queries.rows[query_idx[chunk]] * candidates.rows[vec_idx[chunk]]
        ).sum(axis=1)
    scores /= queries.norms[query_idx] * candidates.norms[vec_idx]
    top_k = _top_k_hit_indices(query_idx, candidates.ids[vec_idx], scores, k)
    return query_idx[top_k], vec_idx[top_k], scores[top_k]


def _top_k_hit_indices(
    query_ids: np.ndarray, vec_ids: np.ndarray, scores: np.ndarray, k: int
) -> np.ndarray:
    """Return the indices of each query's top k distinct hits."""
    order = np.lexsort((vec_ids, -scores, query_ids))
    query_ids = query_ids[order]
    vec_ids = vec_ids[order]
    is_first = np.ones(len(order), bool)
    is_first[1:] = (query_ids[1:] != query_ids[:-1]) | (vec_ids[1:] != vec_ids[:-1])
    return order[is_first][
        ranges(0, np.unique(query_ids[is_first], return_counts=True)[1]) < k
    ]


def _rank_hits(hits: DataFrame, k: int) -> DataFrame:
    return top_n_per_group(hits, ["query_id"], [desc("score"), "vec_id"], k, "rank")
