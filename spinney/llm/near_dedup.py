"""Near-duplicate document clustering with an LSH forest (Bawa et al., 2005).

Each tree sorts the documents by a MinHash label, and a region is the set of documents that share a label
prefix. Candidate depth adapts to the region: each document is first compared with the neighbors that share
its longest prefixes, which are long in dense regions and short in sparse ones. This connects a duplicate
cluster of any size with a few edges per member. Only regions that still contain several components are
then searched at the minimum depth, and only across components, so that no edge is missed. In regions with
many components, such as templated pages, comparisons between isolated documents (see ``find_loners``)
are skipped.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, expr, greatest, lit, xxhash64
from xxhash import xxh3_128_digest

from spinney.kernels.graph import label_components
from spinney.llm.batches import (
    group_start_mask,
    group_slices,
    map_groups,
    map_texts,
    values,
)
from spinney.llm.corpus import (
    select_document_bytes,
    deduplicate_by_id,
    join_annotations,
    exclude_documents,
)
from spinney.llm.loners import find_loners
from spinney.llm.minhash import LABEL_DIGITS, MinHasher
from spinney.llm.sorted_scans import scan_adjacent_rows
from spinney.operators.components import connected_components
from spinney.operators.lookup import Lookup, lookup_join
from spinney.operators.ordering import top_n_per_group
from spinney.scratch import materialize, materialize_with_aggregate, materialized

# Number of candidate neighbors per document in the first pass.
FIRST_CANDIDATES = 3
# Approximate capacity of one block of a tile, in signatures, texts, or shingles (for long texts).
BLOCK_SIGNATURES = 2000
BLOCK_TEXTS = 500
BLOCK_SHINGLES = 500_000
# A region is dense if more than this many documents fall outside its largest component.
CROWD = 250

Test = Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]


@materialized
def near_duplicates(
    docs: DataFrame,
    words: int = 5,
    similarity: float = 0.8,
    trees: int = 32,
    seed: int = 0,
) -> DataFrame:
    """Return each document's ``n_shingles``, ``component_id`` and ``kept`` flag.

    Text is tokenized on ASCII whitespace, with ASCII letters lowercased. Two documents share an edge if the
    Jaccard similarity of their full shingle sets is at least ``similarity``. A component's id is its
    smallest document id, and only that document is marked ``kept``. An edge exactly at the threshold is
    missed with a probability of at most about 1e-5.

    Text that is null or has no words matches nothing. Rows are deduplicated with ``deduplicate_by_id``,
    and other columns are ignored. Texts are never truncated, and empty input returns no rows.
    """
    hasher = MinHasher(words, similarity, trees, seed)
    texts = deduplicate_by_id(select_document_bytes(docs))

    def compute_signature(doc_id: int, text: bytes) -> Iterator[tuple]:
        shingles = hasher.shingles(text)
        yield doc_id, len(shingles), xxh3_128_digest(shingles), hasher.signature(
            shingles
        )

    schema = "doc_id bigint, n_shingles bigint, digest binary, signature binary"
    signatures = materialize(map_texts(texts, compute_signature, schema))
    canonical_ids = (
        signatures.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("doc_id"))
    )
    shingle_sets = materialize(
        join_annotations(signatures, canonical_ids.select("doc_id"))
    )

    clusters = shingle_sets.join(
        _cluster_similar_sets(shingle_sets, texts, hasher), "doc_id", "left"
    )
    clusters = clusters.select(
        "digest", coalesce("component", "doc_id").alias("component")
    )
    labeled = lookup_join(signatures.drop("signature"), clusters, ["digest"], "left")
    result = labeled.select(
        "doc_id", "n_shingles", coalesce("component", "doc_id").alias("component_id")
    )
    return result.withColumn("kept", col("doc_id") == col("component_id"))


def drop_near_duplicates(
    docs: DataFrame, words: int = 5, similarity: float = 0.8
) -> DataFrame:
    """Keep one document per ``near_duplicates`` cluster, preserving all columns."""
    duplicate_ids = (
        near_duplicates(docs, words, similarity).filter("NOT kept").select("doc_id")
    )
    return exclude_documents(deduplicate_by_id(docs), duplicate_ids)


def _cluster_similar_sets(
    shingle_sets: DataFrame, texts: DataFrame, hasher: MinHasher
) -> DataFrame:
    """Return the ``component`` of each distinct shingle set that is similar to at least one other."""
    adjacent = materialize(_find_prefix_neighbors(shingle_sets, hasher))
    regions = adjacent.selectExpr(
        "region AS group", "explode(array(src, dst)) AS doc_id"
    ).distinct()
    candidate_docs = join_annotations(
        shingle_sets, regions.select("doc_id").distinct()
    ).drop("digest")
    details = materialize(join_annotations(texts, candidate_docs))
    signatures = details.select("doc_id", "signature")
    texts = details.select("doc_id", "text")

    candidates = _links(
        _pairs_to_tiles(_select_longest_prefix_pairs(adjacent)),
        signatures,
        hasher.may_be_similar,
    )
    initial_components = _compute_components(
        _links(_pairs_to_tiles(candidates), texts, hasher.are_similar)
    )

    doc_status = _flag_isolated_documents(initial_components, regions, texts, hasher)
    tiles = _build_cross_component_tiles(regions, doc_status, lit(1 / BLOCK_SIGNATURES))
    candidate_groups = _compute_components(
        _links(tiles, signatures, hasher.may_be_similar)
    )
    members = candidate_groups.toDF("doc_id", "group").join(
        details.select("doc_id", "n_shingles"), "doc_id"
    )
    share = greatest(lit(1 / BLOCK_TEXTS), col("n_shingles") / BLOCK_SHINGLES)
    new_edges = _links(
        _build_cross_component_tiles(members, doc_status, share),
        texts,
        hasher.are_similar,
    )
    return _compute_components(new_edges.union(initial_components))


def _find_prefix_neighbors(shingle_sets: DataFrame, hasher: MinHasher) -> DataFrame:
    """Return adjacent document pairs in each ``region``, with their common prefix length as ``depth``."""
    trees, min_depth = hasher.trees, hasher.min_depth

    def pair_adjacent(batch: pa.RecordBatch) -> dict:
        label = values(batch, "label")
        ids = values(batch, "doc_id")
        diff_bits = (label[1:] ^ label[:-1]).view(np.uint64)
        depth = sum(diff_bits < 256**digit for digit in range(LABEL_DIGITS))
        rows = np.flatnonzero(
            (depth >= min_depth) & ~group_start_mask(batch, ["tree"])[1:]
        )
        prefix = label[rows] >> 8 * (LABEL_DIGITS - min_depth)
        region = prefix * trees + values(batch, "tree")[rows]
        return {
            "region": region,
            "src": ids[rows],
            "dst": ids[rows + 1],
            "depth": depth[rows],
        }

    label = f"bigint(conv(hex(substring(signature, {LABEL_DIGITS} * tree + 1, {LABEL_DIGITS})), 16, -10))"
    leaves = shingle_sets.withColumn("tree", expr(f"explode(sequence(0, {trees - 1}))"))
    forest = leaves.selectExpr("tree", f"{label} AS label", "doc_id")
    order = ["tree", "label", xxhash64("doc_id", "tree"), "doc_id"]
    return scan_adjacent_rows(
        forest, order, pair_adjacent, "region bigint, src bigint, dst bigint, depth int"
    )


def _select_longest_prefix_pairs(adjacent: DataFrame) -> DataFrame:
    """Pair each document with its top neighbors, ranked by common prefix length and then by tree count."""
    symmetric = adjacent.selectExpr(
        "stack(2, src, dst, dst, src) AS (src, dst)", "depth"
    ).repartition("src")
    pair_stats = symmetric.groupBy("src", "dst").agg(
        F.max("depth").alias("depth"), F.count("*").alias("trees")
    )
    order = [desc("depth"), desc("trees"), xxhash64("src", "dst")]
    top_pairs = top_n_per_group(pair_stats, ["src"], order, FIRST_CANDIDATES, "choice")
    return top_pairs.selectExpr(
        "least(src, dst) AS src", "greatest(src, dst) AS dst"
    ).distinct()


def _pairs_to_tiles(pairs: DataFrame) -> DataFrame:
    sides = (
        "stack(2, src, true, false, dst, false, true) AS (doc_id, on_left, on_right)"
    )
    return pairs.selectExpr("xxhash64(src, dst) AS tile", sides)


def _flag_isolated_documents(
    components: DataFrame, regions: DataFrame, texts: DataFrame, hasher: MinHasher
) -> DataFrame:
    """Extend the component assignments with a ``loner`` flag for isolated documents in dense regions."""
    members = regions.join(components, "doc_id", "left")
    members = members.withColumn("component", coalesce("component", "doc_id"))
    component_sizes = members.groupBy("group", "component").count()
    sizes = component_sizes.groupBy("group").agg(
        expr("sum(count) - max(count) AS rest")
    )
    dense_regions, count = materialize_with_aggregate(
        sizes.filter(col("rest") > CROWD).select("group"), "count(*)"
    )
    if not count:
        return components.withColumn("loner", lit(False))
    dense_docs = (
        Lookup(dense_regions, ["group"], count)
        .join(members, "left_semi")
        .drop("group")
        .distinct()
    )
    isolated_docs = find_loners(join_annotations(texts, dense_docs), hasher)
    return components.join(
        isolated_docs.withColumn("loner", lit(True)), "doc_id", "full"
    )


def _build_cross_component_tiles(
    members: DataFrame, doc_status: DataFrame, share: Column
) -> DataFrame:
    """Build bounded tiles covering the pairs in each ``group`` that still need to be compared.

    A pair can be skipped if both documents are in the same component or both are isolated. ``share`` is
    the fraction of a block that each member occupies. A group's main blocks contain its largest component
    or its isolated documents, whichever is larger, and are only paired with the remaining blocks. A group
    that is a single component or entirely isolated therefore needs no comparisons, regardless of size.
    """
    columns = {
        "component": coalesce("component", "doc_id"),
        "loner": expr("loner IS TRUE"),
        "share": share,
    }
    members = materialize(
        members.join(doc_status, "doc_id", "left").withColumns(columns)
    )
    component_sizes = members.groupBy("group", "component").agg(
        expr("sum(share) AS share"), expr("sum(if(loner, 0D, share)) AS linkable")
    )
    group_sizes = component_sizes.groupBy("group").agg(
        expr(
            "if(sum(linkable) < sum(share) - max(share), NULL, max_by(component, share)) AS main"
        ),
        expr("least(sum(linkable), sum(share) - max(share)) AS rest"),
        expr("sum(share) AS total"),
    )
    grids = group_sizes.filter("rest > 0").selectExpr(
        "group",
        "main",
        "ceil(rest) AS rest_blocks",
        "if(total > 1, ceil(total - rest), 0) AS main_blocks",
    )
    block = """if(coalesce(component = main, loner) AND main_blocks > 0,
        rest_blocks + pmod(xxhash64(doc_id), main_blocks), pmod(xxhash64(doc_id), rest_blocks))"""
    assigned = lookup_join(members, grids, ["group"]).withColumn("block", expr(block))
    paired_block = "explode(sequence(0L, rest_blocks + if(block < rest_blocks, main_blocks, 0) - 1))"
    return assigned.withColumn("partner", expr(paired_block)).selectExpr(
        "xxhash64(group, least(block, partner), greatest(block, partner)) AS tile",
        "doc_id",
        "block <= partner AS on_left",
        "block >= partner AS on_right",
    )


def _links(tiles: DataFrame, details: DataFrame, test: Test) -> DataFrame:
    """Compare the two sides of each tile by applying ``test`` to the last column of ``details``.

    Matches are returned as a star graph per connected component, so a tile never emits more edges than
    it has rows.
    """
    feature_col = details.columns[-1]

    def find_edges(batch: pa.RecordBatch) -> dict:
        ids = values(batch, "doc_id")
        features = values(batch, feature_col)
        root = np.arange(len(batch))
        on_left = values(batch, "on_left")
        on_right = values(batch, "on_right")
        for tile in group_slices(batch, "tile"):
            left = np.flatnonzero(on_left[tile])
            right = np.flatnonzero(on_right[tile])
            if len(left) and len(right):
                i, j = np.nonzero(test(features[tile], left, right))
                root[tile] = tile.start + label_components(
                    tile.stop - tile.start, left[i], right[j]
                )
        non_root = ids != ids[root]
        return {"src": ids[non_root], "dst": ids[root[non_root]]}

    return map_groups(
        join_annotations(details, tiles),
        "tile",
        find_edges,
        "src bigint, dst bigint",
        ["doc_id"],
    )


def _compute_components(edges: DataFrame) -> DataFrame:
    labels = connected_components(edges.withColumn("graph", lit(0)), by=["graph"])
    return materialize(labels.selectExpr("id AS doc_id", "component"))
