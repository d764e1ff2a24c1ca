"""Exact Euclidean MSTs of high-dimensional vectors, using Boruvka's algorithm on neighbour lists.

Each vector stores its nearest neighbour in each of a few other components, plus a ``horizon``: the
distance within which its list is complete. Lists are reused across rounds, since merging only removes
entries. A list is refreshed once it is empty and its horizon does not exceed its component's best known
edge weight, which is rare after the first round. Searches use a metric tree to prune distant leaves.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from spinney.kernels.trees import LISTED, dense_tree, nearest_components
from spinney.limits import HEAVY_WORK_FACTOR
from spinney.operators.components import connected_components
from spinney.operators.grouping import (
    DATASET,
    Columns,
    Keys,
    apply_per_group,
    apply_per_salted_cogroup,
    split_by_size,
    take,
    union_all,
)
from spinney.operators.lookup import Lookup, lookup_join
from spinney.operators.metric_tree import MetricTree, build_metric_tree
from spinney.operators.ordering import top_n_per_group
from spinney.scratch import drop_materialized, materialize, materialized

EDGE_SCHEMA = "src bigint, dst bigint, w double"
# A neighbour list entry: the distance ``w``, the ``neighbor`` id and that neighbour's component, ``other``.
NEIGHBOR_SCHEMA = "w double, neighbor bigint, other bigint"
EMPTY_NEIGHBORS_SQL = (
    "cast(array() AS array<struct<w: double, neighbor: bigint, other: bigint>>)"
)
COLLECT_NEIGHBORS_SQL = (
    "sort_array(collect_list(struct(w, neighbor, other))) AS neighbors"
)
# Multiplier on the search radius needed for the current round, so later rounds can reuse the results.
LOOKAHEAD_FACTOR = 2


def compute_vector_mst(vectors: DataFrame, by: Keys = DATASET) -> DataFrame:
    """Compute the MST of distinct ``coords`` of any dimension, as edges between ids.

    Edges are compared by (w, src, dst), which makes the tree unique.
    """
    groups = split_by_size(vectors.select(*by, "id", "coords"), by)
    edge_dfs = [
        apply_per_group(
            groups.small,
            by,
            _compute_local_mst,
            EDGE_SCHEMA,
            HEAVY_WORK_FACTOR * groups.small_rows,
        )
    ]
    if groups.large is None:
        return edge_dfs[0]
    tree = build_metric_tree(groups, by)
    initial_state = (
        "id AS component",
        "0D AS horizon",
        f"{EMPTY_NEIGHBORS_SQL} AS neighbors",
    )
    lists = groups.large.selectExpr(*by, "id", *initial_state)
    while not lists.isEmpty():
        previous_lists = lists
        unresolved = _find_unresolved_components(lists, by)
        current_lists = (
            _refresh_neighbor_lists(lists, unresolved, tree, groups.limit)
            if unresolved.size
            else lists
        )
        lightest_edges = materialize(_find_lightest_edges(current_lists, by))
        edge_dfs.append(lightest_edges.select(*by, "src", "dst", "w").distinct())
        lists = _merge_components(current_lists, lightest_edges, by)
        drop_materialized(previous_lists, current_lists, unresolved.table)
    return union_all(edge_dfs)


def _compute_local_mst(vectors: Columns) -> Columns:
    vectors = take(vectors, np.argsort(vectors["id"]))
    src_idx, dst_idx, distances = dense_tree(vectors["coords"])
    return {
        "src": vectors["id"][src_idx],
        "dst": vectors["id"][dst_idx],
        "w": distances,
    }


def _find_unresolved_components(lists: DataFrame, by: Keys) -> Lookup:
    """Find components where an undiscovered edge could beat the best known edge, of weight ``bound``."""
    components = lists.groupBy(*by, "component").agg(
        expr("coalesce(min(get(neighbors, 0).w), double('inf')) AS bound"),
        expr("min(horizon) FILTER (WHERE size(neighbors) = 0) AS unseen"),
    )
    return Lookup.of(
        components.filter("unseen <= bound").drop("unseen"), [*by, "component"]
    )


@materialized
def _refresh_neighbor_lists(
    lists: DataFrame, doubtful: Lookup, tree: MetricTree, limit: int
) -> DataFrame:
    """Recompute stale neighbour lists, first probing one leaf per vector to bound its search radius."""
    by, vector_keys = tree.by, [*tree.by, "id"]
    flagged = doubtful.join(lists, "left").selectExpr(
        "*", "size(neighbors) = 0 AND horizon <= bound AS stale"
    )
    members = materialize(
        tree.vectors.join(
            flagged.select(*vector_keys, "component", "bound", "stale"), vector_keys
        )
    )
    search = tree.foreign_search(members)
    queries = members.filter("stale").drop("cell", "stale")

    def find_candidates(leaf_queries: DataFrame) -> DataFrame:
        vector_cols = [*vector_keys, "cell", "coords", "component"]
        sides = leaf_queries.select(*vector_cols, "reach"), members.select(*vector_cols)
        return apply_per_salted_cogroup(
            *sides,
            [*by, "cell"],
            _search_leaf,
            f"id bigint, {NEIGHBOR_SCHEMA}",
            limit // 2,
        )

    initial_candidates = find_candidates(
        search.nearest_leaf(queries.selectExpr("*", "double('inf') AS reach"))
    )
    initial_candidates = initial_candidates.groupBy(
        *vector_keys, col("cell").alias("home")
    ).agg(expr(COLLECT_NEIGHBORS_SQL))
    probed = materialize(queries.join(initial_candidates, vector_keys))
    bounds = probed.groupBy(*by, "component").agg(
        expr("min(least(bound, neighbors[0].w)) AS least")
    )
    radius_expr = (
        f"least({LOOKAHEAD_FACTOR} * least, get(neighbors, {LISTED - 1}).w) AS reach"
    )
    probed = lookup_join(probed, bounds, [*by, "component"]).selectExpr(
        "*", radius_expr
    )

    other_candidates = find_candidates(
        search.leaves_in_reach(probed.drop("neighbors")).filter("cell != home")
    ).drop("cell")
    probe_candidates = probed.selectExpr(
        *vector_keys, "inline(filter(neighbors, entry -> entry.w <= reach))"
    )
    by_component = probe_candidates.unionByName(other_candidates).groupBy(
        *vector_keys, "other"
    )
    nearest = by_component.agg(expr("min(struct(w, neighbor)) AS entry")).select(
        "*", "entry.*"
    )
    top_neighbors = (
        top_n_per_group(nearest, vector_keys, ["w", "neighbor"], LISTED, "place")
        .groupBy(*vector_keys)
        .agg(expr(COLLECT_NEIGHBORS_SQL))
    )
    refreshed = (
        probed.select(*vector_keys, "component", "reach")
        .join(top_neighbors, vector_keys, "left")
        .selectExpr(
            *vector_keys,
            "component",
            f"coalesce(get(neighbors, {LISTED - 1}).w, reach) AS horizon",
            f"coalesce(neighbors, {EMPTY_NEIGHBORS_SQL}) AS neighbors",
        )
    )
    return refreshed.unionByName(
        flagged.filter("stale IS NOT TRUE").select(*refreshed.columns)
    )


def _search_leaf(visitors: Columns, leaf: Columns) -> Columns:
    leaf = take(leaf, np.argsort(leaf["id"]))
    arrays = (
        side[name] for side in (visitors, leaf) for name in ("coords", "component")
    )
    query_idx, neighbor_idx, distances = nearest_components(*arrays, visitors["reach"])
    entries = {
        "w": distances,
        "neighbor": leaf["id"][neighbor_idx],
        "other": leaf["component"][neighbor_idx],
    }
    return entries | {"id": visitors["id"][query_idx]}


def _find_lightest_edges(lists: DataFrame, by: Keys) -> DataFrame:
    """Find each component's lightest outgoing edge, using partial aggregation before the shuffle."""
    nearest = lists.selectExpr(*by, "component", "id", "inline(slice(neighbors, 1, 1))")
    min_edge = expr(
        "min(struct(w, least(id, neighbor) AS src, greatest(id, neighbor) AS dst, other)) AS best"
    )
    return (
        nearest.groupBy(*by, "component")
        .agg(min_edge)
        .select(*by, "component", "best.*")
    )


@materialized
def _merge_components(lists: DataFrame, taken: DataFrame, by: Keys) -> DataFrame:
    """Merge components along the ``taken`` edges and update the lists, dropping groups that are now connected."""
    merged_components = connected_components(
        taken.selectExpr(*by, "component AS src", "other AS dst"), by=by
    )
    labels = Lookup.of(
        merged_components.selectExpr(*by, "id AS component", "component AS merged"),
        [*by, "component"],
    )
    neighbor_labels = Lookup(
        labels.table.toDF(*by, "other", "joined"), [*by, "other"], labels.size
    )
    group_status = labels.table.groupBy(*by).agg(
        expr("min(merged) < max(merged) AS apart")
    )
    disconnected_groups = Lookup.of(group_status.filter("apart"), by)
    if not disconnected_groups.size:
        return lists.limit(0)
    relabeled = labels.join(disconnected_groups.join(lists, "left_semi"))
    vector_keys = [*by, "id"]
    entries = neighbor_labels.join(
        relabeled.selectExpr(*vector_keys, "merged", "inline(neighbors)")
    ).filter("joined != merged")
    remaining = (
        entries.withColumn("other", col("joined"))
        .groupBy(*vector_keys)
        .agg(expr(COLLECT_NEIGHBORS_SQL))
    )
    return (
        relabeled.drop("neighbors")
        .join(remaining, vector_keys, "left")
        .selectExpr(
            *vector_keys,
            "merged AS component",
            "horizon",
            f"coalesce(neighbors, {EMPTY_NEIGHBORS_SQL}) AS neighbors",
        )
    )
