"""Single-linkage clustering: the connected components of a spanning forest without its heaviest edges."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, explode, expr, lit

from spinney.functions.geometry import (
    EDGE_COLUMNS,
    END_COLUMNS,
    POINT_COLUMNS,
    START_COLUMNS,
)
from spinney.kernels.graph import label_components
from spinney.limits import HEAVY_WORK_FACTOR, require_positive_column, require_positive
from spinney.operators.components import connected_components
from spinney.operators.euclidean import (
    TILE_RESULT,
    decide_open_edges,
    solve_groups,
    sorted_tree,
)
from spinney.operators.graphs import index_edges
from spinney.operators.grouping import (
    DATASET,
    Columns,
    Keys,
    SizedGroups,
    apply_per_group,
    split_by_size,
    take,
)
from spinney.operators.lookup import lookup_join
from spinney.operators.ordering import top_n_per_group
from spinney.operators.points import compute_centroids
from spinney.scratch import materialize

EDGE_ID_COLUMNS = ("edge_id",)
ENDPOINT_COLUMNS = (*START_COLUMNS, *END_COLUMNS)


def cut_heaviest(
    forest: DataFrame,
    k: int | Column,
    tiebreakers: Keys = EDGE_ID_COLUMNS,
    by: Keys = DATASET,
) -> DataFrame:
    """Remove each group's k-1 heaviest edges. ``tiebreakers`` identify an edge; on ties the lowest is cut first."""
    k_column = require_positive_column("k", k)
    max_k = (
        (forest.agg(F.max(k_column)).first()[0] or 1) if isinstance(k, Column) else k
    )
    heaviest = top_n_per_group(
        forest.select(*by, *tiebreakers, "w"),
        by,
        [desc("w"), *tiebreakers],
        max_k - 1,
        "rank",
    )
    cut_edges = heaviest.filter(col("rank") < k_column)
    return forest.join(cut_edges, [*by, *tiebreakers], "left_anti").select(
        *forest.columns
    )


def single_linkage(
    vertices: DataFrame,
    forest: DataFrame,
    k: int | Column,
    tiebreakers: Keys = EDGE_ID_COLUMNS,
    by: Keys = DATASET,
) -> DataFrame:
    """Label each vertex ``id`` with its ``cluster`` (the lowest member id) and that cluster's ``size``.

    ``forest`` must have ``src``, ``dst`` and ``w``, and is read twice. A forest of c trees produces
    c + k - 1 clusters.
    """
    retained_edges = cut_heaviest(forest, k, tiebreakers, by)
    return connected_components(retained_edges, vertices, by).withColumnRenamed(
        "component", "cluster"
    )


def join_cluster_members(
    clusters: DataFrame, vertices: DataFrame, by: Keys = DATASET
) -> DataFrame:
    """Join cluster assignments to vertex coordinates and attributes."""
    return clusters.join(vertices, [*by, "id"])


def compute_cluster_centers(
    members: DataFrame, *extra_aggs: Column, by: Keys = DATASET
) -> DataFrame:
    """Compute each cluster's size and centroid, counting a position once regardless of its multiplicity."""
    return compute_centroids(members, [*by, "cluster"], *extra_aggs)


def cluster_points_by_linkage(
    positions: DataFrame,
    k: int | Column = 1,
    max_step: float = np.inf,
    by: Keys = DATASET,
) -> DataFrame:
    """Cluster distinct positions with an ``id`` by cutting their Euclidean spanning tree.

    Removes the k-1 heaviest edges and every edge longer than ``max_step``. Each position gets its
    ``cluster``, that cluster's ``size``, and ``tree_w``, the total weight of retained edges starting at it.
    """

    def cluster_group(points: Columns) -> Columns:
        points, (low, high, length) = sorted_tree(points)
        edges = {"low": low, "high": high, "w": length}
        return _cluster_locally(
            points, _split_heaviest_edges(points, edges)[1], max_step
        )

    groups = split_by_size(positions.select(*by, "id", *POINT_COLUMNS), by)
    schema = "id bigint, x double, y double, cluster bigint, size bigint, tree_w double"
    small_groups = groups.small.withColumn("k", require_positive_column("k", k))
    small_result = apply_per_group(
        small_groups, by, cluster_group, schema, HEAVY_WORK_FACTOR * groups.small_rows
    )
    if groups.large is None:
        return small_result
    return small_result.unionByName(_cluster_across_tiles(groups, k, max_step, by))


def _split_heaviest_edges(points: Columns, edges: Columns) -> list[Columns]:
    order = np.argsort(-edges["w"], kind="stable")
    return [take(edges, indices) for indices in np.split(order, [points["k"][0] - 1])]


def _cluster_locally(points: Columns, edges: Columns, max_step: float) -> Columns:
    n = len(points["id"])
    retained_edges = take(edges, edges["w"] <= max_step)
    labels = label_components(n, retained_edges["low"], retained_edges["high"])
    min_ids = points["id"].copy()
    np.minimum.at(min_ids, labels, points["id"])
    tree_w = np.bincount(retained_edges["low"], retained_edges["w"], n)
    return points | {
        "cluster": min_ids[labels],
        "size": np.bincount(labels)[labels],
        "tree_w": tree_w,
    }


def _cluster_across_tiles(
    groups: SizedGroups, k: int | Column, max_step: float, by: Keys
) -> DataFrame:
    """Cluster large groups tile by tile, then merge the local clusters.

    Only a tile's k-1 heaviest confirmed edges can be among the k-1 heaviest of the whole tree, so the rest
    are contracted into local clusters immediately. Only the tree over those clusters is materialized, cut
    and labeled. All its endpoints are ``loose`` points, so other points are excluded from the join to it.
    """

    def contract_tile(points: Columns, confirmed_edges: Columns) -> list[Columns]:
        heaviest, remaining = _split_heaviest_edges(points, confirmed_edges)
        points["loose"][np.append(heaviest["low"], heaviest["high"])] = True
        return [
            heaviest,
            _cluster_locally(
                {name: points[name] for name in ("id", *POINT_COLUMNS, "loose")},
                remaining,
                max_step,
            ),
        ]

    points = groups.large.withColumns(
        {"k": require_positive_column("k", k), "core": lit(0.0)}
    )
    schema = f"{TILE_RESULT}, id bigint, cluster bigint, size bigint, tree_w double, loose boolean"
    tile_results = solve_groups(points, by, groups.large_rows, contract_tile, schema)
    members = tile_results.filter("cluster IS NOT NULL")
    members = members.select(
        *by, "id", *POINT_COLUMNS, "cluster", "size", "tree_w", "loose"
    )
    resolved_edges = decide_open_edges(
        tile_results.filter("cluster IS NULL"), by, groups.large_rows
    ).select(*by, *EDGE_COLUMNS)
    tree = materialize(
        tile_results.filter("w IS NOT NULL AND a1x IS NULL")
        .select(*by, *EDGE_COLUMNS)
        .union(resolved_edges)
    )
    retained_edges = materialize(
        cut_heaviest(tree, k, ENDPOINT_COLUMNS, by).filter(col("w") <= max_step)
    )

    endpoints = retained_edges.selectExpr(
        *by, "stack(2, p1x, p1y, w, p2x, p2y, 0D) AS (x, y, w)"
    )
    endpoints = endpoints.groupBy(*by, *POINT_COLUMNS).agg(expr("sum(w) AS bridge_w"))
    boundary_points = materialize(
        lookup_join(members.filter("loose"), endpoints, [*by, *POINT_COLUMNS], "left")
    )
    members = boundary_points.unionByName(
        members.filter("NOT loose"), allowMissingColumns=True
    )
    bridge_vertices = boundary_points.filter("bridge_w IS NOT NULL").selectExpr(
        *by, *POINT_COLUMNS, "cluster AS id", "size"
    )
    merged = connected_components(
        index_edges(retained_edges, bridge_vertices, by=by), by=by
    ).drop("size")
    merged = materialize(
        merged.join(bridge_vertices.select(*by, "id", "size").distinct(), [*by, "id"])
    )
    component_sizes = merged.groupBy(*by, "component").agg(expr("sum(size) AS total"))
    cluster_mapping = lookup_join(
        merged.drop("size"), component_sizes, [*by, "component"]
    ).withColumnRenamed("id", "cluster")
    return lookup_join(members, cluster_mapping, [*by, "cluster"], "left").selectExpr(
        *by,
        "id",
        *POINT_COLUMNS,
        "coalesce(component, cluster) AS cluster",
        "coalesce(total, size) AS size",
        "tree_w + coalesce(bridge_w, 0) AS tree_w",
    )


def profile_cuts(
    vertices: DataFrame,
    forest: DataFrame,
    k_values: Sequence[int],
    tiebreakers: Keys = EDGE_ID_COLUMNS,
    by: Keys = DATASET,
) -> DataFrame:
    """Compute cluster count, largest cluster size, singleton count and minimum cut weight per group and k.

    The forest is labeled once, at the largest k. Smaller values of k restore a few edges, which only
    merges those clusters.
    """
    require_positive("k", min(k_values))
    exploded_k = explode(lit(sorted(set(k_values)))).alias("k")
    keys = [*by, "k"]
    forest = materialize(
        forest.select(*dict.fromkeys([*by, *tiebreakers, "src", "dst", "w"]))
    )
    heaviest = materialize(
        top_n_per_group(
            forest, by, [desc("w"), *tiebreakers], max(k_values) - 1, "rank"
        )
    )
    retained_edges = forest.join(heaviest, [*by, *tiebreakers], "left_anti")
    base_components = materialize(connected_components(retained_edges, vertices, by))

    labels = base_components.select(*by, "id", "component")
    bridges = (
        heaviest.join(labels.toDF(*by, "src", "one"), [*by, "src"])
        .join(labels.toDF(*by, "dst", "other"), [*by, "dst"])
        .select("*", exploded_k)
        .filter("rank >= k")
        .selectExpr(*keys, "one AS src", "other AS dst")
    )
    merged = connected_components(bridges, by=keys).drop("size")
    clusters = (
        base_components.filter("id = component")
        .select(*by, "id", "size", exploded_k)
        .join(merged, [*keys, "id"], "left")
        .groupBy(*keys, coalesce("component", "id"))
        .agg(expr("sum(size) AS size"))
    )
    profile = clusters.groupBy(*keys).agg(
        expr("count(*) AS clusters"),
        expr("max(size) AS largest"),
        expr("count_if(size = 1) AS singletons"),
    )
    cuts = heaviest.select("*", exploded_k).filter("rank < k").groupBy(*keys)
    return profile.join(cuts.agg(expr("min(w) AS cut_w")), keys, "left")
