"""Single-linkage clustering of saved forests, graphs, point sets and embeddings."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from spinney.functions.geometry import POINT_COLUMNS
from spinney.functions.names import cluster_count_of, true_cluster_count_of
from spinney.operators.dendrogram import dendrogram
from spinney.operators.forest import minimum_spanning_forest
from spinney.operators.graphs import canonicalize_edges, filter_valid_edges
from spinney.operators.grouping import DATASET
from spinney.operators.linkage import (
    ENDPOINT_COLUMNS,
    compute_cluster_centers,
    join_cluster_members,
    cut_heaviest,
    profile_cuts,
    cluster_points_by_linkage,
    single_linkage,
)
from spinney.operators.lookup import Lookup, lookup_join, semi_join
from spinney.operators.ordering import number_rows
from spinney.operators.points import deduplicate_points, filter_valid_points
from spinney.operators.vector_trees import compute_vector_mst
from spinney.plans.graphs import index_and_quarantine_edges
from spinney.plans.inputs import (
    FINITE_EDGE_SQL,
    to_vertices,
    read_forests,
    read_graphs,
    read_points,
    read_vectors,
)
from spinney.scratch import cached, materialize
from spinney.sources.tables import read_table
from spinney.sources.workspace import FORESTS, POINTS_WITH_RADIUS, Workspace


def cut_saved_forests(
    workspace: Workspace,
    datasets: Sequence[str] | None = None,
    k: int | Column | None = None,
) -> DataFrame:
    """Run ``cut_forests`` on the workspace's files, using line numbers as IDs."""
    raw_vertices = workspace.read_usable(
        POINTS_WITH_RADIUS, datasets, number="vertex_id"
    )
    return cut_forests(
        workspace,
        raw_vertices,
        workspace.read_lines(FORESTS, datasets, number="edge_id"),
        k,
    )


def cut_forests(
    workspace: Workspace,
    raw_vertices: DataFrame,
    forests: DataFrame,
    k: int | Column | None = None,
) -> DataFrame:
    """Cut each forest at k (derived from the dataset name by default) and label every vertex.

    Within each dataset, clusters are numbered from 0 in order of first appearance in the vertex
    list. Duplicate vertices take the radius of their last occurrence.
    """
    k = cluster_count_of() if k is None else k
    points = filter_valid_points(
        semi_join(raw_vertices, forests, DATASET)
    ).withColumnRenamed("vertex_id", "id")
    vertices = materialize(
        deduplicate_points(points, expr("max_by(radius, id) AS radius"), key="id")
    )
    edges = index_and_quarantine_edges(
        workspace, forests, vertices, "forest_edges"
    ).filter("reason IS NULL")
    members = materialize(
        join_cluster_members(single_linkage(vertices, edges, k), vertices)
    )
    roots = members.filter("id = cluster").select("dataset", "cluster")
    numbered = lookup_join(
        members, number_rows(roots, DATASET, ["cluster"], "place"), roots.columns
    )
    return numbered.select(
        "dataset",
        *POINT_COLUMNS,
        lit(k).alias("k"),
        "radius",
        expr("place - 1 AS cluster"),
    )


def cut_heaviest_edges(spark: SparkSession, sf_dir: str, k: int = 10) -> DataFrame:
    """Return the edges of each saved forest, excluding its k-1 heaviest."""
    return cut_heaviest(
        filter_valid_edges(read_table(spark, sf_dir, "forest_edges")), k
    )


CUT_HEAVIEST_EDGES_SQL = f"""
SELECT * FROM forest_edges WHERE {FINITE_EDGE_SQL}
QUALIFY row_number() OVER (PARTITION BY dataset ORDER BY w DESC, edge_id) >= 10"""


def single_linkage_centers(spark: SparkSession, sf_dir: str, k: int = 10) -> DataFrame:
    """Cut each saved forest at k and return the size and center of each cluster."""
    vertices, edges = read_forests(spark, sf_dir)
    forest = materialize(edges.drop(*ENDPOINT_COLUMNS))
    return compute_cluster_centers(
        join_cluster_members(single_linkage(vertices, forest, k), vertices)
    )


def linkage_cut_profile(
    spark: SparkSession, sf_dir: str, ks: Sequence[int] = (2, 3, 6, 10)
) -> DataFrame:
    """Compare several cuts of each saved forest to help choose k."""
    return profile_cuts(*read_forests(spark, sf_dir), ks)


def single_linkage_dendrogram(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the merge history of each saved forest, which gives the cluster sizes for any k."""
    return dendrogram(filter_valid_edges(read_table(spark, sf_dir, "forest_edges")))


def graph_single_linkage(spark: SparkSession, sf_dir: str, k: int = 2) -> DataFrame:
    """Cluster each stored graph by computing and cutting its minimum spanning forest."""
    vertices, edges = read_graphs(spark, sf_dir)
    forest = materialize(
        minimum_spanning_forest(canonicalize_edges(edges), src=["src"], dst=["dst"])
    )
    return single_linkage(vertices, forest, k, ENDPOINT_COLUMNS).withColumnRenamed(
        "id", "vertex_id"
    )


def point_single_linkage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Label each point with its cluster, using k=3 for blobs and k=2 for the other shapes."""
    points = read_points(spark, sf_dir)
    members = cluster_points_by_linkage(
        to_vertices(points, "point_id"), true_cluster_count_of()
    )
    return points.join(members, ["dataset", *POINT_COLUMNS]).select(
        "point_id", "dataset", "cluster", "size"
    )


def distance_threshold_clusters(
    spark: SparkSession, sf_dir: str, max_step: float = 0.05
) -> DataFrame:
    """Cluster points connected by edges no longer than ``max_step``; ``size`` includes duplicates."""
    points = read_points(spark, sf_dir)
    with cached(to_vertices(points, "point_id")) as vertices:
        members = materialize(
            cluster_points_by_linkage(vertices, max_step=max_step).select(
                "id", "dataset", "cluster"
            )
        )
        duplicates = Lookup.of(
            vertices.filter("copies > 1").drop("copies"), ["dataset", *POINT_COLUMNS]
        )
    # A unique position's vertex ID is already its point ID, so only duplicates need a cluster lookup.
    duplicate_ids = Lookup(duplicates.table.select("id"), ["id"], duplicates.size)
    clusters = duplicate_ids.join(members.drop("dataset"), "left_semi")
    duplicate_points = lookup_join(
        duplicates.join(points).select("point_id", "dataset", "id"), clusters, ["id"]
    )
    unique_points = duplicate_ids.join(members, "left_anti").withColumnRenamed(
        "id", "point_id"
    )
    labeled = materialize(unique_points.unionByName(duplicate_points.drop("id")))
    sizes = labeled.groupBy("cluster").agg(expr("count(*) AS size"))
    return lookup_join(labeled, sizes, ["cluster"]).select(*labeled.columns, "size")


def small_set_linkage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster a large number of small point sets, deriving k from each dataset name."""
    k = cluster_count_of()
    members = cluster_points_by_linkage(
        to_vertices(read_points(spark, sf_dir, "small_sets"), "point_id"), k
    )
    clusters = compute_cluster_centers(members, expr("sum(tree_w) AS tree_w"))
    return clusters.select(
        "dataset", "cluster", k.alias("k"), "size", *POINT_COLUMNS, "tree_w"
    )


def embedding_single_linkage(
    spark: SparkSession, sf_dir: str, k: int = 10
) -> DataFrame:
    """Label each embedding with its cluster. Duplicate vectors count as a single vertex."""
    vectors = read_vectors(spark, sf_dir)
    keys = ["dataset", "coords"]
    vertices = materialize(vectors.groupBy(*keys).agg(expr("min(vec_id) AS id")))
    clusters = single_linkage(
        vertices, materialize(compute_vector_mst(vertices)), k, ("src", "dst")
    )
    return lookup_join(vectors, join_cluster_members(clusters, vertices), keys).select(
        "vec_id", "cluster", "size"
    )
