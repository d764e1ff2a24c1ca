"""Compare single-linkage query results with brute-force reference implementations."""

from collections import Counter

import numpy as np
import pytest

from spinney.plans import linkage, sites
from spinney.sources.tables import read_table
from tests import brute, support
from tests.support import (
    assert_rows_equal,
    load_edges_by_dataset,
    load_points_by_dataset,
)
from tests.test_forest_queries import load_graphs


def cluster_points(points, k):
    """Cluster an {id: position} mapping; return (min id, positions) per cluster and the retained MST edges."""
    ids = support.min_id_by_position(points)
    retained_edges = brute.drop_heaviest_edges(brute.euclidean_mst(points.values()), k)
    return [
        (min(map(ids.get, members)), set(members))
        for members in brute.DisjointSets(ids, retained_edges).all()
    ], retained_edges


def expected_sweep_rows(tables):
    vertex_rows = sorted(support.load(tables, "graph_vertices"))
    radii = {(row.dataset, row.x, row.y): row.radius for row in vertex_rows}
    return [
        (
            dataset,
            *vertex,
            brute.infer_k_from_name(dataset),
            radii[dataset, *vertex],
            cluster_index,
        )
        for dataset, ids, edges in load_graphs(tables, "forest_edges")
        for clusters in [
            brute.DisjointSets(
                ids, brute.drop_heaviest_edges(edges, brute.infer_k_from_name(dataset))
            ).all()
        ]
        for cluster_index, members in enumerate(
            sorted(clusters, key=lambda members: min(map(ids.get, members)))
        )
        for vertex in members
    ]


def test_cut_forests_infers_k_from_dataset_name(spark, tables, workspace):
    vertices_df, edges_df = (
        read_table(spark, tables, name) for name in ("graph_vertices", "forest_edges")
    )
    assert_rows_equal(
        linkage.cut_forests(workspace, vertices_df, edges_df),
        expected_sweep_rows(tables),
    )


def test_single_linkage_centers(spark, tables):
    expected = [
        (dataset, min(map(ids.get, members)), len(members), *brute.mean(members))
        for dataset, ids, edges in load_graphs(tables, "forest_edges")
        for members in brute.DisjointSets(
            ids, brute.drop_heaviest_edges(edges, 10)
        ).all()
    ]
    assert_rows_equal(linkage.single_linkage_centers(spark, tables), expected)


def test_linkage_cut_profile(spark, tables):
    expected = []
    for dataset, ids, edges in load_graphs(tables, "forest_edges"):
        for k in (2, 3, 6, 10) if ids else ():
            sizes = [
                len(members)
                for members in brute.DisjointSets(
                    ids, brute.drop_heaviest_edges(edges, k)
                ).all()
            ]
            removed_weights = sorted((edge[0] for edge in edges), reverse=True)[: k - 1]
            expected.append(
                (
                    dataset,
                    k,
                    len(sizes),
                    max(sizes),
                    sizes.count(1),
                    min(removed_weights, default=None),
                )
            )
    assert_rows_equal(linkage.linkage_cut_profile(spark, tables), expected)


def merge_history(dataset, edges):
    clusters = brute.DisjointSets()
    union_results = [
        (edge_id, w, clusters.join(src, dst))
        for w, src, dst, edge_id in reversed(brute.drop_heaviest_edges(edges, 1))
    ]
    merges = [(edge_id, w, *sizes) for edge_id, w, sizes in union_results if sizes]
    return [(dataset, step, *merge) for step, merge in enumerate(merges, 1)]


def test_single_linkage_dendrogram(spark, tables):
    forests = load_edges_by_dataset(tables, "forest_edges")
    expected = [
        row
        for dataset, edges in forests.items()
        for row in merge_history(dataset, edges)
    ]
    assert_rows_equal(linkage.single_linkage_dendrogram(spark, tables), expected)


def test_graph_single_linkage(spark, tables):
    expected = [
        (dataset, ids[vertex], min(map(ids.get, members)), len(members))
        for dataset, ids, edges in load_graphs(tables, "graph_edges")
        for members in brute.DisjointSets(
            ids, brute.drop_heaviest_edges(brute.spanning_forest(edges), 2)
        ).all()
        for vertex in members
    ]
    assert_rows_equal(linkage.graph_single_linkage(spark, tables), expected)


def test_point_single_linkage(spark, tables):
    expected = [
        (point_id, dataset, cluster_id, len(members))
        for dataset, points in load_points_by_dataset(tables).items()
        for cluster_id, members in cluster_points(
            points, 3 if dataset.startswith("blobs") else 2
        )[0]
        for point_id, position in points.items()
        if position in members
    ]
    assert_rows_equal(linkage.point_single_linkage(spark, tables), expected)


def test_small_set_linkage(spark, tables):
    expected = []
    for dataset, points in load_points_by_dataset(tables, "small_sets").items():
        k = brute.infer_k_from_name(dataset)
        clusters, retained_edges = cluster_points(points, k)
        for cluster_id, members in clusters:
            tree_length = float(
                sum(w for w, src, _ in retained_edges if src in members)
            )
            expected.append(
                (
                    dataset,
                    cluster_id,
                    k,
                    len(members),
                    *brute.mean(members),
                    tree_length,
                )
            )
    assert_rows_equal(linkage.small_set_linkage(spark, tables), expected)


def test_distance_threshold_clusters(spark, tables):
    expected = []
    for dataset, points in load_points_by_dataset(tables).items():
        point_ids = list(points)
        neighbor_pairs = np.argwhere(
            np.sqrt(brute.squared_distances(points.values(), points.values())) <= 0.05
        )
        for members in brute.DisjointSets(
            point_ids, [(0, point_ids[i], point_ids[j]) for i, j in neighbor_pairs]
        ).all():
            expected += [
                (point_id, dataset, min(members), len(members)) for point_id in members
            ]
    assert_rows_equal(linkage.distance_threshold_clusters(spark, tables), expected)


def test_embedding_single_linkage(spark, tables):
    vectors = support.vectors(tables)
    ids = support.min_id_by_position(vectors)
    vertex_ids = sorted(ids.values())
    clusters = brute.DisjointSets(
        vertex_ids,
        brute.drop_heaviest_edges(
            brute.complete_graph_mst(vertex_ids, [vectors[i] for i in vertex_ids]), 10
        ),
    )
    expected = [
        (vector_id, min(clusters.of[ids[v]]), len(clusters.of[ids[v]]))
        for vector_id, v in vectors.items()
    ]
    assert_rows_equal(linkage.embedding_single_linkage(spark, tables), expected)


def cluster_housing_blocks(tables):
    stores = support.load_stores_by_region(tables)["CA"]
    return stores, (
        cluster_points(support.load_housing_positions(tables), len(stores))[0]
        if stores
        else []
    )


def test_housing_linkage_centers(spark, tables):
    clusters = sorted(
        (members for _, members in cluster_housing_blocks(tables)[1]), key=min
    )
    expected = [
        (cluster_index, len(members), *brute.mean(members))
        for cluster_index, members in enumerate(clusters)
    ]
    assert_rows_equal(sites.housing_linkage_centers(spark, tables), expected)


def test_clustering_agreement(spark, tables):
    stores, clusters = cluster_housing_blocks(tables)
    assignments = [
        (cluster_id, len(members), list(stores)[store_index])
        for cluster_id, members in clusters
        for store_index in np.sqrt(
            brute.squared_distances(members, stores.values())
        ).argmin(axis=1)
    ]
    homes_per_store = Counter(store for *_, store in assignments)
    expected = [
        (
            cluster_id,
            store,
            home_count,
            home_count / cluster_size,
            home_count / homes_per_store[store],
        )
        for (cluster_id, cluster_size, store), home_count in Counter(
            assignments
        ).items()
    ]
    assert_rows_equal(sites.clustering_agreement(spark, tables), expected)


@pytest.mark.parametrize(
    "query", [linkage.cut_heaviest_edges, linkage.single_linkage_centers]
)
def test_rejects_non_positive_k(spark, odd_tables, query):
    with pytest.raises(ValueError, match="k must be positive"):
        query(spark, odd_tables, k=0)
