"""Test that end-to-end queries return the same rows when low size limits force the distributed code path."""

import numpy as np
import pytest

from spinney.limits import BROADCAST_ROWS_KEY, TASK_ROWS_KEY
from spinney.plans import centers, forests, graphs, linkage, prepare, sites
from tests import brute
from tests.odd_tables import write_tables
from tests.support import assert_rows_equal, collect

# Each query is paired with a per-task row limit that its largest group in odd_tables exceeds.
QUERIES = {
    "connected_components": (graphs.connected_components, 40),
    "single_linkage_dendrogram": (linkage.single_linkage_dendrogram, 16),
    "euclidean_spanning_tree": (forests.euclidean_spanning_tree, 110),
    "distance_threshold_clusters": (linkage.distance_threshold_clusters, 110),
    "embedding_single_linkage": (linkage.embedding_single_linkage, 200),
    "pairwise_distances": (prepare.pairwise_distances, 400),
    "center_coverage": (centers.center_coverage, 40),
    "cluster_silhouettes": (centers.cluster_silhouettes, 32),
    "hausdorff_distance": (sites.hausdorff_distance, 40),
    "cross_distance_sum": (sites.cross_distance_sum, 40),
    "cross_distances": (sites.cross_distances, 400),
    "nearest_store_per_block": (sites.nearest_store_per_block, 40),
    "store_catchments": (sites.store_catchments, 40),
    "assign_nearest_center": (centers.assign_nearest_center, 40),
    "clustering_cost": (centers.clustering_cost, 40),
    "center_weights": (centers.center_weights, 40),
    "lloyd_step": (centers.lloyd_step, 40),
    "audit_saved_forests": (forests.audit_saved_forests, 16),
    "merge_forest_with_new_edges": (forests.merge_forest_with_new_edges, 40),
    "graph_single_linkage": (linkage.graph_single_linkage, 40),
    "single_linkage_centers": (linkage.single_linkage_centers, 16),
    "cut_heaviest_edges": (linkage.cut_heaviest_edges, 16),
    "linkage_cut_profile": (linkage.linkage_cut_profile, 16),
    "validate_graphs": (graphs.validate_graphs, 16),
    "index_graph_edges": (graphs.index_graph_edges, 16),
    "adjacency_pages": (graphs.adjacency_pages, 16),
    "point_costs": (centers.point_costs, 40),
    "sample_by_cost": (centers.sample_by_cost, 40),
    "union_candidate_sites": (sites.union_candidate_sites, 40),
}


@pytest.mark.parametrize(("query", "rows"), QUERIES.values(), ids=QUERIES)
def test_low_limits_do_not_change_results(spark, odd_tables, configure, query, rows):
    baseline = collect(query(spark, odd_tables))
    configure({TASK_ROWS_KEY: rows, BROADCAST_ROWS_KEY: 8})
    assert_rows_equal(query(spark, odd_tables), baseline)


def test_approx_spanning_tree_of_large_dataset_is_within_error_bound(spark, tmp_path):
    uniform_points = [
        *map(tuple, np.random.default_rng(0).random((12_000, 2)).tolist())
    ]
    positions = [*uniform_points, *uniform_points[:500], (None, 0.5), (np.nan, np.inf)]
    rows = [
        (point_id, "square-12000", *position, None)
        for point_id, position in enumerate(positions)
    ]
    tables = write_tables(tmp_path, {"point_sets": rows})
    mst_weight = sum(
        row.w for row in collect(forests.euclidean_spanning_tree(spark, tables))
    )
    approx_tree = collect(forests.approx_spanning_tree(spark, tables, tile_rows=3000))
    edges = [(row.w, row[1:3], row[3:5]) for row in approx_tree]
    assert (
        len(edges) == len(uniform_points) - 1
        and len(brute.DisjointSets(uniform_points, edges).all()) == 1
    )
    assert mst_weight * (1 + 1e-9) < sum(edge[0] for edge in edges) <= 1.05 * mst_weight
