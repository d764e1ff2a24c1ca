"""Test k-means queries: exact results for fixed initial centers, invariants for random initialization."""

import math

import numpy as np
import pytest
from pytest import approx
from spinney.plans import centers as center_plans
from spinney.plans import sites
from spinney.plans.inputs import read_sites
from spinney.sources.tables import read_table
from spinney.sources.workspace import CENTERS
from tests import brute, support
from tests.support import assert_rows_equal, collect, group_rows, load_points_by_dataset
from tests.test_linkage_queries import cluster_housing_blocks


def check_and_sort_by_number(rows, number_col="cluster"):
    """Check that rows are numbered from 0 in (x, y) order, and return the sorted rows and their positions."""
    rows = sorted(rows, key=lambda row: getattr(row, number_col))
    positions = [(row.x, row.y) for row in rows]
    assert [getattr(row, number_col) for row in rows] == list(range(len(rows)))
    assert positions == sorted(positions)
    return rows, positions


def assert_good_fit(points, centers, k):
    """Assert that centers are cluster means and the cost is comparable to k-means++; return cluster sizes and costs."""
    points, num_distinct = np.array(list(points)), len(set(points))
    sq_distances = brute.squared_distances(points, centers)
    labels = sq_distances.argmin(axis=1)
    costs = sq_distances.min(axis=1)
    assert len(centers) == num_distinct if num_distinct <= k else len(centers) <= k
    for i, center in enumerate(centers):
        assert center == approx(
            tuple(points[labels == i].mean(axis=0)), rel=1e-12, abs=1e-13
        )
    if num_distinct >= 2 * k:
        assert costs.sum() <= 2 * brute.median_kmeans_plus_plus_cost(
            points, k, converge=True, runs=3
        )
    return np.bincount(labels).tolist(), np.bincount(labels, costs).tolist()


def assert_fitted_rows(points, rows, k):
    rows, centers = check_and_sort_by_number(rows)
    sizes, costs = assert_good_fit(points, centers, k) if points else ([], [])
    assert [row.size for row in rows] == sizes
    assert [row.cost for row in rows] == approx(costs)


def load_sets_with_initial_centers(tables):
    point_sets = load_points_by_dataset(tables)
    initial_centers = load_points_by_dataset(tables, "start_centers")
    return [
        (name, list(points.values()), initial_centers[name])
        for name, points in point_sets.items()
        if name in initial_centers
    ]


def test_compare_sites(spark, tables):
    stores, clusters = cluster_housing_blocks(tables)
    rows_by_method = group_rows(
        collect(sites.compare_sites(spark, tables)), lambda row: row.method
    )
    assert rows_by_method.keys() == (
        {"linkage", "kmeans", "sites"} if clusters else set()
    )
    for method, group in rows_by_method.items():
        rows, centers = check_and_sort_by_number(group)
        distances = np.sqrt(brute.squared_distances(centers, stores.values()))
        scores = (
            distances.min(axis=1).max(),
            distances.min(axis=0).max(),
            distances.sum(),
        )
        assert all(row[4:] == approx(scores) for row in rows)
        if method == "kmeans":
            assert_good_fit(
                support.load_housing_positions(tables).values(), centers, len(stores)
            )
        elif method == "linkage":
            assert_rows_equal(centers, [brute.mean(members) for _, members in clusters])
        else:
            assert_rows_equal(centers, stores.values())


def adjusted_rand_index(labels_a, labels_b):
    """Compute the adjusted Rand index by comparing all pairs of points."""
    a, b = (
        np.equal.outer(labels, labels)[np.triu_indices(len(labels_a), 1)]
        for labels in (labels_a, labels_b)
    )
    chance_disagreement = a.sum() * (~b).sum() + b.sum() * (~a).sum()
    return (
        1 - len(a) * (a != b).sum() / chance_disagreement if chance_disagreement else 1
    )


def test_cluster_silhouettes(spark, tables):
    expected = []
    for dataset, points, initial_centers in load_sets_with_initial_centers(tables):
        clusters, scores = brute.lloyd_step(points, initial_centers), {}
        for center_id, members in clusters.items():
            distance_sums = {
                label: brute.squared_distances(members, cluster).sum(axis=1)
                for label, cluster in clusters.items()
            }
            a = distance_sums.pop(center_id) / max(len(members) - 1, 1)
            if distance_sums:
                b = np.min(
                    [
                        total / len(clusters[label])
                        for label, total in distance_sums.items()
                    ],
                    axis=0,
                )
                scores[center_id] = float(
                    ((b - a) / np.maximum(a, b)).sum() * (len(members) > 1)
                )
        for center_id, members in clusters.items():
            mean_scores = (
                [scores[center_id] / len(members), sum(scores.values()) / len(points)]
                if scores
                else [None] * 2
            )
            expected.append((center_id, dataset, len(members), *mean_scores))
    assert_rows_equal(center_plans.cluster_silhouettes(spark, tables), expected)


def expected_saved_center_scores(tables):
    stores = support.load_stores_by_region(tables)["CA"]
    expected = []
    for dataset, centers in (
        load_points_by_dataset(tables, "start_centers").items() if stores else ()
    ):
        distances = np.sqrt(brute.squared_distances(centers.values(), stores.values()))
        store_distances = np.sqrt(
            brute.squared_distances(stores.values(), stores.values())
        )
        center_to_store = distances.min(axis=1)
        store_to_center = distances.min(axis=0)
        hausdorff = (
            center_to_store.max().item(),
            int(center_to_store.argmax()),
            store_to_center.max().item(),
            list(stores)[store_to_center.argmax()],
        )
        expected.append(
            (
                dataset,
                len(centers),
                *hausdorff,
                distances.sum().item(),
                store_distances.sum().item(),
            )
        )
    return expected


def test_scores_saved_centers_without_modifying_them(spark, tables, workspace):
    workspace.write_sorted(
        CENTERS, read_table(spark, tables, "start_centers"), ["center_id"]
    )
    original_lines = support.read_saved_lines(workspace.root, "centers")
    assert_rows_equal(
        sites.score_saved_centers(workspace, read_sites(spark, tables)),
        expected_saved_center_scores(tables),
    )
    assert support.read_saved_lines(workspace.root, "centers") == original_lines
    invalid_rows = [
        row
        for row in support.load(tables, "start_centers")
        if not support.all_finite(row.x, row.y)
    ]
    assert len(
        support.read_saved_table(workspace.root, "quarantine", "centers_lines")
    ) == len(invalid_rows)
