"""Test density clustering against a reference that lowers the threshold stepwise on the full distance matrix."""

import random

import numpy as np
import pytest

from spinney.cli import main
from spinney.sources.workspace import POINTS
from tests import brute, support
from tests.support import collect
from tests.test_large_groups import create_points_df


def mutual_reachability_matrix(positions, neighbors):
    distances = np.sqrt(brute.squared_distances(positions, positions))
    core_distances = np.sort(distances)[:, neighbors]
    return core_distances, np.maximum(
        distances, np.maximum.outer(core_distances, core_distances)
    )


def prim_order(matrix):
    """Return the visit order of Prim's algorithm and the weight of the edge that adds each vertex.

    At any distance threshold, each connected component is a contiguous slice of this order.
    """
    order = [0]
    weights = [np.inf]
    min_distances = matrix[0].copy()
    while len(order) < len(matrix):
        min_distances[order] = np.nan
        order.append(np.nanargmin(min_distances))
        weights.append(min_distances[order[-1]])
        min_distances = np.minimum(min_distances, matrix[order[-1]])
    return np.array(order), np.array(weights)


def select_clusters(members, weights, birth_distance, min_size):
    """Return the total stability and the members of the clusters selected from a cluster's subtree."""
    stability, children = 0.0, [members]
    while len(children) == 1:
        (remaining,) = children
        threshold = weights[remaining[1:]].max()
        components = np.split(
            remaining, 1 + np.flatnonzero(weights[remaining[1:]] == threshold)
        )
        children = [component for component in components if len(component) >= min_size]
        num_removed = (
            len(remaining) - len(children[0]) if len(children) == 1 else len(remaining)
        )
        stability += num_removed * (1 / threshold - 1 / birth_distance)
    subtrees = [
        select_clusters(child, weights, threshold, min_size) for child in children
    ]
    if birth_distance < np.inf and stability >= sum(total for total, _ in subtrees):
        return stability, [members]
    return sum(total for total, _ in subtrees), [
        cluster for _, clusters in subtrees for cluster in clusters
    ]


def expected_label_rows(datasets, neighbors=10, min_size=10):
    for name, points in datasets.items():
        min_ids, core_by_position, labels = support.min_id_by_position(points), {}, {}
        if len(positions := list(min_ids)) > neighbors:
            core_distances, matrix = mutual_reachability_matrix(positions, neighbors)
            core_by_position, (order, weights) = dict(
                zip(positions, core_distances.tolist())
            ), prim_order(matrix)
            for cluster in select_clusters(
                np.arange(len(positions)), weights, np.inf, min_size
            )[1]:
                members = [positions[index] for index in order[cluster]]
                labels |= dict.fromkeys(members, min(map(min_ids.get, members)))
        yield from (
            (point_id, name, core_by_position.get(pos), labels.get(pos))
            for point_id, pos in points.items()
        )


def test_finds_two_clusters_and_labels_outlier_as_noise(spark, workspace):
    points = [(float(x), 0.0) for x in (0, 1, 2, 10, 11, 12, 50, 0)]
    workspace.write_sorted(
        POINTS, create_points_df(spark, {"line": points, "other": points}), ["id"]
    )
    main([workspace.root, "density", "line", "--neighbors", "1", "--min-size", "3"])
    actual = sorted(
        support.read_saved_table(workspace.root, "tables", "density_members")
    )
    assert [row[2:] for row in actual] == [(1, 1)] * 3 + [(1, 4)] * 3 + [
        (38, None),
        (1, 1),
    ]
