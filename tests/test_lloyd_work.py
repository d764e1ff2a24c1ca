"""Test how much nearest-center search work exact Lloyd iterations perform."""

import numpy as np

from spinney.kernels import distance, means
from tests.support import collect

RULES = means.LloydConfig(np.inf, ties_by_position=False)


def run_naive_lloyd(points, centers):
    """Return the final centers and iteration count, recomputing all distances in every iteration."""
    previous_labels, iterations = None, 1
    while not np.array_equal(
        labels := distance.squared_distances(points, centers).argmin(axis=1),
        previous_labels,
    ):
        centers = np.array(
            [
                points[labels == center_index].mean(axis=0)
                for center_index in range(len(centers))
            ]
        )
        previous_labels = labels
        iterations = iterations + 1
    return centers, iterations


def test_lloyd_avoids_repeated_searches_for_boundary_points(monkeypatch):
    points = np.random.default_rng(0).normal(size=(20_000, 2))
    search_sizes = []
    original_search = distance._near_blocks
    expected, iterations = run_naive_lloyd(points, points[:30])
    monkeypatch.setattr(
        distance,
        "_near_blocks",
        lambda *args: search_sizes.append(len(args[0])) or original_search(*args),
    )
    result = means.run_lloyd_iterations(
        points, np.ones(len(points)), points[:30], 0.0, RULES
    )
    assert result.iterations == iterations and np.allclose(
        result.centers, expected, rtol=0, atol=1e-12
    )
    assert sum(search_sizes) < 10 * len(points)
