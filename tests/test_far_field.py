"""Test that far-field expansions match brute-force pairwise distance sums and scale near-linearly."""

import math

import numpy as np
import pytest

from spinney.kernels import far_field
from spinney.kernels.far_field import (
    Cell,
    iter_cell_interactions,
    sum_pairwise_distances,
)
from spinney.operators import far_field as block_sums
from spinney.operators.set_distances import distance_sum
from tests.support import collect, create_df

RNG = np.random.default_rng(0)
SHAPES = {
    "cloud": RNG.normal(size=(5000, 2)),
    "lattice": np.mgrid[:70, :70].reshape(2, -1).T / 100,
    "far from the origin": RNG.normal(size=(5000, 2)) + 1e12,
    "a few steps of rounding wide": 1e15 + RNG.integers(0, 80, (5000, 2)) / 8,
    "speck": RNG.normal(size=(5000, 2)) * 1e-120,
    "line": np.column_stack([RNG.random(5000), np.full(5000, 3.0)]),
    "outliers": np.vstack(
        [RNG.normal(size=(5000, 2)), np.outer(3.0 ** np.arange(15), [1, -1])]
    ),
    "two piles": np.repeat([[0.0, 0.0], [3.0, 4.0]], 2500, axis=0),
}


def add_weights(positions):
    return np.column_stack([positions, 1 + np.arange(len(positions)) % 7 * 3])


def sum_weighted_pairwise_distances(left, right):
    return math.fsum(
        weight * (np.hypot(right[:, 0] - x, right[:, 1] - y) @ right[:, 2])
        for x, y, weight in left
    )


def create_positions_df(spark, datasets):
    rows = [
        (name, x, y, int(weight))
        for name, points in datasets.items()
        for x, y, weight in points.tolist()
    ]
    return create_df(spark, rows, "dataset string, x double, y double, copies bigint")


@pytest.mark.parametrize("shape", SHAPES)
def test_expansions_match_brute_force_within_tolerance(shape):
    points = add_weights(SHAPES[shape])
    cell = Cell(points)
    is_left = points[:, 0] < np.quantile(points[:, 0], 0.6)
    assert sum_pairwise_distances(cell, cell) == pytest.approx(
        sum_weighted_pairwise_distances(points, points), rel=1e-13, abs=0
    )
    cross_sum = sum_pairwise_distances(Cell(points[is_left]), Cell(points[~is_left]))
    assert cross_sum == pytest.approx(
        sum_weighted_pairwise_distances(points[is_left], points[~is_left]),
        rel=1e-13,
        abs=0,
    )


def test_evaluated_pair_count_scales_near_linearly():
    def count_pairs(num_points):
        cell = Cell(add_weights(np.random.default_rng(1).normal(size=(num_points, 2))))
        return sum(
            len(left) * len(right)
            for left, right, _ in iter_cell_interactions(cell, cell)
        )

    assert count_pairs(480_000) < 1.5 * 16 * count_pairs(30_000)


def test_large_datasets_are_summed_blockwise(spark, limit, tally):
    limit(5000)
    rng = np.random.default_rng(2)
    all_points = add_weights(
        np.vstack([rng.normal(size=(24_000, 2)), [(90.0, 0.0), (-70.0, -80.0)]])
    )
    left = {"large": all_points, "small": all_points[:50], "alone": all_points[:2000]}
    right = {
        "large": add_weights(rng.normal(size=(3000, 2)) + 2),
        "small": all_points[50:70],
    }
    pair_count = tally(far_field, "_sum_of_every_pair", lambda a, b: len(a) * len(b))

    within_sums = dict(collect(distance_sum(create_positions_df(spark, left))))
    assert within_sums == pytest.approx(
        {
            name: sum_weighted_pairwise_distances(points, points)
            for name, points in left.items()
        },
        rel=1e-13,
    )
    assert 0 < pair_count.value / len(all_points) < 14_000, "pairs per point"
    expected = {
        name: sum_weighted_pairwise_distances(points, left[name])
        for name, points in right.items()
    }
    for brute_force in (False, True):
        cross_sums_df = distance_sum(
            create_positions_df(spark, left),
            create_positions_df(spark, right),
            every_pair=brute_force,
        )
        assert dict(collect(cross_sums_df)) == pytest.approx(expected, rel=1e-13)


def test_symmetric_block_pairs_are_evaluated_once(spark, limit_rows, tally):
    def count_pairs(cells, targets):
        return (
            np.frombuffer(b"".join(cells["points"]))[2::3].sum()
            * targets["copies"].sum()
        )

    limit_rows(200)
    positions = np.random.default_rng(1).normal(size=(1000, 2))
    pair_count = tally(block_sums, "_add_up", count_pairs)
    rows = [("cloud", x, y, 1) for x, y in positions.tolist()]
    (actual,) = collect(
        distance_sum(
            create_df(spark, rows, "dataset string, x double, y double, copies bigint")
        )
    )
    expected = np.linalg.norm(positions[:, None] - positions, axis=2).sum()
    assert actual.distance_sum == pytest.approx(expected, rel=1e-12)
    assert 0 < pair_count.value <= len(positions) ** 2 / 2
