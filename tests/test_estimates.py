"""Test that samples and approximations stay within their error bounds."""

import math
from itertools import permutations

import numpy as np
from pytest import approx

from spinney.operators import sampling
from spinney.operators.set_distances import approximate_hausdorff
from spinney.plans import centers
from spinney.plans.inputs import read_points
from tests import brute
from tests.support import assert_rows_equal, collect, create_df, load_points_by_dataset


def assert_plausible_count(count, expected):
    assert abs(count - expected) <= 6 * math.sqrt(expected) + 3


def test_sampling_depends_on_seed_not_partitioning(spark, given_tables):
    points_df = read_points(spark, given_tables)
    for size in (20, 1500):
        baseline, repartitioned, reseeded = (
            sorted(
                collect(
                    sampling.sample_points(
                        points_df.repartition(num_partitions), size, "point_id", seed
                    )
                )
            )
            for num_partitions, seed in ((1, 5), (7, 5), (7, 6))
        )
        assert baseline == repartitioned != reseeded


def test_sample_by_cost(spark, tables):
    rows = collect(centers.sample_by_cost(spark, tables))
    expected = []
    initial_centers = load_points_by_dataset(tables, "start_centers")
    for dataset, points in load_points_by_dataset(tables).items():
        if dataset in initial_centers:
            costs = brute.squared_distances(
                points.values(), initial_centers[dataset].values()
            ).min(axis=1)
            probabilities = np.minimum(
                1, 2 * len(initial_centers[dataset]) * costs / (costs.sum() or 1)
            )
            expected += [
                (point_id, dataset, prob)
                for point_id, prob in zip(points, probabilities.tolist())
            ]
    assert_rows_equal([row[:3] for row in rows], expected)
    assert all(
        row.kept == bool(row.probability) for row in rows if row.probability in (0, 1)
    )
    assert_plausible_count(
        sum(row.kept for row in rows), sum(row.probability for row in rows)
    )


def test_approximate_hausdorff_evaluates_only_candidate_cells(spark, stored):
    rng = np.random.default_rng(0)
    datasets = {
        name: rng.normal(size=(3000, 2)) + shift
        for name, shift in (("a", 0), ("b", 0), ("c", 9))
    }
    points = [
        (name, *point)
        for name, positions in datasets.items()
        for point in positions.tolist()
    ]
    pairs_df = create_df(
        spark,
        [*permutations(datasets, 2), ("a", "absent")],
        "from_dataset string, to_dataset string",
    )
    rows = collect(
        approximate_hausdorff(
            create_df(spark, points, "dataset string, x double, y double"), pairs_df
        )
    )
    assert sorted(row[:2] for row in rows) == list(permutations(datasets, 2))
    for source, target, distance in rows:
        exact = math.sqrt(
            brute.squared_distances(datasets[source], datasets[target])
            .min(axis=1)
            .max()
        )
        assert distance == approx(exact, rel=0.01)
    assert len(stored) == 4 and stored[-1].rows < len(points) / 20


def test_approximate_hausdorff_prunes_most_points_of_dense_similar_datasets(
    spark, stored
):
    grid = np.mgrid[:100, :100].reshape(2, -1).T / 1000
    all_points = np.vstack([grid - 1, grid + 1])
    datasets = {
        "full": all_points,
        "holed": all_points[np.linalg.norm(all_points - 1.05, axis=1) > 0.04],
    }
    rows = [
        (name, x, y)
        for name, positions in datasets.items()
        for x, y in positions.tolist()
    ]
    pairs_df = create_df(
        spark, [("full", "holed")], "from_dataset string, to_dataset string"
    )
    (actual,) = collect(
        approximate_hausdorff(
            create_df(spark, rows, "dataset string, x double, y double"), pairs_df
        )
    )
    assert actual.distance == approx(
        np.linalg.norm(datasets["holed"] - 1.05, axis=1).min(), rel=0.01
    )
    assert max(table.rows for table in stored) < len(rows) / 4
