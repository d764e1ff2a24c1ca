"""Test the NumPy kernels against brute-force results on inputs with many ties and extreme scales."""

from collections import Counter
from itertools import permutations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from spinney.kernels import distance, graph, means
from tests import brute

pytestmark = pytest.mark.filterwarnings("ignore::RuntimeWarning")
property_test_settings = settings(
    max_examples=150, deadline=None, database=None, derandomize=True
)

coordinates = st.one_of(
    st.integers(-4, 4).map(float),
    st.integers(3400, 3410).map(lambda hundredths: hundredths / 100),
    st.floats(allow_nan=False, allow_infinity=False),
)
positions = st.sets(st.tuples(coordinates, coordinates), min_size=1, max_size=70).map(
    sorted
)


@property_test_settings
@given(
    st.lists(st.tuples(st.integers(0, 24), st.integers(0, 24)), min_size=1, max_size=80)
)
def test_forest_components_and_merges(edges):
    src, dst = np.array(edges).T
    clusters = brute.DisjointSets(range(25))
    merge_sizes = [clusters.join(*edge) for edge in edges]
    assert graph.spanning_forest_mask(25, src, dst).tolist() == [
        sizes is not None for sizes in merge_sizes
    ]
    assert graph.label_components(25, src, dst).tolist() == [
        min(clusters.of[vertex]) for vertex in range(25)
    ]
    merges = graph.compute_linkage_merges(
        *np.ones((2, 25), dtype=int), src, dst, np.arange(len(src))
    )
    assert merges[:, :2].tolist() == [[*(s or (0, 0))] for s in merge_sizes]


@pytest.mark.parametrize("sites", [1, 2, 40, 3000])
@pytest.mark.parametrize("axes", [1, 2, 3])
def test_find_nearest_with_ties_and_outliers(sites, axes):
    rng = np.random.default_rng(sites)
    points, site_coords = (
        np.round(rng.standard_cauchy((size, axes)), 1) for size in (2500, sites)
    )
    sq_distances = brute.squared_distances(points, site_coords)
    for squared, distances in ((True, sq_distances), (False, np.sqrt(sq_distances))):
        indices, min_distances = distance.find_nearest(points, site_coords, squared)
        assert (indices == distances.argmin(axis=1)).all() and (
            min_distances == distances.min(axis=1)
        ).all()
    if sites > 1:
        assert (
            distance.find_two_nearest(points, site_coords)[2]
            == np.sqrt(np.sort(sq_distances, axis=1)[:, 1])
        ).all()


@pytest.mark.parametrize("ordered", [True, False])
@pytest.mark.parametrize("axes", [1, 2, 3, 12])
def test_incremental_costs_match_brute_force(axes, ordered):
    rng = np.random.default_rng(axes)
    points, sites = (
        np.round(rng.standard_cauchy((size, axes)), 1) for size in (9001, 700)
    )
    points = points[np.argsort(distance.z_order_codes(points))] if ordered else points
    costs = distance.IncrementalCosts(points, 1e4)
    expected = np.full(len(points), 1e4)
    tolerance = distance.MATMUL_TOLERANCE * (axes > distance.LOW_DIM_THRESHOLD)
    for batch in np.split(sites, [1, 30, 200]):
        expected = np.minimum(
            expected, brute.squared_distances(points, batch).min(axis=1)
        )
        assert np.allclose(costs.add(batch), expected, rtol=tolerance, atol=0)


@property_test_settings
@given(positions, positions)
def test_incremental_costs_at_extreme_scales(points, sites):
    expected = np.minimum(
        brute.squared_distances(points, sites).min(axis=1), means.COST_CEILING
    )
    assert (
        means.init_sampling_costs(np.array(points)).add(np.array(sites)) == expected
    ).all()


@pytest.mark.parametrize("seed", range(8))
def test_lloyd_iterations_match_brute_force(seed):
    rng = np.random.default_rng(seed)
    points = (
        rng.integers(0, 30, (600, 2)).astype(float)
        if seed % 2
        else rng.standard_t(2, (600, 2))
    )
    initial_centers = points[:25] + rng.integers(0, 3, (25, 2))
    clusters = brute.run_lloyd([*map(tuple, points)], dict(enumerate(initial_centers)))
    result = means.run_lloyd_iterations(
        points,
        np.ones(600),
        initial_centers,
        0.0,
        means.LloydConfig(np.inf, ties_by_position=False),
    )
    assert result.converged and result.kept.tolist() == list(clusters)
    assert result.centers == pytest.approx(
        np.array([brute.mean(members) for members in clusters.values()])
    )


@pytest.mark.parametrize("shift", [1e10, 1e11])
def test_lloyd_iterations_fully_converge_far_from_origin(shift):
    points = np.random.default_rng(0).normal(size=(200_000, 2)) + shift
    config = means.LloydConfig(np.inf, ties_by_position=False)
    result = means.run_lloyd_iterations(
        points, np.ones(len(points)), points[:4], 0.0, config
    )
    assert result.converged and brute.is_converged(points, result.centers)


def test_kmeans_plus_plus_samples_by_weight_times_squared_distance():
    points = np.array([[0.0], [1.0], [3.0], [4.0]])
    weights = np.array([1.0, 2.0, 1.0, 3.0])
    samplers = (
        means.Race.start(points, weights, keys)
        for keys in np.arange(40_000).reshape(-1, 4)
    )
    counts = Counter(
        tuple(index for index, _, _ in sampler.picks(3)) for sampler in samplers
    )
    for order in permutations(range(4), 3):
        probability = weights[order[0]] / weights.sum()
        for step in (1, 2):
            weighted_costs = weights * brute.squared_distances(
                points, points[list(order[:step])]
            ).min(axis=1)
            probability *= weighted_costs[order[step]] / weighted_costs.sum()
        assert counts[order] / 10_000 == pytest.approx(
            probability, abs=0.04 * probability**0.5
        )


def test_sampler_reports_unclipped_costs():
    sampler = means.Race.start(np.array([[0.0], [1e150]]), np.ones(2), np.arange(2))
    assert [cost for _, cost, _ in sampler.picks(9)] == [np.inf, 1e150 * 1e150]


def test_sampling_matches_expected_probabilities():
    keys = np.arange(120_000, dtype=np.int64)
    selected = (
        means.weighted_sampling_priorities(keys, np.resize([1.0, 0.0, 3.0], len(keys)))
        .reshape(-1, 3)
        .argmax(axis=1)
    )
    assert np.bincount(selected) / len(selected) == pytest.approx(
        [0.25, 0.0, 0.75], abs=0.01
    )
    first_mask, second_mask = (
        means.oversampling_scores(
            keys, np.full(len(keys), 3), np.ones(len(keys)), round_no
        )
        > 5
        for round_no in (1, 2)
    )
    assert first_mask.mean() == pytest.approx(1 - 0.8**3, abs=0.01)
    assert (first_mask & second_mask).mean() == pytest.approx(
        (1 - 0.8**3) ** 2, abs=0.01
    )
