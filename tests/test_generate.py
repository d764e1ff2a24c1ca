"""Test that synthetic point sets have the requested shapes and that saved files match the returned rows."""

import math
from itertools import combinations

import numpy as np
import pytest
from pytest import approx

from spinney.plans import generate
from tests import support
from tests.support import assert_rows_equal, collect, group_rows


def make_noise_free_shape(shape, n):
    """Return the labels and noise-free points for the circles or moons shape."""
    labels, points = [], []
    for label, size in enumerate((n // 2, n - n // 2)):
        labels += [label] * size
        if shape == "circles":
            angles = np.linspace(0, 2 * np.pi, size, endpoint=False)
            points.append(np.c_[np.cos(angles), np.sin(angles)] * (1, 0.8)[label])
        else:
            arc = np.c_[
                np.cos(np.linspace(0, np.pi, size)), np.sin(np.linspace(0, np.pi, size))
            ]
            points.append((1, 0.5) - arc if label else arc)
    return labels, np.vstack(points)


def load_valid_requests(tables, radius):
    return {
        row.request_id: (row.shape, row.n_samples or 100)
        for row in support.load(tables, "dataset_requests")
        if bool(row.with_radius) == radius
        and row.shape in ("blobs", "circles", "moons")
        and (row.n_samples is None or row.n_samples > 0)
    }


def check_and_extract_noise(rows, shape, n):
    """Check the point numbers and labels, and return each point's offset from the noise-free shape."""
    rows = sorted(rows, key=lambda row: row.point_no)
    points = np.array([(row.x, row.y) for row in rows])
    assert [row.point_no for row in rows] == list(range(n))
    if shape == "blobs":
        labels = [i % 3 for i in range(n)]
        base_points = np.array(
            [points[label::3].mean(axis=0) for label in range(min(n, 3))]
        )[labels]
        assert np.abs(base_points).max() <= 10 + 6 / math.sqrt(max(n // 3, 1))
    else:
        labels, base_points = make_noise_free_shape(shape, n)
    assert [getattr(row, "label", label) for row, label in zip(rows, labels)] == labels
    return points - base_points


def test_point_datasets(spark, tables, tmp_path):
    valid_requests = load_valid_requests(tables, radius=False)
    rows = collect(generate.generate_point_datasets(spark, tables, tmp_path))
    point_sets = group_rows(rows, lambda row: row.request_id)
    saved = support.read_saved_numbers(tmp_path, "points")
    assert point_sets.keys() == valid_requests.keys() and len(saved) == len(
        valid_requests
    )
    for request_id, (shape, n) in valid_requests.items():
        noise = check_and_extract_noise(point_sets[request_id], shape, n)
        if shape != "blobs":
            assert np.abs(noise).max() < 1e-9
        elif n > 3000:
            assert noise.std(axis=0) == approx(1, rel=0.15)
        assert sorted(saved[f"{shape}_{request_id}-{n}"]) == sorted(
            (row.x, row.y) for row in point_sets[request_id]
        )
    request_ids = {
        row.request_id
        for row in support.load(tables, "dataset_requests")
        if not row.with_radius
    }
    quarantined = support.read_saved_table(tmp_path, "quarantine", "point_requests")
    assert {
        row.request_id for row in quarantined
    } == request_ids - valid_requests.keys()


def test_radius_datasets(spark, tables, tmp_path):
    valid_requests = load_valid_requests(tables, radius=True)
    rows = collect(generate.generate_radius_datasets(spark, tables, tmp_path))
    point_sets = group_rows(sorted(rows), lambda row: row[:2])
    points, edges = (
        support.read_saved_numbers(tmp_path, folder) for folder in ("points", "edges")
    )
    assert point_sets.keys() == {
        (request_id, level)
        for request_id in valid_requests
        for level in ("low", "medium", "high")
    }
    for (request_id, level), group in point_sets.items():
        shape, n = valid_requests[request_id]
        name, positions = f"{shape}_{request_id}-{n}-{level}", [
            (row.x, row.y) for row in group
        ]
        assert np.abs(check_and_extract_noise(group, shape, n)).max() < (
            7 if shape == "blobs" else 1e-9
        )
        for i, row in enumerate(group):
            edge_weights = [
                math.dist(positions[i], other) for other in positions[i + 1 :]
            ]
            assert (row.edges, row.total_w) == (
                len(edge_weights),
                approx(sum(edge_weights)),
            )
        assert sorted(points[name]) == sorted(
            (row.x, row.y, row.radius) for row in group
        )
        assert_rows_equal(
            edges.get(name, []),
            [(*a, *b, math.dist(a, b)) for a, b in combinations(positions, 2)],
        )
    for level, group in group_rows(rows, lambda row: row.radius_level).items():
        sqrt_radii = np.sqrt([row.radius for row in group])
        upper_bound = {"low": 0, "medium": 1, "high": 2}[level]
        assert sqrt_radii.max() <= upper_bound
        assert abs(sqrt_radii.mean() - upper_bound / 2) <= upper_bound * 2 / math.sqrt(
            len(group)
        )
    for kind in ("points", "edges"):
        lines = [
            line
            for group in support.read_saved_lines(tmp_path, kind).values()
            for line in group
        ]
        assert all(
            field[0] == field[-1] == '"' for line in lines for field in line.split(",")
        )


def test_benchmark_grid(spark, tables, tmp_path):
    requested_sizes = {
        row.n_samples for row in support.load(tables, "dataset_requests")
    }
    sizes = requested_sizes & set(generate.BENCHMARK_SIZES)
    point_sets = group_rows(
        collect(generate.generate_benchmark_grid(spark, tables, tmp_path)),
        lambda row: row[:2],
    )
    assert point_sets.keys() == {
        (shape, n) for shape in ("blobs", "circles", "moons") for n in sizes
    }
    assert support.read_saved_lines(tmp_path, "points").keys() == {
        f"{shape}-{n}" for shape, n in point_sets
    }
    for (shape, n), rows in point_sets.items():
        noise = check_and_extract_noise(rows, shape, n)
        expected_std = 1 if shape == "blobs" else 0.035
        assert noise.mean(axis=0) == approx(0, abs=6 * expected_std / math.sqrt(n))
        assert noise.std(axis=0) == approx(
            expected_std, abs=6 * expected_std / math.sqrt(n)
        )
        assert abs(np.corrcoef(noise.T)[0, 1]) < 6 / math.sqrt(n)
    first_blob_means = [
        np.mean([row.x for row in point_sets["blobs", n] if row.label == 0])
        for n in sizes
    ]
    assert all(abs(x - first_blob_means[0]) < 0.7 for x in first_blob_means)


def test_points_depend_on_seed_not_partitioning(workspace, limit_rows):
    def generate_rows(seed):
        return sorted(
            collect(
                generate.generate(workspace, ["blobs", "moons"], [301], seed, noise=0.1)
            )
        )

    baseline = generate_rows(1)
    limit_rows(64)
    assert generate_rows(1) == baseline != generate_rows(2)
    assert [
        len(lines)
        for lines in support.read_saved_lines(workspace.root, "points").values()
    ] == [301, 301]


@pytest.mark.parametrize(("shape", "size"), [("spirals", 10), ("moons", 0)])
def test_rejects_invalid_requests(workspace, shape, size):
    with pytest.raises(ValueError):
        generate.generate(workspace, [shape], [size])
