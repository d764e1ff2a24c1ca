"""Test that results are unchanged when lowered size limits force groups onto the distributed code path.

Every input also has a small group, which takes the single-task path in the same call. A guard on the
kernels fails any test in which a task receives far more rows than the limit.
"""

import math
import random
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql.functions import desc, length

from spinney.functions.geometry import EDGE_SCHEMA
from spinney.operators import pairs
from spinney.operators.components import connected_components
from spinney.operators.forest import minimum_spanning_forest
from spinney.operators.graphs import canonicalize_edges, flatten_edges, index_edges
from spinney.operators.linkage import cluster_points_by_linkage
from spinney.operators.lookup import lookup_join
from spinney.operators.nearest import join_nearest_site
from spinney.operators.ordering import number_rows
from spinney.operators.points import deduplicate_points
from spinney.operators.set_distances import compare_sets, distance_sum
from spinney.operators.tiling import tile_points
from spinney.operators.vector_trees import compute_vector_mst
from tests import brute
from tests.support import assert_rows_equal, collect, create_df, group_rows


def make_blobs(size, seed=0):
    rng = np.random.default_rng(seed)
    return [
        *map(
            tuple,
            (rng.normal(size=(size, 2)) + 9 * rng.integers(0, 3, (size, 1))).tolist(),
        )
    ]


def make_ring(size, radius):
    angles = [math.tau * i / size for i in range(size)]
    return [(radius * math.cos(angle), radius * math.sin(angle)) for angle in angles]


def make_lattice(points_per_side):
    return [
        (x / 100, y / 100)
        for x in range(points_per_side)
        for y in range(points_per_side)
    ]


def create_points_df(spark, point_sets):
    rows = [
        (name, point_id, *point)
        for name, points in point_sets.items()
        for point_id, point in enumerate(points)
    ]
    return create_df(spark, rows, "dataset string, id bigint, x double, y double")


def create_vectors_df(spark, vectors, id_col):
    rows = [("v", *row) for row in enumerate(vectors)]
    return create_df(
        spark, rows, f"dataset string, {id_col} bigint, coords array<double>"
    )


def create_edges_df(spark, graphs):
    rows = [
        (name, *src, *dst, w, edge_id)
        for name, edges in graphs.items()
        for w, src, dst, edge_id in edges
    ]
    return create_df(spark, rows, f"dataset string, {EDGE_SCHEMA}, edge_id bigint")


def make_random_graph(num_vertices, num_edges, seed=0):
    """Generate a graph with tied and negative weights, self-loops, parallel edges and a hub on a third of its edges."""
    rng = random.Random(seed)
    positions = [(float(i % 17), float(i // 17)) for i in range(num_vertices)]
    return [
        (
            float(rng.randint(-3, 9)),
            rng.choice(positions) if edge_id % 3 else positions[0],
            rng.choice(positions),
            edge_id,
        )
        for edge_id in range(num_edges)
    ]


def test_connected_components(spark, limit):
    limit(150)
    ids = random.Random(0).sample(range(-(2**61), 2**61), 900)
    graphs = {
        "scattered path": [*zip(ids[:400], ids[1:401])],
        "ordered path": [(i, i + 1) for i in range(5000) if i != 77],
        "hub": [(ids[0], dst) for dst in ids[:700]] + [(ids[800], ids[801])] * 200,
        "small": [(1, 2)],
    }
    rows = [(name, *edge) for name, edges in graphs.items() for edge in edges]
    edges_df = create_df(spark, rows, "dataset string, src bigint, dst bigint")
    expected = [
        (name, vertex, min(members), len(members))
        for name, edges in graphs.items()
        for members in brute.DisjointSets(edges=[(0, *edge) for edge in edges]).all()
        for vertex in members
    ]
    assert_rows_equal(connected_components(edges_df), expected)


def test_spanning_forest(spark, limit):
    limit(200)
    path_edges = [(float(i), (float(i), 0.0), (i + 1.0, 0.0), i) for i in range(1500)]
    graphs = {
        "dense": make_random_graph(25, 6000),
        "sparse": make_random_graph(900, 2500),
        "chain": path_edges,
    }
    graphs["small"] = make_random_graph(5, 9)
    expected = brute.forest_rows(graphs)
    assert_rows_equal(
        minimum_spanning_forest(canonicalize_edges(create_edges_df(spark, graphs))),
        expected,
    )


def test_edges_are_sparsified_before_materialization(spark, stored):
    graphs = {
        "dense": make_random_graph(25, 6000),
        "other": make_random_graph(30, 3000, seed=1),
    }
    edges_df = canonicalize_edges(create_edges_df(spark, graphs)).repartition(3)
    assert_rows_equal(minimum_spanning_forest(edges_df), brute.forest_rows(graphs))
    assert max(table.rows for table in stored) <= 3 * (24 + 29)


def test_tiles_respect_size_limit_and_margins(spark, limit):
    limit(40)
    corner = [(1.0, i / 200) for i in range(200)] + [(i / 200, 1.0) for i in range(200)]
    point_sets = {
        "corner": corner,
        "outliers": make_blobs(500) + [(10.0**power, 0.0) for power in range(2, 40)],
    }
    for name, rows in group_rows(
        collect(tile_points(create_points_df(spark, point_sets), ["dataset"]).points)
    ).items():
        positions = [(row.x, row.y) for row in rows]
        tiles = np.array([row.tile for row in rows])
        cross_tile_distances = np.where(
            tiles[:, None] != tiles,
            np.sqrt(brute.squared_distances(positions, positions)),
            np.inf,
        )
        assert sorted(positions) == sorted(point_sets[name])
        assert np.unique(tiles, return_counts=True)[1].max() <= 40
        assert (cross_tile_distances.min(axis=1) >= [row.margin for row in rows]).all()


def test_cluster_points_by_linkage(spark, limit):
    points_df = create_points_df(
        spark,
        {
            "blobs": make_blobs(1500),
            "lattice": make_lattice(30),
            "small": make_blobs(9),
        },
    )
    k = length("dataset")
    baseline = collect(cluster_points_by_linkage(points_df, k, max_step=0.5))
    limit(800)
    assert_rows_equal(cluster_points_by_linkage(points_df, k, max_step=0.5), baseline)


def test_vector_mst_materializes_few_edges_per_vector(spark, limit, stored):
    limit(60)
    vectors = (
        np.unique(np.random.default_rng(0).integers(0, 3, (300, 12)), axis=0)
        .astype(float)
        .tolist()
    )
    vectors_df = create_vectors_df(spark, vectors, "id")
    expected = [
        ("v", src, dst, w)
        for w, src, dst in brute.complete_graph_mst(range(len(vectors)), vectors)
    ]
    assert_rows_equal(compute_vector_mst(vectors_df), expected)
    assert 300 < sum(table.rows for table in stored if "w" in table.columns) < 2 * 300
    assert max(table.rows for table in stored if "neighbors" in table.columns) <= 300


@pytest.mark.parametrize("squared", [True, False])
def test_join_nearest_site(spark, limit, squared):
    limit(50)
    sites = {
        "blobs": make_blobs(900) + make_blobs(30),
        "lattice": make_lattice(20),
        "small": make_blobs(9),
    }
    midpoints = [(x + 0.005, y + 0.005) for x, y in make_lattice(15)]
    point_sets = {
        "blobs": make_blobs(400, 1) + [(5e4, 0.0)] * 200,
        "lattice": midpoints,
        "small": make_blobs(300, 2),
    }
    expected = [
        ("none", 0, 1.0, 1.0, None, None),
        ("small", 300, None, 1.0, None, None),
    ]
    for name, points in point_sets.items():
        sq_distances = brute.squared_distances(points, sites[name])
        for point_id, distances in enumerate(
            sq_distances if squared else np.sqrt(sq_distances)
        ):
            expected.append(
                (
                    name,
                    point_id,
                    *points[point_id],
                    int(distances.argmin()),
                    float(distances.min()),
                )
            )
    point_sets |= {"none": [(1.0, 1.0)], "small": [*point_sets["small"], (None, 1.0)]}
    sites_df = create_points_df(spark, sites).withColumnRenamed("id", "site_id")
    assert_rows_equal(
        join_nearest_site(
            create_points_df(spark, point_sets), sites_df, "site_id", squared
        ),
        expected,
    )


@pytest.mark.parametrize("rows", [100, 64], ids=["broadcast", "shuffled"])
def test_pairs_and_set_distances(spark, limit, rows):
    limit(rows)
    left_points = make_blobs(90) + [(0.0, 0.0)] * 45
    right_points = make_blobs(70, 1)
    left_df, right_df = (
        create_points_df(spark, {"a": points}) for points in (left_points, right_points)
    )
    endpoint_pairs = permutations(enumerate(left_points), 2)
    edges = [
        ("a", i, j, *p, *q, math.dist(p, q))
        for (i, p), (j, q) in endpoint_pairs
        if p < q
    ]
    assert_rows_equal(pairs.complete_graph(left_df, "id"), edges)
    distances = np.sqrt(brute.squared_distances(left_points, right_points))
    hausdorff = [
        value.item()
        for axis in (1, 0)
        for value in (distances.min(axis).max(), distances.min(axis).argmax())
    ]
    scores_df = compare_sets(
        deduplicate_points(left_df, key="id"), deduplicate_points(right_df, key="id")
    )
    assert_rows_equal(scores_df, [("a", *hausdorff, distances.sum().item())])
    within_set_sum = (
        np.sqrt(brute.squared_distances(left_points, left_points)).sum().item()
    )
    assert_rows_equal(
        distance_sum(deduplicate_points(left_df)), [("a", within_set_sum)]
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_with_hot_key(spark, limit, how):
    limit(20)
    skewed_df = spark.range(600).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 4L WHEN 1 THEN -1L ELSE id END AS key"
    )
    lookup_df = spark.range(300).selectExpr("id AS key", "-id AS value")
    assert_rows_equal(
        lookup_join(skewed_df, lookup_df, ["key"], how),
        collect(skewed_df.join(lookup_df, "key", how)),
    )


def test_row_numbers_across_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    point_sets = {"hot": make_blobs(600), "a": make_blobs(3), "z": make_blobs(100)}
    numbered_df = number_rows(
        create_points_df(spark, point_sets), ["dataset"], [desc("x")], "place"
    )
    expected = [
        (name, *point, row_number)
        for name, points in point_sets.items()
        for row_number, point in enumerate(sorted(points, reverse=True), 1)
    ]
    assert_rows_equal(numbered_df.drop("id"), expected)


@pytest.mark.parametrize(
    ("join", "ends"),
    [
        (
            index_edges,
            ["sign(id % 3) * x AS p1x", "p1x AS p1y", "x AS p2x", "y AS p2y"],
        ),
        (
            index_edges,
            ["x AS p1x", "y AS p1y", "sign(id % 3) * x AS p2x", "p2x AS p2y"],
        ),
        (flatten_edges, ["if(id % 3 = 0, 0, id) AS src", "id AS dst"]),
        (flatten_edges, ["id AS src", "if(id % 3 = 0, 0, id) AS dst"]),
    ],
    ids=[
        "index first end",
        "index second end",
        "flatten first end",
        "flatten second end",
    ],
)
def test_edge_vertex_join_splits_skewed_partition(spark, configure, join, ends):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.shuffle.partitions": 32,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": 1000,
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": 1000,
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": 100,
        }
    )
    vertices_df = spark.range(30_000).selectExpr(
        "*", "id DIV 30000 AS dataset", "double(id) AS x", "x AS y"
    )
    joined_df = join(vertices_df.selectExpr("dataset", *ends, "x AS w"), vertices_df)
    assert len(joined_df.collect()) == 30_000
    assert "skew=true" in joined_df._jdf.queryExecution().executedPlan().toString()
