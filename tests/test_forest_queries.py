"""Test connected component, spanning forest and spanning tree queries against brute-force results."""

from pathlib import Path

import pytest

from spinney.plans import forests, graphs
from spinney.sources.tables import SCHEMAS, read_table
from spinney.sources.workspace import EDGES, POINTS, Workspace
from tests import brute, support
from tests.support import (
    assert_rows_equal,
    collect,
    load_edges_by_dataset,
    create_df,
    group_rows,
    load_points_by_dataset,
)


def load_graphs(tables, table_name):
    """Yield each dataset's name, its {position: id} map and the edges whose endpoints are both in that map."""
    vertices = load_points_by_dataset(tables, "graph_vertices")
    edges = load_edges_by_dataset(tables, table_name)
    for dataset in {*vertices, *edges} if table_name == "graph_edges" else edges:
        ids = support.min_id_by_position(vertices.get(dataset, {}))
        yield dataset, ids, [
            edge for edge in edges.get(dataset, []) if edge[1] in ids and edge[2] in ids
        ]


def assert_saved_in_order(root, expected):
    saved = support.read_saved_numbers(root, "forests")
    assert_rows_equal(support.read_saved_rows(root, "forests"), expected)
    assert all(
        lines == sorted(lines, key=lambda line: line[4]) for lines in saved.values()
    )


def test_connected_components(spark, tables):
    expected = [
        (dataset, ids[vertex], min(map(ids.get, members)), len(members))
        for dataset, ids, edges in load_graphs(tables, "graph_edges")
        for members in brute.DisjointSets(ids, edges).all()
        for vertex in members
    ]
    assert_rows_equal(graphs.connected_components(spark, tables), expected)


def test_forests_from_files(spark, tables, workspace):
    workspace.write(POINTS, read_table(spark, tables, "graph_vertices"))
    workspace.write(EDGES, read_table(spark, tables, "graph_edges"), quoted=True)
    valid_edges = {
        dataset: edges for dataset, _, edges in load_graphs(tables, "graph_edges")
    }
    expected = brute.forest_rows(valid_edges)

    assert_rows_equal(forests.save_graph_forests(workspace), expected)
    assert_saved_in_order(workspace.root, expected)
    rows = support.load(tables, "graph_edges")
    forest_by_dataset = group_rows(expected, lambda row: row[0])
    quarantined = support.read_saved_table(workspace.root, "quarantine", "graph_edges")
    assert len(quarantined) == len(rows) - sum(map(len, valid_edges.values()))
    counts = [
        (name, len(group), len(forest_by_dataset[name]))
        for name, group in group_rows(rows).items()
    ]
    assert_rows_equal(
        support.read_saved_table(workspace.root, "reports", "forest_sizes"), counts
    )


def test_empty_result_overwrites_only_selected_forest(spark, workspace):
    points = [(name, x, 0.0) for name in "ab" for x in (0.0, 1.0)]
    edges_df = create_df(
        spark,
        [(name, 0.0, 0.0, 1.0, 0.0, 5.0) for name in "ab"],
        SCHEMAS["graph_edges"],
    )
    workspace.write(
        POINTS, create_df(spark, points, "dataset string, x double, y double")
    )
    workspace.write(EDGES, edges_df)
    forests.save_graph_forests(workspace)

    workspace.write(EDGES, edges_df.withColumn("p2x", edges_df.p1x))
    forests.save_graph_forests(workspace, ["a"])
    assert support.read_saved_lines(workspace.root, "forests") == {
        "a": [],
        "b": ["0.0,0.0,1.0,0.0,5.0"],
    }


def test_sparsify_edges(spark, tables):
    sparsified = group_rows(collect(graphs.sparsify_edges(spark, tables)))
    for dataset, edges in load_edges_by_dataset(tables, "graph_edges").items():
        partitions = [
            [
                (row.w, row[2:4], row[4:6])
                for row in sparsified[dataset]
                if row.share == i
            ]
            for i in range(4)
        ]
        combined = sum(partitions, [])
        assert len(combined) == len(sparsified[dataset])
        assert set(combined) <= {(w, *sorted((src, dst))) for w, src, dst, _ in edges}
        assert all(
            len(brute.spanning_forest(partition)) == len(partition)
            for partition in partitions
        )
        assert brute.spanning_forest(combined) == brute.spanning_forest(edges)


def test_graph_profile(spark, tables):
    profiles = {
        row.dataset: row for row in collect(graphs.approx_graph_profile(spark, tables))
    }
    edges_by_dataset = {
        dataset: edges
        for dataset, edges in load_edges_by_dataset(tables, "graph_edges").items()
        if edges
    }
    assert profiles.keys() == edges_by_dataset.keys()
    for dataset, edges in edges_by_dataset.items():
        row, weights = profiles[dataset], sorted(edge[0] for edge in edges)
        num_vertices = len({endpoint for edge in edges for endpoint in edge[1:3]})
        assert (row.edges, row.min_w, row.max_w) == (
            len(edges),
            weights[0],
            weights[-1],
        )
        assert abs(row.vertices - num_vertices) <= 0.05 * num_vertices + 2
        for quantile, value in ((0.5, row.median_w), (0.99, row.p99_w)):
            rank_errors = [
                abs(rank - quantile * len(edges))
                for rank, w in enumerate(weights, 1)
                if w == value
            ]
            assert min(rank_errors) <= 0.01 * len(edges) + 1


def test_prepared_spanning_trees(spark, tables, tmp_path):
    point_sets = {
        "housing": support.load_housing_positions(tables),
        "stores": support.load_stores_by_region(tables)["CA"],
    }
    expected = brute.tree_rows(
        {name: points.values() for name, points in point_sets.items()}
    )
    assert_rows_equal(
        forests.prepared_spanning_trees(spark, tables, tmp_path), expected
    )
    assert_saved_in_order(tmp_path, expected)
    sizes = [(name, sum(row[0] == name for row in expected)) for name in point_sets]
    assert_rows_equal(
        support.read_saved_table(tmp_path, "reports", "tree_sizes"), sizes
    )


def test_size_report_includes_trees_without_edges(spark, odd_tables, tmp_path):
    forests.euclidean_spanning_tree(spark, odd_tables, tmp_path)
    sizes = dict(support.read_saved_table(tmp_path, "reports", "tree_sizes"))
    assert (sizes["flat"], sizes["void"], sizes["Blobs-1-medium"]) == (0, 0, 48)


def test_merge_reads_only_affected_bucket(spark, workspace):
    table = forests.get_forest_table(workspace)
    names = [f"set {i}" for i in range(40)]
    edges_df = create_df(
        spark,
        [(name, 0.0, 0.0, 1.0, 0.0, 5.0) for name in names],
        SCHEMAS["graph_edges"],
    )
    forests.merge_edges(table, edges_df, 0)
    for file in Path(table.log.path).glob("*/*/part-*"):
        if names[0] not in [row.dataset for row in support.read_saved_table(file)]:
            file.write_text("no longer Parquet")
    updates_df = edges_df.filter(edges_df.dataset == names[0]).withColumn(
        "w", edges_df.p2x
    )
    forests.merge_edges(table, updates_df, 1)
    assert_rows_equal(table.read(only=updates_df), collect(updates_df))


@pytest.mark.parametrize(
    "query", [forests.euclidean_spanning_tree, forests.approx_spanning_tree]
)
def test_spanning_tree_is_exact_when_points_fit_in_one_task(spark, tables, query):
    point_sets = load_points_by_dataset(tables)
    expected = brute.tree_rows(
        {name: points.values() for name, points in point_sets.items()}
    )
    assert_rows_equal(query(spark, tables), expected)


def test_region_store_trees(spark, tables):
    expected = []
    for region, stores in support.load_stores_by_region(tables).items():
        positions = set(stores.values())
        lengths = [w for w, *_ in brute.euclidean_mst(positions)]
        if region:
            length_stats = float(sum(lengths)), max(lengths, default=None)
            expected.append(
                (
                    region,
                    len(stores),
                    len(positions),
                    *brute.mean(positions),
                    *length_stats,
                )
            )
    assert_rows_equal(forests.region_store_trees(spark, tables), expected)


def test_audit_saved_forests(spark, tables):
    rows = group_rows(support.load(tables, "forest_edges"))
    expected = []
    for dataset, ids, edges in load_graphs(tables, "forest_edges"):
        num_trees = len(brute.DisjointSets(ids, edges).all())
        num_rejected = len(rows[dataset]) - len(edges)
        num_redundant = len(edges) - len(brute.spanning_forest(edges))
        total_weight = float(sum(e[0] for e in edges))
        is_spanning_tree = (num_trees, num_redundant, num_rejected) == (1, 0, 0)
        expected.append(
            (
                dataset,
                len(ids),
                num_rejected,
                len(edges),
                total_weight,
                num_trees,
                num_redundant,
                is_spanning_tree,
            )
        )
    assert_rows_equal(forests.audit_saved_forests(spark, tables), expected)


def test_merge_forest_with_new_edges(spark, tables, tmp_path):
    saved = load_edges_by_dataset(tables, "forest_edges")
    incoming = load_edges_by_dataset(tables, "graph_edges")
    before, after = set(), set()
    for dataset in {*saved, *incoming}:
        existing = [
            (w, *sorted((src, dst)))
            for w, src, dst, _ in saved.get(dataset, [])
            if src != dst
        ]
        before.update(brute.flatten_edges(dataset, existing))
        after.update(
            brute.flatten_edges(
                dataset, brute.spanning_forest(existing + incoming.get(dataset, []))
            )
        )
    outcomes = {
        "kept": before & after,
        "added": after - before,
        "dropped": before - after,
    }
    expected = [
        (*edge, outcome) for outcome, edges in outcomes.items() for edge in edges
    ]
    assert_rows_equal(
        forests.merge_forest_with_new_edges(spark, tables, tmp_path), expected
    )

    table = forests.get_forest_table(Workspace(spark, tmp_path))
    for batch_no in (1, 2):
        forests.merge_edges(table, read_table(spark, tables, "graph_edges"), batch_no)
        assert_rows_equal(table.read(), after)
