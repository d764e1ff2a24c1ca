"""Test path maxima, incremental forest updates and verification of saved forests."""

import random
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from spinney.kernels.graph import find_bottleneck_edges
from spinney.operators.forest_updates import compute_forest_changes
from spinney.operators.graphs import canonicalize_edges
from spinney.operators.paths import path_maxima
from spinney.plans import forests, ingest
from spinney.sources.workspace import EDGES, FORESTS
from tests import brute, support
from tests.support import assert_rows_equal, collect
from tests.test_large_groups import create_edges_df, make_random_graph


def create_canonical_edges_df(spark, graphs):
    return canonicalize_edges(create_edges_df(spark, graphs)).drop("edge_id")


def chain(length, seed=0):
    rng = random.Random(seed)
    return [
        (float(rng.randint(10, 60)), (float(i), 0.0), (i + 1.0, 0.0), i)
        for i in range(length)
    ]


def turned(edges):
    return [(w, *sorted((src, dst))) for w, src, dst, *_ in edges if src != dst]


def classify_vertex_pairs(graphs, saved_forests):
    for name in {*graphs, *saved_forests}:
        get_path_max = brute.build_path_max_lookup(saved_forests.get(name, []))
        graph_weights, saved_weights = (
            {
                edge[1:]: edge[0]
                for edge in sorted(turned(edges_by_dataset.get(name, [])), reverse=True)
            }
            for edges_by_dataset in (graphs, saved_forests)
        )
        for pair in {*graph_weights, *saved_weights}:
            w = graph_weights.get(pair)
            path_w = (get_path_max(*pair) or [None])[0]
            if w is None or saved_weights.get(pair, w) < w:
                verdict = "foreign"
            else:
                verdict = (
                    "unlinked" if path_w is None else "improves" if w < path_w else "ok"
                )
            yield name, *pair[0], *pair[1], w, saved_weights.get(pair), path_w, verdict


@settings(max_examples=300, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 15), st.integers(0, 15)), max_size=25))
def test_bottleneck_edges_match_brute_force(edges):
    src, dst = np.triu_indices(16, 1)
    get_path_max = brute.build_path_max_lookup(
        [(rank, *edge) for rank, edge in enumerate(edges)]
    )
    actual = find_bottleneck_edges(16, *np.array(edges, int).reshape(-1, 2).T, src, dst)
    assert actual.tolist() == [
        (get_path_max(*pair) or [len(edges)])[0]
        for pair in zip(src.tolist(), dst.tolist())
    ]


def test_path_maxima_with_long_paths_hubs_and_many_pairs(spark, limit):
    limit(150)
    rng = random.Random(1)
    random_pairs = [
        (0.0, (float(rng.randrange(950)), 0.0), (float(rng.randrange(950)), 0.0), 0)
        for _ in range(400)
    ]
    saved = {
        "chain": chain(900)[:400] + chain(900)[401:],
        "hub": make_random_graph(400, 330),
    }
    saved["small"] = make_random_graph(9, 7)
    queries = {
        "chain": random_pairs + chain(50),
        "hub": make_random_graph(420, 500, 1),
        "small": make_random_graph(12, 700, 2),
    }
    queries["no edges"] = chain(3)
    expected = []
    for name, pairs in queries.items():
        get_path_max = brute.build_path_max_lookup(saved.get(name, []))
        for w, src, dst in turned(pairs):
            max_w, bottleneck_src, bottleneck_dst = get_path_max(src, dst) or (
                None,
                (None, None),
                (None, None),
            )
            expected.append(
                (name, *src, *dst, w, max_w, *bottleneck_src, *bottleneck_dst)
            )
    assert_rows_equal(
        path_maxima(
            create_canonical_edges_df(spark, queries),
            create_canonical_edges_df(spark, saved),
        ),
        expected,
    )


@pytest.mark.parametrize("rows", [250_000, 200], ids=["in a task", "by path maxima"])
def test_changes_match_diff_of_old_and_new_forests(spark, limit, rows):
    limit(rows)
    shortcut = (11.0, (3.0, 0.0), (240.0, 0.0), 0)
    existing = dict.fromkeys(
        ("lone", "rivals", "too heavy", "new vertex"), chain(250)
    ) | {"small": chain(3)}
    incoming = {
        "lone": [shortcut, chain(250)[7]],
        "rivals": [
            shortcut,
            shortcut,
            *((w, (2.0, 0.0), (241.0, 0.0), 0) for w in (5.0, 12.0)),
        ],
        "too heavy": [(99.0, *shortcut[1:])],
        "new vertex": [(99.0, (0.0, 0.0), (0.0, 1.0), 0)],
        "small": make_random_graph(5, 9),
        "new": chain(2),
    }
    old_forest = set(brute.forest_rows(existing))
    new_forest = set(
        brute.forest_rows(
            {name: existing.get(name, []) + edges for name, edges in incoming.items()}
        )
    )
    expected = [(*edge, edge in new_forest) for edge in old_forest ^ new_forest]
    assert_rows_equal(
        compute_forest_changes(
            create_canonical_edges_df(spark, existing),
            create_canonical_edges_df(spark, incoming),
        ),
        expected,
    )


def test_single_edge_batch_writes_two_rows_and_snapshot_replaces_log(spark, workspace):
    table = forests.get_forest_table(workspace)
    path_edges = chain(500)
    shortcuts = [(1.0, (0.0, 0.0), (500.0, 0.0), 0), (2.0, (7.0, 0.0), (90.0, 0.0), 0)]
    forests.merge_edges(table, create_edges_df(spark, {"a": path_edges}), 0)
    for _ in range(2):
        forests.merge_edges(table, create_edges_df(spark, {"a": shortcuts[:1]}), 3)
    log_rows = [
        row[:7] for row in support.read_saved_table(table.log.path, "batch_no=3")
    ]
    heaviest_edge = max(turned(path_edges))
    assert_rows_equal(
        log_rows,
        [
            (*brute.flatten_edges("a", shortcuts)[0], True),
            (*brute.flatten_edges("a", [heaviest_edge])[0], False),
        ],
    )
    with pytest.raises(ValueError, match="comes after"):
        forests.merge_edges(table, create_edges_df(spark, {"a": path_edges}), 2)

    table.snapshot()
    for file in Path(table.log.path).glob("*/*/part-*"):
        file.write_text("no longer Parquet")
    forests.merge_edges(table, create_edges_df(spark, {"a": shortcuts + path_edges}), 4)
    assert_rows_equal(table.read(), brute.forest_rows({"a": path_edges + shortcuts}))


def test_verify_saved_forests(spark, odd_tables, workspace):
    graphs, saved = (
        support.load_edges_by_dataset(odd_tables, name)
        for name in ("graph_edges", "forest_edges")
    )
    saved["web-high"] = [
        (*edge, 0) for edge in brute.spanning_forest(graphs["web-high"])
    ]
    workspace.write(EDGES, create_edges_df(spark, graphs))
    workspace.write(FORESTS, create_edges_df(spark, saved))
    original_lines = support.read_saved_lines(workspace.root, "forests")
    expected = list(classify_vertex_pairs(graphs, saved))
    assert {row[-1] for row in expected} == {"ok", "foreign", "unlinked", "improves"}
    assert_rows_equal(forests.verify_forests(workspace), expected)
    counts = Counter((row[0], row[-1]) for row in expected)
    report = support.read_saved_table(workspace.root, "reports", "forest_verdicts")
    assert_rows_equal(report, [(*key, count) for key, count in counts.items()])
    minimum_forest_results = collect(forests.verify_forests(workspace, ["web-high"]))
    assert {(row.dataset, row.verdict) for row in minimum_forest_results} == {
        ("web-high", "ok")
    }
    assert support.read_saved_lines(workspace.root, "forests") == original_lines


@pytest.mark.parametrize(
    ("datasets", "text"), [(["g"], "oops\n"), (None, "oops\n"), (None, None)]
)
def test_rerun_on_emptied_graph_clears_saved_forest(
    workspace, tmp_path, datasets, text
):
    for folder, lines in (("points", "0,0\n1,0\n"), ("edges", "0,0,1,0,5\n")):
        Path(workspace.root, folder, "dataset=g").mkdir(parents=True)
        Path(workspace.root, folder, "dataset=g", "part-0.csv").write_text(lines)
    assert_rows_equal(
        forests.save_graph_forests(workspace, datasets), [("g", 0, 0, 1, 0, 5)]
    )
    if text is None:
        Path(workspace.root, "edges", "dataset=g", "part-0.csv").write_text("")
    else:
        (tmp_path / "upload" / "g").mkdir(parents=True)
        (tmp_path / "upload" / "g" / "e.csv").write_text(text)
        ingest.import_folders(workspace, str(tmp_path / "upload"))
    assert_rows_equal(forests.save_graph_forests(workspace, datasets), [])
    assert support.read_saved_lines(workspace.root, "forests") == {"g": []}
    assert support.read_saved_table(workspace.root, "reports", "forest_sizes") == [
        ("g", 0, 0)
    ]


def test_large_batch_contracts_forest_only_once(spark, limit, stored):
    limit(200)
    incoming = [
        (float(i % 5), (float(i), 0.0), (i + 9.0, 0.0), 0) for i in range(0, 240, 3)
    ]
    existing, incoming = chain(250), incoming + incoming[:5] + chain(250)[:5]
    old_forest, new_forest = (
        set(brute.forest_rows({"a": edges}))
        for edges in (existing, existing + incoming)
    )
    changes_df = compute_forest_changes(
        create_canonical_edges_df(spark, {"a": existing}),
        create_canonical_edges_df(spark, {"a": incoming}),
    )
    assert_rows_equal(
        changes_df, [(*edge, edge in new_forest) for edge in old_forest ^ new_forest]
    )
    assert sum({"w", "rank"} <= set(table.columns) for table in stored) == 1


def test_file_with_malformed_line_is_parsed_only_once(workspace, monkeypatch):
    # The malformed line is synthetic test data.
    for layout in (EDGES, FORESTS):
        Path(workspace.root, layout.folder, "dataset=d").mkdir(parents=True)
        Path(workspace.root, layout.folder, "dataset=d", "part-0.csv").write_text(
            "0,0,1,1,2\noops\n"
        )
    input_files = []
    original_quarantine = workspace.quarantine

    def quarantine_spy(name, df):
        input_files.extend(df.inputFiles())
        original_quarantine(name, df)

    monkeypatch.setattr(workspace, "quarantine", quarantine_spy)
    assert [row.verdict for row in collect(forests.verify_forests(workspace))] == ["ok"]
    assert support.read_saved_table(workspace.root, "quarantine", "edges_lines") == [
        ("d", "oops")
    ]
    assert input_files and not any(path.endswith(".csv") for path in input_files)
