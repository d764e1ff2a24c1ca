import gzip
import itertools
import math
import random
from pathlib import Path

import pytest

from spinney.operators import pairs
from spinney.plans import prepare
from spinney.sources.workspace import EDGES
from tests.odd_tables import write_tables
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    collect,
    create_df,
    get_executed_plan,
    read_saved_rows,
)

POINT_ROW_SCHEMA = "dataset string, id bigint, x double, y double"


def make_random_positions(count):
    rng = random.Random(count)
    return [
        (rng.randint(3200, 4200) / 100, rng.randint(-12400, -11400) / 100)
        for _ in range(count)
    ]


def write_housing_blocks(folder, points):
    return write_tables(
        folder,
        {
            "housing_blocks": [
                (block_id, 0, *point) for block_id, point in enumerate(points)
            ]
        },
    )


def complete_graph_edges(points):
    return [
        (ax, ay, bx, by, math.sqrt((ax - bx) * (ax - bx) + (ay - by) * (ay - by)))
        for (ax, ay), (bx, by) in itertools.combinations(sorted(set(points)), 2)
    ]


def test_large_graph_is_compressed_without_data_loss(
    spark, tmp_path, workspace, limit_rows, monkeypatch
):
    monkeypatch.setattr(prepare, "PLAIN_PAIRS", 1000)
    limit_rows(10_000)
    points = make_random_positions(300)
    tables = write_housing_blocks(tmp_path, [*points, *points[:20], (math.nan, 1.0)])
    edges = complete_graph_edges(points)
    summary_df = prepare.prepare_housing_graph(spark, tables, workspace.root)
    assert_matches_sql(summary_df, tables, prepare.PREPARE_HOUSING_GRAPH_SQL)

    files = [
        file.read_bytes()
        for file in Path(workspace.path("edges", "dataset=housing")).glob("part-*")
    ]
    decompressed = b"".join(map(gzip.decompress, files))
    assert (
        sorted(
            tuple(map(float, line.split(b","))) for line in decompressed.splitlines()
        )
        == edges
    )
    assert sum(map(len, files)) < len(decompressed) / 3
    assert sorted(collect(workspace.read_lines(EDGES))) == [
        ("housing", *edge, None) for edge in edges
    ]

    prepare.prepare_housing_graph(
        spark, write_housing_blocks(tmp_path, points[:5]), workspace.root
    )
    assert_rows_equal(
        read_saved_rows(workspace.root, "edges"),
        [("housing", *edge) for edge in complete_graph_edges(points[:5])],
    )


def test_clustered_option_produces_same_edges(spark, limit_rows):
    limit_rows(64)
    datasets = {
        "many": make_random_positions(41) + make_random_positions(41)[:9],
        "two": make_random_positions(2),
        "one": make_random_positions(1),
    }
    rows = [
        (name, point_id, *point)
        for name, points in datasets.items()
        for point_id, point in enumerate(points)
    ]
    points_df = create_df(spark, rows + rows[:3], POINT_ROW_SCHEMA)
    expected = collect(pairs.complete_graph(points_df, "id"))
    assert_rows_equal(pairs.complete_graph(points_df, "id", clustered=True), expected)


@pytest.mark.parametrize("graph", [pairs.complete_graph, pairs.pairwise_distances])
def test_writing_pairs_by_dataset_needs_no_sort_after_join(spark, graph):
    points_df = create_df(
        spark,
        [("d", i, *point) for i, point in enumerate(make_random_positions(9))],
        POINT_ROW_SCHEMA,
    )
    post_join_plan, _, _ = get_executed_plan(
        graph(points_df, "id").sortWithinPartitions("dataset")
    ).partition("Join")
    assert "Sort [" not in post_join_plan
