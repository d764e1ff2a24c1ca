"""Test how often lines and vertex pairs are materialized and scanned when verifying saved forests."""

import math

import pytest

from spinney.operators.forest_updates import validate_forest_edges
from spinney.plans import forests
from spinney.scratch import drop_materialized, materialize_split
from spinney.sources.workspace import EDGES, FORESTS
from tests.support import assert_rows_equal, create_df, read_saved_table, stage_figures
from tests.test_forest_updates import (
    chain,
    create_canonical_edges_df,
    classify_vertex_pairs,
)
from tests.test_large_groups import create_edges_df


@pytest.mark.parametrize("values", [[], [1], [0], [1, 1, 0, None, None]])
def test_materialize_split_writes_each_row_to_exactly_one_output(spark, values):
    rows = [(value,) for value in values]
    matched_df, unmatched_df = materialize_split(
        create_df(spark, rows, "value int"), "value > 0"
    )
    assert_rows_equal(matched_df, [row for row in rows if row[0]])
    drop_materialized(matched_df)
    assert_rows_equal(unmatched_df, [row for row in rows if not row[0]])


def test_pairs_are_materialized_once_and_quarantine_reads_only_invalid_lines(
    spark, workspace, stored
):
    graphs = {"a": chain(1000)}
    saved_forests = {"a": chain(3)}
    workspace.write(
        EDGES,
        create_edges_df(
            spark, {"a": [*chain(1000), (math.nan, *chain(1)[0][1:])]}
        ).coalesce(1),
    )
    workspace.write(FORESTS, create_edges_df(spark, saved_forests))
    with stage_figures(spark) as stages:
        result_df = forests.verify_forests(workspace)
    assert_rows_equal(result_df, list(classify_vertex_pairs(graphs, saved_forests)))
    assert read_saved_table(workspace.root, "quarantine", "edges_lines") == [
        ("a", "0.0,0.0,1.0,0.0,NaN")
    ]
    # Allow five scans: one to parse the lines, and one each to build, count, search and report the pairs.
    assert sum(stage.read for stage in stages) < 5.1 * 1000
    assert sum(table.columns[-1] == "saved_w" for table in stored) == 1


@pytest.mark.parametrize("rows", [250_000, 64], ids=["in a task", "by contraction"])
def test_validation_handles_null_dataset_names_duplicates_and_missing_graph_or_forest(
    spark, limit, rows
):
    limit(rows)
    extra_edges = [
        (1.0, (0.0, 0.0), (x, 0.0), 0) for x in (0.0, 2.0, 40.0, 69.0, 500.0)
    ]
    graphs = {
        "long": chain(70) + chain(5) + extra_edges,
        "no forest": chain(3) * 2,
        "": chain(2),
    }
    saved_forests = {
        "long": chain(70)[:50] + chain(70)[51:],
        "no graph": chain(2) * 2,
        "": chain(2),
    }
    result_df = validate_forest_edges(
        *(
            create_canonical_edges_df(spark, edges | {None: chain(2)})
            for edges in (graphs, saved_forests)
        )
    )
    assert_rows_equal(result_df, list(classify_vertex_pairs(graphs, saved_forests)))
