"""End-to-end tests of CLI workflows. The store data is synthetic."""

import pytest

from spinney.cli import main
from spinney.sources.tables import SCHEMAS
from tests import brute, support
from tests.support import assert_rows_equal, create_df


@pytest.fixture
def run(workspace):
    return lambda command: main([workspace.root, *command.split()])


def test_generate_and_cluster_circles(run, workspace):
    run("generate circles -n 100 --radius")
    run("forest circles-100-low")
    expected_forests = support.read_saved_numbers(workspace.root, "forests")
    run("tree circles-100-low")
    assert support.read_saved_numbers(workspace.root, "forests") == expected_forests
    run("neighbors circles-100-low -k 5")
    run("forest circles-100-low")
    assert support.read_saved_numbers(workspace.root, "forests") == expected_forests
    run("linkage")
    members = support.read_saved_table(workspace.root, "tables", "linkage_members")
    assert {(row.cluster, round(row.x**2 + row.y**2, 6)) for row in members} == {
        (0, 1.0),
        (1, 0.64),
    }


def test_fit_kmeans_report_runtimes_and_label_stream(spark, run, workspace, tmp_path):
    run("generate moons blobs -n 300 --noise 0.05 -s 4")
    run("kmeans moons-300 6 -l 2 -s 1")
    run("sweep -k 6 7 --repeats 2 --rounds 3")
    run("runtimes")
    report = support.read_saved_table(workspace.root, "reports", "runtimes")
    expected_counts = [
        ("moons", 300, 6, 3),
        ("moons", 300, 7, 2),
        ("blobs", 300, 6, 2),
        ("blobs", 300, 7, 2),
    ]
    assert_rows_equal([row[:4] for row in report], expected_counts)
    assert report[0].total_minutes == pytest.approx(
        sum(row.mean_minutes for row in report)
    )

    centers = support.read_saved_numbers(workspace.root, "centers")["moons-300"]
    stream_rows = [
        (point_id, "moons-300", *center, None)
        for point_id, center in enumerate(sorted(centers))
    ]
    create_df(spark, stream_rows, SCHEMAS["point_sets"]).write.parquet(
        str(tmp_path / "landing")
    )
    run(f"stream labels {tmp_path}/landing")
    labels = support.read_saved_table(workspace.root, "tables", "labelled_points")
    actual = [(row.point_id, row.center_id, row.cost) for row in labels]
    assert sorted(actual) == [(i, i, 0) for i in range(6)]


def test_ingest_and_score_store_locations(run, workspace, odd_tables, tmp_path):
    records = [
        '"[-118.25, 34.05]",CA',
        '"[-118.25, 34.0]",CA',
        '"[-74.0, 40.7]",NY',
        "[oops],CA",
    ]
    (tmp_path / "raw.csv").write_text(
        "\n".join(["geometry.coordinates,properties.subDivision", *records])
    )
    run(f"stores {tmp_path}/raw.csv --graph")
    run(f"housing {odd_tables}/housing_blocks.parquet")
    run("compare housing stores")
    stores = [(34.05, -118.25), (34.0, -118.25)]
    assert support.read_saved_numbers(workspace.root, "points")["stores"] == stores
    assert support.read_saved_rows(workspace.root, "edges") == brute.tree_rows(
        {"stores": stores}
    )
    quarantined = support.read_saved_table(
        workspace.root, "quarantine", "store_coordinates"
    )
    assert quarantined == [(4, "[oops]", "malformed")]
    scores = support.read_saved_table(workspace.root, "reports", "site_scores")
    assert (
        sorted(row.method for row in scores)
        == ["kmeans"] * 2 + ["linkage"] * 2 + ["sites"] * 2
    )

    run("kmeans stores 1")
    run("score stores")
    scores = support.read_saved_table(workspace.root, "reports", "center_scores")
    assert_rows_equal(
        [(*row[:5], *row[6:]) for row in scores],
        [("stores", 1, 0.025, 0, 0.025, 0.05, 0.1)],
    )
