"""Tests for single-linkage clustering of datasets partitioned into tiles."""

from spinney.operators.linkage import cluster_points_by_linkage
from spinney.plans.linkage import distance_threshold_clusters
from tests.odd_tables import write_tables
from tests.support import assert_rows_equal, collect
from tests.test_large_groups import make_blobs, create_points_df


def test_tiled_linkage_materializes_only_tree_edges_between_components(
    spark, limit, stored
):
    points_df = create_points_df(spark, {"blobs": make_blobs(20_000)})
    untiled_rows = collect(cluster_points_by_linkage(points_df, 4, max_step=0.3))
    limit(16_000)
    assert_rows_equal(
        cluster_points_by_linkage(points_df, 4, max_step=0.3), untiled_rows
    )
    assert 0 < max(table.rows for table in stored if "src" in table.columns) < 10_000


def test_distance_threshold_clusters_materializes_positions_only_twice(
    spark, tmp_path, limit, stored
):
    points = make_blobs(20_000)
    rows = [
        (point_id, "blobs", x, y, None)
        for point_id, (x, y) in enumerate(points + 3 * points[:50])
    ]
    tables = write_tables(tmp_path, {"point_sets": rows + rows[40:60]})
    untiled_rows = collect(distance_threshold_clusters(spark, tables))
    assert len(untiled_rows) == len(rows) + 20
    limit(16_000)
    stored.clear()
    assert_rows_equal(distance_threshold_clusters(spark, tables), untiled_rows)
    assert (
        sum("x" in table.columns and table.rows >= len(points) for table in stored) == 2
    )
