"""Test that every streaming job matches the batch result after restarting from a mid-batch failure."""

from collections import Counter, defaultdict

import pytest
from pyspark.errors import StreamingQueryException
from pytest import approx

from spinney.sources import folders, uploads
from spinney.sources.tables import SCHEMAS, read_table
from spinney.streaming import centers, graphs, lines, runs
from spinney.streaming.batches import (
    run_available_now,
    read_line_stream,
    read_table_stream,
)
from tests import brute, support
from tests.support import (
    assert_rows_equal,
    collect,
    create_df,
    group_rows,
    load_points_by_dataset,
)


@pytest.fixture
def replay(spark, odd_tables, workspace, tmp_path, monkeypatch):
    """Run a job on three micro-batches, failing once right after the second batch's first commit, then restarting."""
    original_touch = folders.touch
    landing_dir = str(tmp_path / "landing")
    failed_paths = []

    def commit_and_fail_once(session, path):
        original_touch(session, path)
        if "batch_no=1/" in path and not failed_paths:
            failed_paths.append(path)
            raise OSError("made-up power cut")

    def run_with_restart(job, table, *static_inputs):
        rows = support.load(odd_tables, table)
        for batch_no in range(3):
            batch_df = create_df(spark, rows[batch_no::3], SCHEMAS[table]).coalesce(1)
            if table == "csv_lines":
                uploads.write_bundles(batch_df, landing_dir)
                stream_df = read_line_stream(spark, landing_dir, files_per_batch=1)
            else:
                batch_df.write.mode("append").parquet(landing_dir)
                stream_df = read_table_stream(
                    spark, landing_dir, table, files_per_batch=1
                )
        with pytest.raises(StreamingQueryException, match="power cut"):
            run_available_now(job(workspace, stream_df, *static_inputs))
        run_available_now(job(workspace, stream_df, *static_inputs))

    monkeypatch.setattr(folders, "touch", commit_and_fail_once)
    return run_with_restart


@pytest.fixture
def start(spark, odd_tables):
    return read_table(spark, odd_tables, "start_centers")


def find_nearest_center(point, centers_by_id):
    costs = brute.squared_distances([point], centers_by_id.values())[0]
    return list(centers_by_id)[costs.argmin()], float(costs.min())


def test_ingest_lines(spark, odd_tables, workspace, replay):
    replay(lines.ingest_lines, "csv_lines")
    lines_df = read_table(spark, odd_tables, "csv_lines")
    points = collect(uploads.parse_point_lines(lines_df))
    edges = collect(uploads.parse_edge_lines(lines_df))
    for get_table, parsed_rows in (
        (lines.arrived_points, points),
        (lines.arrived_edges, edges),
    ):
        accepted_rows = [row[:3] + row[5:] for row in parsed_rows if row.status == "ok"]
        assert_rows_equal(get_table(workspace).read().drop("batch_no"), accepted_rows)
    rejected_rows = [
        row[:5] for row in points + edges if row.status not in ("ok", "blank")
    ]
    assert_rows_equal(
        lines.quarantined_lines(workspace).read().drop("batch_no"), rejected_rows
    )
    rows_by_file = group_rows(points + edges, lambda row: (row.dataset, row.file_name))
    status_counts = {
        key: Counter(row.status for row in group) for key, group in rows_by_file.items()
    }
    expected_counts = [
        (*key, n["ok"], n["field_count"] + n["bad_number"], n["blank"])
        for key, n in status_counts.items()
    ]
    assert_rows_equal(lines.line_counts(workspace), expected_counts)


def test_forests_after_every_batch(odd_tables, workspace, replay):
    replay(graphs.maintain_forests, "graph_edges")
    rows = support.load(odd_tables, "graph_edges")
    for num_batches in (1, 2, 3):
        ingested_rows = [
            row for index, row in enumerate(rows) if index % 3 < num_batches
        ]
        valid_by_dataset = group_rows(
            row for row in ingested_rows if support.all_finite(*row[1:])
        )
        edges = {
            dataset: [(row.w, row[1:3], row[3:5]) for row in group]
            for dataset, group in valid_by_dataset.items()
        }
        expected = brute.forest_rows(edges)
        assert_rows_equal(
            graphs.streamed_forests(workspace).read(before=num_batches), expected
        )


def test_housing_vertices(odd_tables, workspace, replay):
    replay(graphs.maintain_housing_vertices, "housing_blocks")
    positions = support.load_housing_positions(odd_tables)
    expected = [
        (*position, min(ids), len(ids))
        for position, ids in group_rows(positions, positions.get).items()
    ]
    assert_rows_equal(graphs.housing_vertices(workspace).read(), expected)


def test_label_points(odd_tables, workspace, replay, start):
    replay(centers.label_points, "point_sets", start)
    centers_by_dataset = load_points_by_dataset(odd_tables, "start_centers")
    expected = []
    for row in support.load(odd_tables, "point_sets"):
        if not support.all_finite(row.x, row.y):
            expected.append((*row[:2], "invalid", None, None))
        elif row.dataset not in centers_by_dataset:
            expected.append((*row[:2], "no_centers", None, None))
        else:
            expected.append(
                (
                    *row[:2],
                    "assigned",
                    *find_nearest_center(
                        (row.x, row.y), centers_by_dataset[row.dataset]
                    ),
                )
            )
    assert_rows_equal(
        centers.labelled_points(workspace).read().drop("batch_no"), expected
    )


def test_daily_stats(odd_tables, workspace, replay, start, configure):
    configure({"spark.sql.session.timeZone": "America/Los_Angeles"})
    replay(centers.track_daily_stats, "point_sets", start)
    centers_by_dataset = load_points_by_dataset(odd_tables, "start_centers")
    daily_points = defaultdict(list)
    for row in support.load(odd_tables, "point_sets"):
        if (
            support.all_finite(row.x, row.y)
            and row.recorded_at
            and row.dataset in centers_by_dataset
        ):
            center_id, cost = find_nearest_center(
                (row.x, row.y), centers_by_dataset[row.dataset]
            )
            daily_points[center_id, row.recorded_at.date(), row.dataset].append(
                (row.x, row.y, cost)
            )
    expected = [
        (*key, len(group), *brute.mean(group)[:2], sum(p[2] for p in group))
        for key, group in daily_points.items()
    ]
    assert_rows_equal(centers.daily_stats(workspace), expected)


def replay_online_kmeans(tables, rows):
    """Check each label against its batch's centers; return the final centers and their assigned points."""
    centers_by_dataset = load_points_by_dataset(tables, "start_centers")
    points_by_dataset = load_points_by_dataset(tables)
    assert sorted(row.point_id for row in rows) == sorted(
        point_id
        for dataset in centers_by_dataset
        for point_id in points_by_dataset.get(dataset, [])
    )
    batches = group_rows(rows, lambda row: row.batch_no)
    assigned_points = defaultdict(list)
    assert sorted(batches) == ([0, 1, 2] if rows else [])
    for batch_no in range(3):
        for row in batches[batch_no]:
            point = points_by_dataset[row.dataset][row.point_id]
            center_id, cost = find_nearest_center(
                point, centers_by_dataset[row.dataset]
            )
            assert (row.center_id, row.cost) == (center_id, approx(cost))
            assigned_points[row.dataset, center_id].append(point)
        for (dataset, center_id), members in assigned_points.items():
            centers_by_dataset[dataset][center_id] = brute.mean(members)
    return centers_by_dataset, assigned_points


def test_online_kmeans(odd_tables, workspace, replay, start):
    replay(centers.learn_centers, "point_sets", start)
    centers_by_dataset, assigned_points = replay_online_kmeans(
        odd_tables, collect(centers.online_labels(workspace).read())
    )
    expected = [
        (center_id, dataset, *position, len(assigned_points[dataset, center_id]))
        for dataset, centers_by_id in centers_by_dataset.items()
        for center_id, position in centers_by_id.items()
    ]
    assert_rows_equal(
        centers.online_centers(workspace).read([2]).drop("sum_x", "sum_y", "batch_no"),
        expected,
    )


def test_runtimes(odd_tables, workspace, replay):
    replay(runs.track_runtimes, "run_log")
    valid_rows = [
        row for row in support.load(odd_tables, "run_log") if None not in row[:4]
    ]
    expected = []
    for key, group in group_rows(
        valid_rows, lambda row: (row.dataset, row.n, row.k)
    ).items():
        timestamped_runtimes = [
            (row.logged_at, row.runtime / 6e10) for row in group if row.logged_at
        ]
        _, latest_runtime = max(timestamped_runtimes, default=(None, None))
        expected.append(
            (
                *key,
                len(group),
                sum(row.runtime for row in group) / len(group) / 6e10,
                latest_runtime,
            )
        )
    assert_rows_equal(runs.runtime_table(workspace).read(), expected)
