"""Test split reads of multiline CSV, plain dataset folders and Parquet workspaces. All text is synthetic."""

import csv
import random
from pathlib import Path

import numpy as np
import pytest

from spinney.cli import main
from spinney.functions.geometry import EDGE_SCHEMA
from spinney.operators.graphs import (
    classify_edges,
    find_unmatched_endpoints,
    with_reasons,
)
from spinney.plans import export, ingest
from spinney.sources import records
from spinney.sources.plain_files import write_plain_files
from spinney.sources.stores import read_store_list
from spinney.sources.tables import read_table
from spinney.sources.workspace import EDGES, POINTS, Workspace
from tests import support
from tests.odd_tables import write_tables
from tests.support import (
    assert_rows_equal,
    collect,
    create_df,
    get_executed_plan,
    stage_figures,
)
from tests.test_large_groups import create_points_df

FOLDER_NAMES = [
    "_draft",
    ".old",
    "_a=b",
    "x._COPYING_",
    "_Ü*[x]{y}",
    "a:b %41+",
    "~encoded",
    "two\nlines",
]
INVALID_FOLDER_NAMES = ["", ".", "..", "a/b", "nul\0", "é" * 200]


def read_text_files(root):
    return {
        str(file.relative_to(root)): file.read_text()
        for file in Path(root).rglob("*")
        if file.is_file()
    }


@pytest.mark.parametrize(("line_end", "broadcast"), [("\n", 100_000), ("\r\n", 16)])
def test_multiline_csv_read_is_split_across_tasks(
    spark, tmp_path, configure, limit_rows, tally, line_end, broadcast
):
    rng = random.Random(0)
    tokens = [
        "a",
        "🍔",
        " ",
        ",",
        '"',
        '""',
        "\n",
        "\n\n",
        "\r\n",
        "\\",
        "#",
        '\n7,"looks like",a record\n',
    ]
    rows = [
        ["".join(rng.choices(tokens, k=rng.randint(0, 9))) for _ in range(2)]
        for _ in range(600)
    ]
    rows[300][1], rows[301][0] = "spans many splits\n" * 300, "one long line " * 300
    for name, file_rows in (("a.csv", rows[:590]), ("b.csv", rows[590:])):
        with open(tmp_path / name, "w", newline="") as file:
            writer = csv.writer(file, lineterminator=line_end)
            writer.writerows(
                [
                    ["properties.name", "properties.notes"],
                    *file_rows[:5],
                    [],
                    *file_rows[5:],
                ]
            )
    limit_rows(broadcast)
    configure(
        {
            "spark.sql.files.maxPartitionBytes": 900,
            "spark.sql.execution.arrow.maxRecordsPerBatch": 7,
        }
    )
    task_count = tally(records, "_fragments", lambda batches: 1)
    expected = [
        (name or None, notes or None, row_id)
        for row_id, (name, notes) in enumerate(rows, 1)
    ]
    assert_rows_equal(read_store_list(spark, str(tmp_path)), expected)
    assert (
        task_count.value > 30
        and records.read_records(spark, str(tmp_path / "b.csv")) is not None
    )


@pytest.mark.parametrize("sizes", [['5" pipe', "plain"], ['5" pipe', '7" pipe']])
def test_unescaped_quotes_do_not_merge_records(spark, tmp_path, caplog, sizes):
    (tmp_path / "raw.csv").write_text(
        "row_id,size\n"
        + "".join(f"{row_id},{size}\n" for row_id, size in enumerate(sizes))
    )
    assert_rows_equal(read_store_list(spark, str(tmp_path)), list(enumerate(sizes)))
    assert "not regular CSV" in caplog.text


def test_import_handles_special_folder_names(tmp_path, workspace):
    for name in FOLDER_NAMES:
        (tmp_path / "upload" / name).mkdir(parents=True)
        (tmp_path / "upload" / name / "v.csv").write_text("1,2\noops\n")
    audit_df = ingest.audit_import(
        workspace, ingest.import_folders(workspace, str(tmp_path / "upload"))
    )
    expected_lines = [
        (1, "ok", 1, [1.0, 2.0], None),
        (2, "field_count", None, None, "oops"),
    ]
    assert_rows_equal(
        audit_df,
        [(name, "v.csv", *line) for name in FOLDER_NAMES for line in expected_lines],
    )
    saved_lines = support.read_saved_lines(workspace.root, "points")
    assert [*saved_lines.values()] == [["1.0,2.0,"]] * len(FOLDER_NAMES)
    assert {*FOLDER_NAMES} - saved_lines.keys() == {"x._COPYING_"}


def test_dataset_names_round_trip_through_export_and_import(spark, tmp_path, workspace):
    rows = [
        (i, name, i / 3, -1e300)
        for i, name in enumerate(FOLDER_NAMES + INVALID_FOLDER_NAMES)
    ]
    target = tmp_path / "out"
    export.export_dataset_folders(
        spark, write_tables(tmp_path, {"start_centers": rows}), target=target
    )
    files = read_text_files(target)
    assert (
        len(files) == len(rows)
        and {f"{name}/centers.csv" for name in FOLDER_NAMES} < files.keys()
    )
    audit_df = ingest.audit_import(
        workspace, ingest.import_folders(workspace, str(target))
    )
    assert_rows_equal(
        audit_df.select("dataset", "numbers"),
        [(name, [x, y]) for _, name, x, y in rows],
    )


def test_export_overwrites_only_selected_datasets(spark, tmp_path, workspace):
    vertices = [
        (2, "a", 1.0, 2.0, 0.5),
        (1, "a", 3.0, 4.0, np.nan),
        (3, "b", 5.0, 6.0, None),
    ]
    edges = [(1, "a", 1.0, 2.0, 3.0, 4.0, 9.0), (2, "a", 0.0, 0.0, 0.0, 0.0, -1.0)]
    tables = write_tables(tmp_path, {"graph_vertices": vertices, "forest_edges": edges})
    export.export_dataset_folders(spark, tables, workspace.root)
    assert read_text_files(workspace.path("export")) == {
        "a/v.csv": "3.0,4.0\n1.0,2.0,0.5\n",
        "a/mst.csv": "0.0,0.0,0.0,0.0,-1.0\n1.0,2.0,3.0,4.0,9.0\n",
        "b/v.csv": "5.0,6.0\n",
    }
    tables = write_tables(
        tmp_path,
        {"graph_vertices": [(1, "a", None, 7.0, None), (3, "b", 8.0, 8.0, None)]},
    )
    assert_rows_equal(
        export.export_dataset_folders(spark, tables, workspace.root, datasets=["a"]), []
    )
    assert read_text_files(workspace.path("export")) == {
        "a/v.csv": "",
        "a/mst.csv": "",
        "b/v.csv": "5.0,6.0\n",
    }
    assert support.read_saved_table(workspace.root, "quarantine", "export") == [
        ("a", "v.csv", ",7.0")
    ]


def test_parquet_aggregation_and_join_use_bucketing(
    spark, odd_tables, tmp_path, configure
):
    workspace = Workspace(spark, tmp_path, "parquet", buckets=4)
    workspace.write(POINTS, read_table(spark, odd_tables, "graph_vertices"))
    workspace.write(EDGES, read_table(spark, odd_tables, "graph_edges"))
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.requireAllClusterKeysForCoPartition": False,
        }
    )
    positions_df = workspace.read_positions().withColumnRenamed("copies", "id")
    assert "Bucketed: true" in get_executed_plan(
        positions_df
    ) and "Exchange" not in get_executed_plan(positions_df)
    plan_lines = get_executed_plan(
        classify_edges(workspace.read_lines(EDGES), positions_df)
    ).splitlines()
    exchanges = [line for line in plan_lines if "Exchange" in line]
    assert len(exchanges) == 2 and all("p2x" in line for line in exchanges)


@pytest.mark.parametrize("broadcast", [100, 1])
def test_edges_with_unmatched_endpoints_are_flagged(spark, configure, broadcast):
    configure({"spark.spinney.broadcastRows": broadcast})
    classified_edges = [
        ("g", -0.0, 0.0, 1.0, 0.0, 1.0, None),
        ("g", 7.0, 7.0, 1.0, 0.0, 2.0, "unlisted_end"),
        ("g", 0.0, 0.0, 8.0, -0.0, 3.0, "unlisted_end"),
        ("g", 8.0, 0.0, 8.0, 0.0, 4.0, "unlisted_end"),
        ("g", 9.0, 9.0, None, 0.0, 5.0, "bad_number"),
        ("h", 0.0, 0.0, 0.0, 0.0, 6.0, "unlisted_end"),
    ]
    edges_df = create_df(spark, classified_edges, f"dataset string, {EDGE_SCHEMA}")
    vertices_df = create_points_df(spark, {"g": [(0.0, 0.0), (1.0, 0.0), (5.0, 5.0)]})
    expected_unmatched = [("g", 7.0, 7.0, 1), ("g", 8.0, 0.0, 3), ("h", 0.0, 0.0, 2)]
    assert_rows_equal(
        find_unmatched_endpoints(edges_df, vertices_df).table, expected_unmatched
    )
    assert_rows_equal(with_reasons(edges_df, vertices_df), classified_edges)


def test_complete_graph_validation_shuffles_vertices_not_edges(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    vertices_df = spark.range(1, 400).selectExpr(
        "'g' AS dataset", "sin(id) AS x", "cos(id) AS y", "id"
    )
    endpoint_exprs = (
        "sin(id DIV 400) AS p1x",
        "cos(id DIV 400) AS p1y",
        "sin(id % 400) AS p2x",
        "cos(id % 400) AS p2y",
    )
    edges_df = spark.range(400**2).selectExpr(
        "'g' AS dataset", *endpoint_exprs, "sqrt(id) AS w"
    )
    shuffle_bytes = []
    for validate in (classify_edges, with_reasons):
        with stage_figures(spark) as stages:
            reason_counts = collect(
                validate(edges_df, vertices_df).groupBy("reason").count()
            )
        assert_rows_equal(reason_counts, [(None, 399**2), ("unlisted_end", 799)])
        shuffle_bytes.append(sum(stage.shuffled for stage in stages))
    assert 0 < shuffle_bytes[1] < shuffle_bytes[0] / 2


def test_parquet_reads_are_pruned_by_dataset_and_bounding_box(
    spark, tmp_path, configure
):
    configure({"parquet.page.row.count.limit": 200})
    points = [
        *map(tuple, np.random.default_rng(0).random((40_000, 2)).tolist()),
        (1e18, -1e18),
    ]
    workspace = Workspace(spark, tmp_path, "parquet", buckets=2)
    workspace.write(
        POINTS,
        create_points_df(spark, {"cloud": points, "other": points, "gone": points[:9]}),
    )
    workspace.write(
        POINTS,
        create_points_df(spark, {"other": points[:5000]}),
        inputs=workspace.named("other", "gone"),
    )
    assert_rows_equal(
        workspace.read(POINTS).groupBy("dataset").count(),
        [("cloud", 40_001), ("other", 5000)],
    )
    with stage_figures(spark) as stages:
        bbox_filter = "x BETWEEN 0.3D AND 0.4D AND y BETWEEN 0.6D AND 0.7D"
        actual = collect(workspace.read(POINTS, ["cloud"]).filter(bbox_filter))
    assert_rows_equal(
        actual,
        [("cloud", x, y) for x, y in points if 0.3 <= x <= 0.4 and 0.6 <= y <= 0.7],
    )
    assert len(actual) <= sum(stage.read for stage in stages) < 4000


def test_plain_files_round_trip_through_parquet(spark, tmp_path):
    files = {
        "g/v.csv": "0.0,0.0\n3.0,4.0,0.5\n1.0,0.0\n",
        "g/e.csv": "0.0,0.0,3.0,4.0,5.0\n1.0,0.0,0.0,0.0,1.0\n",
    }
    (tmp_path / "in" / "g").mkdir(parents=True)
    for name, text in files.items():
        (tmp_path / "in" / name).write_text(text)
    import_command = f"--format parquet --buckets 2 import {tmp_path}/in"
    for command in (import_command, "forest", "verify", f"export {tmp_path}/out"):
        main([str(tmp_path / "work"), *command.split()])
    assert support.read_saved_table(tmp_path, "work", "reports", "forest_verdicts") == [
        ("g", "ok", 2)
    ]
    expected_forest = "0.0,0.0,1.0,0.0,1.0\n0.0,0.0,3.0,4.0,5.0\n"
    assert read_text_files(tmp_path / "out") == files | {"g/mst.csv": expected_forest}


def test_small_datasets_share_files_and_can_be_overwritten_individually(
    spark, tmp_path
):
    datasets = {
        f"set {i}": [(float(i), float(y)) for y in range(20)] for i in range(60)
    }
    datasets |= {"": [(1.0, 2.0)], "_shelf-0": [(3.0, 4.0)], "early": [(5.0, 6.0)]}
    workspace = Workspace(spark, tmp_path, "parquet", buckets=3)
    workspace.write(POINTS, create_points_df(spark, {"early": [(9.0, 9.0)]}))
    workspace.write(POINTS, create_points_df(spark, datasets))
    assert len(list(tmp_path.rglob("part-*"))) < 40

    updates = {"set 7": [(0.5, 0.5)], "_shelf-0": [(7.0, 8.0)]}
    workspace.write(
        POINTS,
        create_points_df(spark, updates),
        inputs=workspace.named(*updates, "set 8"),
    )
    datasets |= updates | {"set 8": []}
    expected = [(name, *point) for name in datasets for point in datasets[name]]
    selected = ["", "set 8", "set 9", *updates]
    assert_rows_equal(workspace.read(POINTS), expected)
    assert_rows_equal(
        workspace.read(POINTS, selected),
        [row for row in expected if row[0] in selected],
    )
    assert_rows_equal(workspace.inputs(POINTS, None), [(name,) for name in datasets])


def test_write_plain_files_limits_jvm_calls_per_file(spark, tmp_path, monkeypatch):
    client = spark.sparkContext._gateway._gateway_client
    commands = []
    send = client.send_command
    monkeypatch.setattr(
        client,
        "send_command",
        lambda command, **kw: commands.append(command) or send(command, **kw),
    )

    def count_jvm_calls(num_files):
        rows = [(f"set-{n}", "v.csv", n, f"{n},0") for n in range(num_files)]
        root = tmp_path / str(num_files)
        lines_df = create_df(
            spark,
            rows,
            "dataset string, file_name string, line_id bigint, line_text string",
        )
        commands.clear()
        write_plain_files(
            lines_df,
            ["line_id"],
            str(root),
            lines_df.select("dataset"),
            list(ingest.DESTINATIONS_BY_FILE),
        )
        written = {file: file.read_text() for file in root.glob("*/*")}
        assert written == {
            root / name / file_name: f"{text}\n" for name, file_name, _, text in rows
        }
        # Exclude Py4J memory commands ("m" prefix): they only release objects and depend on Python GC timing.
        return sum(not command.startswith("m") for command in commands)

    assert count_jvm_calls(60) <= count_jvm_calls(10) + 50 * 12
