"""Tests for file sources, batch tables and scratch storage. All input text, including malformed lines, is synthetic."""

import math
import subprocess
import sys
from pathlib import Path
from types import SimpleNamespace

import pytest

from spinney import scratch
from spinney.plans import ingest, prepare
from spinney.sources import uploads
from spinney.sources.batches import BATCHES_PER_SNAPSHOT
from spinney.sources.stores import read_store_list
from spinney.sources.tables import SCHEMAS, read_table
from spinney.sources.workspace import POINTS
from tests import support
from tests.odd_tables import EDGE_CASE_NAMES, write_tables
from tests.support import assert_rows_equal, collect, create_df


def create_lines_df(spark, file_name, lines):
    return create_df(
        spark,
        [(line_id, "d", file_name, text) for line_id, text in enumerate(lines)],
        SCHEMAS["csv_lines"],
    )


def test_ingest_point_lines(spark, workspace):
    valid_lines = {"1,2": (1, 2, None), ' "+.5" ,3.,"2E-3"\r': (0.5, 3, 0.002)}
    invalid_lines = {"1;2": "field_count", "1,2,3,4": "field_count"}
    bad_numbers = ["x,y", "nan,1", "1e999,1", "1.5d,1", "\ufeff1,2", '"1,2', "1,2,"]
    invalid_lines |= dict.fromkeys(bad_numbers, "bad_number")
    lines_df = create_lines_df(spark, "v.csv", [*valid_lines, *invalid_lines, " \r"])
    rows = sorted(collect(ingest.ingest_point_lines(workspace, lines_df)))
    assert [row.status for row in rows] == [
        "ok",
        "ok",
        *invalid_lines.values(),
        "blank",
    ]
    assert [row[4:] for row in rows] == [*valid_lines.values()] + [
        (None, None, None)
    ] * (len(invalid_lines) + 1)
    accepted_rows = support.read_saved_table(
        workspace.root, "tables", "uploaded_points"
    )
    assert {row[2:] for row in accepted_rows} == {*valid_lines.values()}
    quarantined_rows = support.read_saved_table(
        workspace.root, "quarantine", "point_lines"
    )
    assert {row.line_text: row.reason for row in quarantined_rows} == invalid_lines


def test_ingest_edge_lines_preserves_endpoint_order_and_weight(spark, workspace):
    result_df = ingest.ingest_edge_lines(
        workspace, create_lines_df(spark, "mst.csv", ["9,9,1,1,-4", "1,2,3"])
    )
    expected = [("ok", 9, 9, 1, 1, -4), ("field_count", *[None] * 5)]
    assert [row[3:] for row in sorted(collect(result_df))] == expected
    assert (
        len(support.read_saved_table(workspace.root, "tables", "uploaded_forests")) == 1
    )


def test_ingest_run_lines(spark, workspace):
    invalid_lines = [",1,2,3", "a,-1,2,3", "a,1,2,2147483648", "a,1,2"]
    lines = ['" a ",500, 007 ,50\r', "dataset,n,runtime,k", "", *invalid_lines]
    rows = sorted(
        collect(
            ingest.ingest_run_lines(
                workspace, create_lines_df(spark, "stats.csv", lines)
            )
        )
    )
    assert rows[0] == (0, "ok", " a ", 500, 7, 50)
    assert [row.status for row in rows[1:]] == ["header", "blank"] + ["bad"] * len(
        invalid_lines
    )
    assert {
        row.line_text
        for row in support.read_saved_table(workspace.root, "quarantine", "run_lines")
    } == {*invalid_lines}


def test_bundle_round_trip_is_lossless(spark, odd_tables, tmp_path):
    uploads.write_bundles(read_table(spark, odd_tables, "csv_lines"), str(tmp_path))
    assert_rows_equal(
        uploads.read_bundles(spark, str(tmp_path)),
        support.load(odd_tables, "csv_lines"),
    )


def test_line_numbers_are_consecutive_across_file_splits(
    spark, tmp_path, workspace, configure
):
    (tmp_path / "a b+c%").mkdir()
    (tmp_path / "a b+c%" / "v.csv").write_text(
        "".join(f"{900 - line},0\r\n" for line in range(1, 900))
    )
    configure(
        {
            "spark.sql.files.maxPartitionBytes": 1000,
            "spark.sql.files.openCostInBytes": 1,
        }
    )
    status_df = ingest.import_folders(workspace, str(tmp_path))
    assert_rows_equal(
        status_df, [("a b+c%", "v.csv", line, "ok") for line in range(1, 900)]
    )
    expected = [("a b+c%", 900.0 - line, 0.0, line) for line in range(1, 900)]
    assert_rows_equal(workspace.read_numbered(POINTS, "line"), expected)


def test_reimport_overwrites_only_uploaded_files(tmp_path, workspace):
    def upload(folder, files):
        for name, text in files.items():
            (tmp_path / folder / name).parent.mkdir(parents=True, exist_ok=True)
            (tmp_path / folder / name).write_bytes(text.encode())
        return ingest.import_folders(workspace, str(tmp_path / folder))

    initial_files = {
        "a/v.csv": "\ufeff1,2\n3,4,5\n\n6,7",
        "a/centers.csv": "1,2,3\n8,9\n",
        "a/e.csv": "1,2,3,4,5\n",
    }
    status_df = upload(
        "first",
        initial_files | {"b/mst.csv": "5,4,3,2,1\r\nx\ry\n", "b/notes.csv": "1,2\n"},
    )
    expected = [
        ("a", "v.csv", 1, "bad_number", None, None, "\ufeff1,2"),
        ("a", "v.csv", 2, "ok", 1, [3.0, 4.0, 5.0], None),
        ("a", "v.csv", 3, "blank", None, None, None),
        ("a", "v.csv", 4, "ok", 2, [6.0, 7.0], None),
        ("a", "centers.csv", 1, "field_count", None, None, "1,2,3"),
        ("a", "centers.csv", 2, "ok", 1, [8.0, 9.0], None),
        ("a", "e.csv", 1, "ok", 1, [1.0, 2.0, 3.0, 4.0, 5.0], None),
        ("b", "mst.csv", 1, "ok", 1, [5.0, 4.0, 3.0, 2.0, 1.0], None),
        ("b", "mst.csv", 2, "field_count", None, None, "x\ry"),
    ]
    assert_rows_equal(ingest.audit_import(workspace, status_df), expected)

    upload("second", {"a/v.csv": "oops,1\n", "a/centers.csv": ""})
    assert not support.read_saved_rows(
        workspace.root, "points"
    ) + support.read_saved_rows(workspace.root, "centers")
    assert support.read_saved_rows(workspace.root, "edges") == [("a", 1, 2, 3, 4, 5)]
    quarantined_df = workspace.quarantined(
        ingest.IMPORT_QUARANTINE, ingest.REJECTED_LINES_SCHEMA
    )
    assert_rows_equal(
        quarantined_df.select("file_name", "line_text"),
        [("v.csv", "oops,1"), ("mst.csv", "x\ry")],
    )


@pytest.mark.parametrize(
    ("query", "table", "rows", "folder"),
    [
        (
            prepare.pairwise_distances,
            "small_sets",
            [(1, "d", 0, 0, 0), (2, "d", 3, 4, 0)],
            "edges",
        ),
        (
            prepare.prepare_housing_graph,
            "housing_blocks",
            [(1, 0, 0, 0), (2, 0, 3, 4)],
            "edges",
        ),
    ],
)
def test_rerun_removes_stale_edges(
    spark, tmp_path, workspace, query, table, rows, folder
):
    query(spark, write_tables(tmp_path, {table: rows}), workspace.root)
    assert len(support.read_saved_rows(workspace.root, folder)) == 1
    rows_with_nan = [(*rows[0][:2], math.nan, *rows[0][3:]), *rows[1:]]
    query(spark, write_tables(tmp_path, {table: rows_with_nan}), workspace.root)
    assert not support.read_saved_rows(workspace.root, folder)


def test_housing_digest_reads_saved_edge_files(spark, odd_tables, tmp_path):
    input_files = prepare.prepare_housing_graph(
        spark, odd_tables, tmp_path
    ).inputFiles()
    assert any(f"{tmp_path}/edges/dataset=housing/" in path for path in input_files)


def test_datasets_are_read_by_exact_name(spark, workspace, caplog):
    rows = [(name, 1.0, 2.0) for name in [*EDGE_CASE_NAMES, "padded", "7"]]
    workspace.write(
        POINTS, create_df(spark, rows, "dataset string, x double, y double")
    )
    assert_rows_equal(workspace.read(POINTS, EDGE_CASE_NAMES), rows[:-2])
    assert_rows_equal(workspace.read(POINTS, ["typo"]), [])
    assert "no such dataset" in caplog.text


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_store_list_without_ids(spark, tmp_path, line_end):
    header = "properties.name,geometry.coordinates"
    records = [header, '" a ""b"" \\","[1, 2]"', '"two\nlines",', 'NULL,""', ""]
    (tmp_path / "raw.csv").write_bytes(line_end.join(records).encode())
    stores_df = read_store_list(spark, str(tmp_path / "raw.csv"))
    assert stores_df.columns == ["properties_name", "geometry_coordinates", "row_id"]
    assert_rows_equal(
        stores_df,
        [(' a "b" \\', "[1, 2]", 1), ("two\nlines", None, 2), ("NULL", None, 3)],
    )


def test_uncommitted_batch_is_ignored_and_overwritten(spark, workspace):
    table = workspace.batch_table("numbers", "id bigint")
    table.append(spark.range(2), 0)
    spark.range(50).write.parquet(f"{table.path}/batch_no=1")
    assert_rows_equal(table.read(), [(0, 0), (1, 0)])
    for attempt in (7, 8):
        table.append(spark.range(attempt, attempt + 1), 1)
    assert_rows_equal(table.read(), [(0, 0), (1, 0), (7, 1)])


def test_keyed_table_accumulates_across_snapshot(spark, workspace):
    table = workspace.keyed_table("totals", "id bigint, total bigint", ["id"])
    last_batch_no = BATCHES_PER_SNAPSHOT + 1
    for batch_no, num_ids in (
        (0, 3),
        (1, 2),
        (1, 2),
        (last_batch_no - 1, 1),
        (last_batch_no, 1),
    ):
        table.accumulate(
            spark.range(num_ids).selectExpr("id", "1L AS total"), batch_no, total="sum"
        )
    assert_rows_equal(table.read(), [(0, 4), (1, 2), (2, 1)])
    assert_rows_equal(table.read(before=2), [(0, 2), (1, 2), (2, 1)])
    for expired_file in Path(table.log.path).glob("batch_no=[01]/part-*"):
        expired_file.write_text("no longer Parquet")
    assert_rows_equal(table.read(), [(0, 4), (1, 2), (2, 1)])
    with pytest.raises(ValueError, match="comes after"):
        table.upsert(table.read(), 5)


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    outer_df = scratch.materialize(spark.range(3))
    with scratch.scratch_scope(spark):
        scoped_file = Path(
            scratch.materialize(spark.range(3)).inputFiles()[0].removeprefix("file://")
        )
        assert scoped_file.exists() and scoped_file.is_relative_to(
            spark.conf.get("spark.checkpoint.dir")
        )
    assert not scoped_file.exists() and outer_df.count() == 3


def test_only_materialized_tables_are_dropped(spark, tmp_path):
    spark.range(3).write.parquet(f"{tmp_path}/own")
    external_df = spark.read.parquet(f"{tmp_path}/own")
    materialized_df = scratch.materialize(spark.range(3))
    scratch_file = Path(materialized_df.inputFiles()[0].removeprefix("file://"))
    scratch.drop_materialized(external_df, materialized_df)
    assert external_df.count() == 3 and not scratch_file.exists()


def test_scratch_files_are_deleted_on_process_exit(tmp_path):
    settings = {
        "spark.master": "local[1]",
        "spark.ui.enabled": False,
        "spark.checkpoint.dir": str(tmp_path),
    }
    script_lines = [
        "from pyspark.sql import SparkSession",
        "from spinney.scratch import materialize, new_folder",
        f"spark = SparkSession.builder.config(map={settings}).getOrCreate()",
        "materialize(spark.range(3)).write.csv(new_folder(spark))",
    ]
    subprocess.run(
        [sys.executable, "-c", "\n".join(script_lines)],
        cwd=Path(__file__).parents[1],
        check=True,
    )
    assert not [
        path for path in tmp_path.rglob("*") if "spinney" in path.name or path.is_file()
    ]


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_scratch_folder_requires_checkpoint_dir_on_cluster(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.new_folder(SimpleNamespace(conf={}, sparkContext=context))
