"""Test per-task memory use when writing plain files and reading them back."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import when, xxhash64

from spinney.limits import BROADCAST_ROWS_KEY, TASK_ROWS_KEY
from spinney.plans import export
from spinney.sources.plain_files import write_plain_files
from spinney.sources.uploads import read_upload_folders
from tests.odd_tables import write_tables
from tests.support import (
    assert_rows_equal,
    create_df,
    get_executed_plan,
    read_saved_table,
    stage_figures,
)

LINE_SCHEMA = "dataset string, file_name string, line_id bigint, line_text string"
NO_AUTOMATIC_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": -1}


@pytest.mark.parametrize(
    "broadcast", [1000, 8], ids=["few splits", "too many to broadcast"]
)
def test_lines_are_numbered_without_being_sorted(spark, tmp_path, configure, broadcast):
    configure(NO_AUTOMATIC_BROADCAST | {"spark.sql.files.maxPartitionBytes": 500})
    configure({BROADCAST_ROWS_KEY: broadcast, TASK_ROWS_KEY: 50})
    # Synthetic edge cases: byte order marks, blank lines and missing trailing newlines.
    long_text = "".join(f"{i},0\n" for i in range(200))
    texts = {
        "long": long_text,
        "marked": f"\ufeff{long_text}",
        "open": "\ufeff1,2\n\n1,2",
        "blank": "\n",
        "empty": "",
    }
    texts |= {f"short-{i}": "1,2\r\n" for i in range(4)}
    for name, text in texts.items():
        (tmp_path / name).mkdir()
        (tmp_path / name / "v.csv").write_bytes(text.encode())
    _, lines_df = read_upload_folders(spark, str(tmp_path))
    assert "Sort" not in get_executed_plan(lines_df)
    lines = {
        name: text.removesuffix("\n").split("\n")
        for name, text in texts.items()
        if text
    }
    expected = [
        (line_no, name, "v.csv", line)
        for name in lines
        for line_no, line in enumerate(lines[name], 1)
    ]
    assert_rows_equal(lines_df, expected)


def test_edge_case_rows_are_read_back_without_shuffle(
    spark, tmp_path, workspace, configure
):
    configure(NO_AUTOMATIC_BROADCAST)
    centers = [(2, "a", 1.0, 2.0)] * 2 + [(None, "a", 3.0, 4.0), (3, "a", None, 5.0)]
    centers += [(4, None, 6.0, 7.0), (5, "", 8.0, 9.0)]
    tables = write_tables(tmp_path, {"start_centers": centers})
    lines_df = export.export_dataset_folders(spark, tables, workspace.root)
    expected = [
        ("a", 1, 3.0, 4.0),
        ("a", 2, 1.0, 2.0),
        ("a", 3, 1.0, 2.0),
        ("", 1, 8.0, 9.0),
    ]
    assert_rows_equal(lines_df.select("dataset", "line_no", "x", "y"), expected)
    assert read_saved_table(workspace.root, "quarantine", "export") == [
        ("a", "centers.csv", ",5.0")
    ]
    assert "hashpartitioning" not in get_executed_plan(lines_df)


def test_sort_task_count_scales_with_line_count(spark, tmp_path, limit_rows):
    limit_rows(16)
    lines_df = create_df(
        spark,
        [(f"set-{i % 4}", "v.csv", i, "1,2") for i in range(16 * 50)],
        LINE_SCHEMA,
    )
    datasets_df = lines_df.select("dataset").distinct()
    with stage_figures(spark) as stages:
        write_plain_files(
            lines_df,
            ["line_id"],
            str(tmp_path),
            datasets_df,
            ["v.csv"],
            lines_df.count(),
        )
    assert max(stage.tasks for stage in stages) >= 50


def test_hash_collision_does_not_merge_files(spark, tmp_path, monkeypatch):
    original_hash = xxhash64
    monkeypatch.setattr(
        F,
        "xxhash64",
        lambda seed, *keys: when(seed > 0, original_hash(seed, *keys)).otherwise(0),
    )
    lines_df = create_df(
        spark, [("a", "v.csv", 1, "1,2"), ("b", "v.csv", 2, "3,4")], LINE_SCHEMA
    )
    write_plain_files(
        lines_df, ["line_id"], str(tmp_path), lines_df.select("dataset"), ["v.csv"]
    )
    assert [(tmp_path / name / "v.csv").read_text() for name in "ab"] == [
        "1,2\n",
        "3,4\n",
    ]
