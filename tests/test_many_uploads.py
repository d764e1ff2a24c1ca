"""Tests for importing many small files."""

from pathlib import Path

from spinney.plans import ingest
from tests.support import assert_rows_equal, create_df


def upload(workspace, root, csv_by_dataset):
    for dataset, text in csv_by_dataset.items():
        (root / dataset).mkdir(parents=True)
        (root / dataset / "v.csv").write_text(text)
    ingest.import_folders(workspace, str(root))
    quarantined_df = workspace.quarantined(
        ingest.IMPORT_QUARANTINE, ingest.REJECTED_LINES_SCHEMA
    )
    return quarantined_df.select("dataset", "line_text")


def test_uploads_share_quarantine_files_and_overwrite_only_their_own_rows(
    tmp_path, workspace
):
    # The malformed lines are synthetic test data.
    csv_by_dataset = {f"d{i}": f"oops {i}" for i in range(120)}
    assert_rows_equal(
        upload(workspace, tmp_path / "first", csv_by_dataset),
        list(csv_by_dataset.items()),
    )
    assert (
        len(list(Path(workspace.root, "quarantine").rglob("part-*")))
        < len(csv_by_dataset) / 3
    )
    updates = {"d0": "", "d1": "1,2", "d2": "again"}
    expected = [("d2", "again"), *list(csv_by_dataset.items())[3:]]
    assert_rows_equal(upload(workspace, tmp_path / "second", updates), expected)


def test_import_supports_existing_quarantine_partitioned_by_file(
    spark, tmp_path, workspace
):
    lines = [(1, "old", "field_count", dataset, "v.csv") for dataset in "abc"]
    existing_df = create_df(spark, lines, ingest.REJECTED_LINES_SCHEMA)
    path = workspace.path("quarantine", ingest.IMPORT_QUARANTINE)
    existing_df.write.partitionBy("dataset", "file_name").parquet(path)
    assert_rows_equal(
        upload(workspace, tmp_path / "next", {"a": "new", "b": ""}),
        [("a", "new"), ("c", "old")],
    )
