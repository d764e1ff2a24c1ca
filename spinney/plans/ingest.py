"""Ingest uploaded lines: write valid ones to typed tables or dataset folders and quarantine rejected ones."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_compact, col, lit

from spinney.functions.names import workspace_name
from spinney.operators.grouping import union_all
from spinney.operators.ordering import number_rows
from spinney.scratch import materialize
from spinney.sources import uploads
from spinney.sources.uploads import FILE_KEYS
from spinney.sources.workspace import (
    CENTERS,
    EDGES,
    FORESTS,
    POINTS_WITH_RADIUS,
    Workspace,
)

DESTINATIONS_BY_FILE = {
    "v.csv": POINTS_WITH_RADIUS,
    "centers.csv": CENTERS,
    "e.csv": EDGES,
    "mst.csv": FORESTS,
}
IMPORT_QUARANTINE = "imported_lines"
REJECTED_LINES_SCHEMA = (
    "line_id bigint, line_text string, reason string, dataset string, file_name string"
)


def ingest_point_lines(workspace: Workspace, lines: DataFrame) -> DataFrame:
    """Load lines into the ``uploaded_points`` and ``uploaded_centers`` tables; return each line's status."""
    return _ingest(
        workspace, uploads.parse_point_lines(lines), uploads.POINT_FILES, "point_lines"
    )


def ingest_edge_lines(workspace: Workspace, lines: DataFrame) -> DataFrame:
    """Load lines into the ``uploaded_edges`` and ``uploaded_forests`` tables; return each line's status."""
    return _ingest(
        workspace, uploads.parse_edge_lines(lines), uploads.EDGE_FILES, "edge_lines"
    )


def ingest_run_lines(workspace: Workspace, lines: DataFrame) -> DataFrame:
    """Parse run log lines, quarantine malformed ones and return each line's status."""
    parsed = materialize(uploads.parse_run_lines(lines))
    workspace.quarantine(
        "run_lines", parsed.filter("status = 'bad'").select("line_id", "line_text")
    )
    return parsed.drop("line_text")


def import_folders(workspace: Workspace, root: str) -> DataFrame:
    """Import ``<root>/<dataset>/{v,centers,e,mst}.csv`` into the workspace, preserving line order.

    Each file overwrites its previously stored and quarantined lines, even if that leaves none; other files
    are unchanged. Datasets are stored under their ``workspace_name``. Returns the ``status`` of every line.
    """
    files, lines = uploads.read_upload_folders(workspace.spark, root)
    files = files.filter(col("file_name").isin(*DESTINATIONS_BY_FILE)).withColumn(
        "dataset", workspace_name()
    )
    parsed = materialize(_with_workspace_names(uploads.parse_dataset_lines(lines)))
    workspace.quarantine_by(
        IMPORT_QUARANTINE, uploads.select_rejected_lines(parsed), files
    )
    for file_name, layout in DESTINATIONS_BY_FILE.items():
        matching_files = files.filter(col("file_name") == file_name)
        workspace.write_sorted(
            layout,
            _select_accepted_lines(parsed, file_name),
            ["line_id"],
            inputs=matching_files,
        )
    return parsed.selectExpr(
        "own_name AS dataset", "file_name", "line_id AS line_no", "status"
    )


def audit_import(workspace: Workspace, import_results: DataFrame) -> DataFrame:
    """Join the result of ``import_folders`` with the data now stored in the workspace for each line.

    Accepted lines get ``stored_no`` and ``numbers``; quarantined lines get ``rejected_text``.
    """
    stored = union_all(
        workspace.read_numbered(layout, "stored_no")
        .select(
            "dataset", lit(file_name), "stored_no", array_compact(array(*layout.fields))
        )
        .toDF(*FILE_KEYS, "stored_no", "numbers")
        for file_name, layout in DESTINATIONS_BY_FILE.items()
    )
    rejected = workspace.quarantined(IMPORT_QUARANTINE, REJECTED_LINES_SCHEMA).fillna(
        {"dataset": ""}
    )
    rejected = rejected.selectExpr(
        *FILE_KEYS, "line_id AS line_no", "line_text AS rejected_text"
    )
    lines = _with_workspace_names(import_results)
    accepted = number_rows(
        lines.filter("status = 'ok'"), FILE_KEYS, ["line_no"], "stored_no"
    )
    not_accepted = lines.filter("status != 'ok'").join(
        rejected, [*FILE_KEYS, "line_no"], "left"
    )
    audited = accepted.join(stored, [*FILE_KEYS, "stored_no"], "left").unionByName(
        not_accepted, allowMissingColumns=True
    )
    with_source_names = audited.withColumn("dataset", col("own_name"))
    return with_source_names.select(
        *import_results.columns, "stored_no", "numbers", "rejected_text"
    )


def _with_workspace_names(lines: DataFrame) -> DataFrame:
    return lines.withColumns({"own_name": col("dataset"), "dataset": workspace_name()})


def _select_accepted_lines(parsed: DataFrame, file_name: str) -> DataFrame:
    accepted = parsed.filter(f"status = 'ok' AND file_name = '{file_name}'")
    return accepted.select(
        "line_id", "dataset", *DESTINATIONS_BY_FILE[file_name].fields
    )


def _ingest(
    workspace: Workspace,
    parsed: DataFrame,
    file_names: tuple[str, ...],
    quarantine_name: str,
) -> DataFrame:
    parsed = materialize(parsed)
    for file_name in file_names:
        workspace.save_table(
            f"uploaded_{DESTINATIONS_BY_FILE[file_name].folder}",
            _select_accepted_lines(parsed, file_name),
        )
    workspace.quarantine(quarantine_name, uploads.select_rejected_lines(parsed))
    return parsed.drop("line_text")
