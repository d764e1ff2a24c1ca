"""Streaming ingestion of lines from uploaded point and edge files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr
from pyspark.sql.streaming import DataStreamWriter

from spinney.functions.geometry import EDGE_SCHEMA, POINT_SCHEMA
from spinney.scratch import materialize
from spinney.sources.batches import BatchTable
from spinney.sources.uploads import (
    IS_REJECTED_SQL,
    parse_dataset_lines,
    select_rejected_lines,
)
from spinney.sources.workspace import Workspace
from spinney.streaming.batches import build_foreach_batch_writer

LINE_SOURCE_SCHEMA = "line_id bigint, dataset string, file_name string"
OUTCOME_CONDITIONS = {
    "accepted": "status = 'ok'",
    "rejected": IS_REJECTED_SQL,
    "blank": "status = 'blank'",
}


def arrived_points(workspace: Workspace) -> BatchTable:
    """Return the table of accepted lines from point and centre files."""
    return workspace.batch_table(
        "arrived_points", f"{LINE_SOURCE_SCHEMA}, {POINT_SCHEMA}, radius double"
    )


def arrived_edges(workspace: Workspace) -> BatchTable:
    """Return the table of accepted lines from graph and forest files."""
    return workspace.batch_table(
        "arrived_edges", f"{LINE_SOURCE_SCHEMA}, {EDGE_SCHEMA}"
    )


def quarantined_lines(workspace: Workspace) -> BatchTable:
    """Return the table of rejected lines, with their text and rejection reason."""
    return workspace.batch_table(
        "arrived_lines",
        f"{LINE_SOURCE_SCHEMA}, line_text string, reason string",
        "quarantine",
    )


def _line_counts_table(workspace: Workspace) -> BatchTable:
    counts_schema = ", ".join(f"{outcome} bigint" for outcome in OUTCOME_CONDITIONS)
    return workspace.batch_table(
        "line_counts", f"dataset string, file_name string, {counts_schema}"
    )


def line_counts(workspace: Workspace) -> DataFrame:
    """Return the cumulative counts of accepted, rejected and blank lines per file."""
    grouped = _line_counts_table(workspace).read().groupBy("dataset", "file_name")
    return grouped.agg(
        *(F.sum(outcome).alias(outcome) for outcome in OUTCOME_CONDITIONS)
    )


def ingest_lines(workspace: Workspace, lines: DataFrame) -> DataStreamWriter:
    """Parse each batch once and append the results to the point, edge, quarantine and line count tables."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        parsed_df = materialize(batch_df)
        count_exprs = (
            expr(f"count_if({condition}) AS {outcome}")
            for outcome, condition in OUTCOME_CONDITIONS.items()
        )
        arrived_points(workspace).append(parsed_df.filter("x IS NOT NULL"), batch_id)
        arrived_edges(workspace).append(parsed_df.filter("w IS NOT NULL"), batch_id)
        quarantined_lines(workspace).append(select_rejected_lines(parsed_df), batch_id)
        _line_counts_table(workspace).append(
            parsed_df.groupBy("dataset", "file_name").agg(*count_exprs), batch_id
        )

    return build_foreach_batch_writer(
        workspace, "ingest_lines", parse_dataset_lines(lines), process_batch
    )
