"""Incremental maintenance of vertex tables and spanning forests from point and edge streams."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from spinney.functions.geometry import POINT_COLUMNS, POINT_SCHEMA
from spinney.operators.points import deduplicate_points, to_points, filter_valid_points
from spinney.plans.forests import get_forest_table, merge_edges
from spinney.sources.batches import BATCHES_PER_SNAPSHOT, KeyedTable
from spinney.sources.changes import ChangeTable
from spinney.sources.workspace import Workspace
from spinney.streaming.batches import build_foreach_batch_writer


def streamed_forests(workspace: Workspace) -> ChangeTable:
    """Return the table of minimum spanning forests over all edges ingested so far."""
    return get_forest_table(workspace, "streamed_forests")


def maintain_forests(workspace: Workspace, edges: DataFrame) -> DataStreamWriter:
    """Merge each batch into ``streamed_forests``, where a new, lower-weight edge can replace an existing one.

    Each batch writes only its changes. Periodic snapshots bound the number of files to read.
    """
    table = streamed_forests(workspace)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        merge_edges(table, batch_df, batch_id)
        if (batch_id + 1) % BATCHES_PER_SNAPSHOT == 0:
            table.snapshot()

    return build_foreach_batch_writer(workspace, "forests", edges, process_batch)


def housing_vertices(workspace: Workspace) -> KeyedTable:
    """Return the table of distinct housing positions, each with its minimum ``block_id`` and ``blocks`` count."""
    return workspace.keyed_table(
        "housing_vertices",
        f"{POINT_SCHEMA}, block_id bigint, blocks bigint",
        POINT_COLUMNS,
    )


def maintain_housing_vertices(
    workspace: Workspace, blocks: DataFrame
) -> DataStreamWriter:
    """Deduplicate incoming blocks by position and merge them into ``housing_vertices``. Positions never expire."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        positions_df = deduplicate_points(
            batch_df, key="block_id", by=()
        ).withColumnRenamed("copies", "blocks")
        housing_vertices(workspace).accumulate(
            positions_df, batch_id, block_id="min", blocks="sum"
        )

    points_df = filter_valid_points(
        to_points(blocks, "latitude", "longitude", "housing")
    )
    return build_foreach_batch_writer(
        workspace, "housing_vertices", points_df, process_batch
    )
