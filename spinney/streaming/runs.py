"""Streaming aggregation of the run log into runtime statistics per configuration."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.streaming import DataStreamWriter

from spinney.operators.runtimes import (
    CONFIGURATION,
    NANOSECONDS_PER_MINUTE,
    runtime_summary,
)
from spinney.sources.batches import KeyedTable
from spinney.sources.workspace import Workspace
from spinney.streaming.batches import build_foreach_batch_writer


def runtime_table(workspace: Workspace) -> KeyedTable:
    """Return the table with each configuration's run count and its mean and latest runtime in minutes."""
    schema = "dataset string, n bigint, k int, runs bigint, mean_minutes double, latest_minutes double"
    return workspace.keyed_table("runtime_summary", schema, CONFIGURATION)


def track_runtimes(workspace: Workspace, runs: DataFrame) -> DataStreamWriter:
    """Aggregate in Spark's state store, and upsert the configurations that each batch changes."""
    table = runtime_table(workspace)

    def process_batch(updates_df: DataFrame, batch_id: int) -> None:
        if table.log.has(batch_id):
            # The state store commits a replayed batch only if the batch is fully consumed.
            updates_df.write.format("noop").mode("append").save()
        else:
            table.upsert(updates_df, batch_id)

    latest_run = expr(
        "max(struct(logged_at, runtime)) FILTER (WHERE logged_at IS NOT NULL)"
    )
    latest_minutes = (latest_run["runtime"] / NANOSECONDS_PER_MINUTE).alias(
        "latest_minutes"
    )
    summary_df = runtime_summary(runs.filter("runtime IS NOT NULL"), latest_minutes)
    return build_foreach_batch_writer(
        workspace, "runtime_summary", summary_df, process_batch
    ).outputMode("update")
