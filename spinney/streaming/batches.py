"""Read a landing folder as a stream and run a job on each micro-batch.

After a restart, Spark may replay a batch with the same batch ID. Every job here writes to batch
tables under that ID and reads only earlier batches, which makes replays idempotent.
Late data is always accepted, so there are no watermarks; unbounded state is stored in tables.
A job's tables and its checkpoint folder under ``progress`` must be kept or deleted together.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter

from spinney.scratch import scratch_scope
from spinney.sources.tables import SCHEMAS
from spinney.sources.uploads import parse_bundle_lines
from spinney.sources.workspace import Workspace


def _stream_reader(
    spark: SparkSession, schema: str, files_per_batch: int | None
) -> DataStreamReader:
    reader = spark.readStream.schema(schema)
    return (
        reader
        if files_per_batch is None
        else reader.option("maxFilesPerTrigger", files_per_batch)
    )


def read_table_stream(
    spark: SparkSession,
    landing_path: str,
    table_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files from a landing folder using the table's declared schema."""
    return _stream_reader(spark, SCHEMAS[table_name], files_per_batch).parquet(
        landing_path
    )


def read_line_stream(
    spark: SparkSession, landing_path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the lines of upload bundles from a landing folder."""
    return parse_bundle_lines(
        _stream_reader(spark, "value string", files_per_batch).text(
            landing_path, lineSep="\n"
        )
    )


def build_foreach_batch_writer(
    workspace: Workspace,
    job_name: str,
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
) -> DataStreamWriter:
    """Build a ``foreachBatch`` writer that checkpoints to the workspace. The caller sets a trigger and starts it."""

    def process_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(workspace.spark):
            process_batch(batch_df, batch_id)

    writer = stream.writeStream.foreachBatch(process_with_cleanup)
    return writer.option("checkpointLocation", workspace.path("progress", job_name))


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all data that has arrived since the last run, then stop."""
    writer.trigger(availableNow=True).start().awaitTermination()
