"""Scans over globally sorted, range-partitioned data.

Sort keys end with a unique row identifier, so hot keys do not cause skew. Partition boundaries are
handled in a second pass over a few rows per partition. Range partitioning reads its input twice, so
the input should be materialized.
"""

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    monotonically_increasing_id,
    spark_partition_id,
)
from pyspark.sql.types import StructType

from spinney.llm.batches import Batches, Kernel, to_arrow_output_schema
from spinney.operators.ordering import Order
from spinney.scratch import materialize


def scan_adjacent_rows(
    df: DataFrame, order: Order, kernel: Kernel, schema: str, reach: int = 1
) -> DataFrame:
    """Apply ``kernel`` to sorted batches so that any ``reach + 1`` consecutive rows share a batch.

    Batches overlap, and the boundary rows of all partitions are scanned again together. The kernel must
    therefore be valid on any sorted subset of the rows, and the output may contain duplicates.
    """
    result_schema = StructType.fromDDL(schema)
    scan_schema = (
        StructType().add("found", result_schema).add("rim", df.schema.toNullable())
    )
    arrow_schema = to_arrow_output_schema(scan_schema)
    kernel_schema = to_arrow_output_schema(result_schema)

    def wrap_batch(name: str, batch: pa.RecordBatch) -> pa.RecordBatch:
        null_columns = {
            field.name: pa.nulls(len(batch), field.type) for field in arrow_schema
        }
        return pa.record_batch(
            null_columns | {name: batch.to_struct_array()}, schema=arrow_schema
        )

    def scan(batches: Batches) -> Batches:
        head, tail, num_rows = None, [], 0
        for batch in filter(len, batches):
            combined = pa.concat_batches([*tail, batch])
            yield wrap_batch(
                "found", pa.record_batch(kernel(combined), schema=kernel_schema)
            )
            head = combined[:reach] if num_rows < reach else head
            tail = [combined[-reach:]]
            num_rows = num_rows + len(batch)
        if num_rows:
            yield wrap_batch(
                "rim",
                pa.concat_batches([head, tail[0][max(0, 2 * len(head) - num_rows) :]]),
            )

    scanned = materialize(
        _range_partition_and_sort(df, order).mapInArrow(scan, scan_schema)
    )
    boundaries = (
        scanned.filter("rim IS NOT NULL")
        .select("rim.*")
        .repartition(1)
        .sortWithinPartitions(*order)
    )
    return (
        scanned.union(boundaries.mapInArrow(scan, scan_schema))
        .filter("found IS NOT NULL")
        .select("found.*")
    )


def with_rank(df: DataFrame, order: Order, rank_col: str) -> DataFrame:
    """Add a zero-based global row number. Only one row per partition is windowed and broadcast."""
    indexed = {"task": spark_partition_id(), rank_col: monotonically_increasing_id()}
    indexed = materialize(_range_partition_and_sort(df, order).withColumns(indexed))
    partition_stats = indexed.groupBy("task").agg(
        count("*").alias("size"), F.max(rank_col).alias("last")
    )
    offset = F.sum("size").over(Window.orderBy("task")) - 1 - col("last")
    joined = indexed.join(
        broadcast(partition_stats.select("task", offset.alias("shift"))), "task"
    )
    return joined.select(*df.columns, (col(rank_col) + col("shift")).alias(rank_col))


def _range_partition_and_sort(df: DataFrame, order: Order) -> DataFrame:
    return df.repartitionByRange(*order).sortWithinPartitions(*order)
