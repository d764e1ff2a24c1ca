"""Row numbering and top-N per group, without sorting an entire group in one task."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from spinney.operators.grouping import Keys
from spinney.scratch import materialize

Order = Sequence[Column | str]
Join = Callable[[DataFrame, DataFrame, Keys], DataFrame]


def with_increasing_id(df: DataFrame, order: Order, output_column: str) -> DataFrame:
    """Add a unique id that increases with ``order``, possibly with gaps, and materialize the result."""
    return materialize(
        df.orderBy(*order).withColumn(output_column, monotonically_increasing_id())
    )


def file_split_key() -> Column:
    """Return a run key that orders rows by file path and split offset. Use it directly on a file scan."""
    return expr("struct(_metadata.file_path, _metadata.file_block_start)")


def number_rows_by_run(
    df: DataFrame,
    by: Keys,
    run_key: Column,
    output_column: str,
    *extra_aggs: Column,
    join: Join = DataFrame.join,
) -> DataFrame:
    """Number each group's rows from 1, ordered by ``run_key`` and then by position within the partition.

    A group's rows with the same run key must be contiguous, as in a file split. Only one summary row per
    run, with any extra aggregates, goes through the window. ``join`` joins it back to the run's rows.
    """
    keys = [*by, "_run"]
    materialized = materialize(
        df.withColumns({"_run": run_key, "_place": monotonically_increasing_id()})
    )
    run_stats = materialized.groupBy(*keys).agg(
        expr("count(*) AS _size"), expr("max(_place) AS _last"), *extra_aggs
    )
    offset = F.sum("_size").over(Window.partitionBy(*by).orderBy("_run")) - col("_last")
    numbered = join(
        materialized,
        run_stats.withColumn("_offset", offset).drop("_size", "_last"),
        keys,
    )
    return numbered.withColumn(output_column, expr("_place + _offset")).drop(
        "_run", "_place", "_offset"
    )


def number_rows(df: DataFrame, by: Keys, order: Order, output_column: str) -> DataFrame:
    """Compute ``row_number()`` for groups of any size. ``order`` must not have ties."""
    partitioned = df.repartitionByRange(*by, *order).sortWithinPartitions(*by, *order)
    return number_rows_by_run(partitioned, by, spark_partition_id(), output_column)


def top_n_per_group(
    df: DataFrame, by: Keys, order: Order, n: int, output_column: str
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1.

    Up to ``windowGroupLimitThreshold``, Spark applies the limit within each task before the window shuffle.
    """
    if n <= int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        numbered = df.withColumn(
            output_column, row_number().over(Window.partitionBy(*by).orderBy(*order))
        )
    else:
        numbered = number_rows(df, by, order, output_column)
    return numbered.filter(f"{output_column} <= {n}")
