"""Task and broadcast row limits shared by all operators, read from the Spark session config."""

import math

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import lit, raise_error, when

TASK_ROWS_KEY = "spark.spinney.taskRows"
BROADCAST_ROWS_KEY = "spark.spinney.broadcastRows"
# Approximate per-row cost of fitting centers or building a tree, relative to other work.
HEAVY_WORK_FACTOR = 16
# Number of vector dimensions that count as one row toward the limit.
DIMS_PER_ROW = 8
MIN_TASK_ROWS = 16


def get_max_task_rows(spark: SparkSession, dims: int = 2) -> int:
    """Return the maximum rows of one group that a task holds at a time. Larger groups are split."""
    max_rows = int(spark.conf.get(TASK_ROWS_KEY, "250000"))
    if max_rows < MIN_TASK_ROWS:
        raise ValueError(
            f"{TASK_ROWS_KEY} must be at least {MIN_TASK_ROWS}, not {max_rows}"
        )
    return max(MIN_TASK_ROWS, max_rows * DIMS_PER_ROW // max(dims, DIMS_PER_ROW))


def get_max_broadcast_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows to broadcast. Larger tables use a shuffle join."""
    return int(spark.conf.get(BROADCAST_ROWS_KEY, "100000"))


def get_pair_block_rows(spark: SparkSession) -> int:
    """Return the rows per block for pairwise work, whose cost is the product of two block sizes."""
    return 2 * math.isqrt(get_max_task_rows(spark))


def estimate_task_count(spark: SparkSession, num_rows: float = 0) -> int:
    """Estimate the task count for compute-heavy work, which AQE would size by bytes alone.

    Uses at least one task per core. Beyond eight waves, each task processes up to sixteen batches of
    ``get_max_task_rows`` rows sequentially, which avoids tiny shuffle blocks in very large jobs.
    """
    cores = spark.sparkContext.defaultParallelism
    num_batches = num_rows / get_max_task_rows(spark)
    return math.ceil(max(cores, min(num_batches, 8 * cores), num_batches / 16))


def require_positive(name: str, value: float) -> None:
    """Raise ``ValueError`` unless ``value`` is positive."""
    if not value > 0:
        raise ValueError(f"{name} must be positive, not {value}")


def require_positive_column(name: str, value: int | Column) -> Column:
    """Return a positive count as a Column, validating literals immediately and expressions on evaluation."""
    if isinstance(value, Column):
        return when(value > 0, value).otherwise(raise_error(f"{name} must be positive"))
    require_positive(name, value)
    return lit(value)
