"""Helpers for running NumPy kernels on grouped rows while keeping each task within its row limit.

A kernel takes columns as a dict of arrays, in which an ``array<double>`` column is a matrix. It returns
a dict of the same form, or a list of them to concatenate. Scalars are repeated for every row, missing
columns are filled with nulls, and the group keys are prepended.
"""

import time
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextvars import ContextVar
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.accumulators import AddingAccumulatorParam
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, pmod, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from spinney.limits import estimate_task_count, get_max_task_rows
from spinney.operators.lookup import Lookup, lookup_join
from spinney.scratch import drop_materialized, materialize_with_aggregate

Keys = Sequence[str]
Columns = dict[str, np.ndarray]
Kernel = Callable[..., Columns | list[Columns]]

DATASET = ("dataset",)

_runtime_recorder: ContextVar[Callable[[dict, int], None] | None] = ContextVar(
    "stopwatch", default=None
)


@dataclass(frozen=True)
class SizedGroups:
    """Rows split into ``small`` groups of up to ``whole_rows`` and ``large`` ones with a ``group_rows`` count.

    The threshold is the per-task row ``limit``, unless the caller requested a lower one.
    """

    stored: tuple[DataFrame, ...]
    limit: int
    whole_rows: int
    small: DataFrame
    small_rows: int
    large: DataFrame | None = None
    large_rows: int = 0

    @property
    def rows(self) -> DataFrame:
        """All materialized rows, regardless of group size."""
        return self.stored[0]

    def part(self, condition: str, dropped: Keys) -> "SizedGroups":
        """Filter rows and drop columns, keeping each group's original small or large classification."""
        small = self.small.where(condition).drop(*dropped)
        large = (
            None if self.large is None else self.large.where(condition).drop(*dropped)
        )
        return replace(self, small=small, large=large)

    def replaced_by(self, rows: DataFrame, by: Keys) -> "SizedGroups":
        """Return the next iteration's groups. This instance's data is dropped and must not be read again."""
        groups = split_by_size(rows, by)
        drop_materialized(*self.stored)
        return groups


def split_by_size(
    rows: DataFrame, by: Keys, threshold_fn: Callable[[int, int], float] | None = None
) -> SizedGroups:
    """Materialize the rows, count each group and separate the groups that are too large for one task.

    ``threshold_fn`` can lower that threshold. It receives the per-task row limit and the total row count.
    """
    max_dims_sql = "max(size(coords))" if "coords" in rows.columns else "0"
    rows, (total_rows, dims) = materialize_with_aggregate(
        rows, f"array(count(*), {max_dims_sql})"
    )
    limit = get_max_task_rows(rows.sparkSession, dims or 0)
    threshold = (
        int(min(limit, threshold_fn(limit, total_rows))) if threshold_fn else limit
    )
    if total_rows <= threshold:
        return SizedGroups((rows,), limit, threshold, rows, total_rows)
    sizes = (
        rows.groupBy(*by)
        .agg(expr("count(*) AS group_rows"))
        .where(f"group_rows > {threshold}")
    )
    sizes, (large_group_count, large_rows) = materialize_with_aggregate(
        sizes, "array(count(*), sum(group_rows))"
    )
    if not large_group_count:
        return SizedGroups((rows, sizes), limit, threshold, rows, total_rows)
    large_lookup = Lookup(sizes, list(by), large_group_count)
    small = large_lookup.join(rows, "left_anti")
    return SizedGroups(
        (rows, sizes),
        limit,
        threshold,
        small,
        total_rows - large_rows,
        large_lookup.join(rows),
        large_rows,
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name."""
    return reduce(DataFrame.unionByName, dfs)


def take(columns: Columns, rows: np.ndarray) -> Columns:
    """Select rows from a kernel's columns by index or boolean mask."""
    return {name: values[rows] for name, values in columns.items()}


def repartition_by_group(
    rows: DataFrame, by: Keys, workload_rows: float = 0
) -> DataFrame:
    """Hash-partition by group into enough partitions for ``workload_rows``, and at least one per core."""
    return rows.repartition(estimate_task_count(rows.sparkSession, workload_rows), *by)


def apply_per_group(
    rows: DataFrame, by: Keys, kernel: Kernel, schema: str, workload_rows: float = 0
) -> DataFrame:
    """Run the kernel on each group. The caller must bound group sizes; ``workload_rows`` scales the task count."""
    output_schema, run_kernel = _wrap_kernel(rows, by, kernel, schema)
    return (
        repartition_by_group(rows, by, workload_rows)
        .groupBy(*by)
        .applyInArrow(lambda table: run_kernel(table), output_schema)
    )


def apply_per_cogroup(
    left: DataFrame, right: DataFrame, by: Keys, kernel: Kernel, schema: str
) -> DataFrame:
    """Run the kernel on each group present on both sides. The caller must bound group sizes."""
    output_schema, run_kernel = _wrap_kernel(left, by, kernel, schema)
    # Re-alias the columns to avoid ambiguous keys when both sides derive from the same DataFrame.
    groups = left.groupBy(*by).cogroup(right.toDF(*right.columns).groupBy(*by))
    return groups.applyInArrow(
        lambda left_table, right_table: run_kernel(left_table, right_table),
        output_schema,
    )


def apply_per_shared_cogroup(
    shared_df: DataFrame,
    probe_df: DataFrame,
    by: Keys,
    subgroup_key: str,
    kernel: Kernel,
    schema: str,
) -> DataFrame:
    """Transfer each bounded group of ``shared_df`` once, and run the kernel per subgroup of ``probe_df``."""
    output_schema, run_kernel = _wrap_kernel(
        probe_df,
        [*by, subgroup_key],
        lambda probe, shared: kernel(shared, probe),
        schema,
    )

    def run_subgroups(shared_table: pa.Table, probe_table: pa.Table) -> pa.Table:
        subgroups = [
            probe_table.filter(pc.equal(probe_table[subgroup_key], value))
            for value in probe_table[subgroup_key].unique()
        ]
        return pa.concat_tables(
            run_kernel(subgroup, shared_table)
            for subgroup in subgroups or [probe_table]
        )

    groups = shared_df.groupBy(*by).cogroup(
        probe_df.toDF(*probe_df.columns).groupBy(*by)
    )
    return groups.applyInArrow(run_subgroups, output_schema)


def apply_per_salted_cogroup(
    many: DataFrame,
    small_df: DataFrame,
    by: Keys,
    kernel: Kernel,
    schema: str,
    rows_per_salt: int,
    filler: dict[str, Column] | None = None,
) -> DataFrame:
    """Salt each group of ``many``, replicate its ``small_df`` rows to every salt, and run the kernel per salt.

    ``filler`` adds one placeholder row per group to ``small_df``, so the kernel also sees groups missing from it.
    """
    many, total_rows = materialize_with_aggregate(many, "count(*)")
    salt_counts = Lookup.of(
        many.groupBy(*by).agg(expr(f"ceil(count(*) / {rows_per_salt}) AS shares")), by
    )
    if filler:
        small_df = small_df.unionByName(
            salt_counts.table.select(*by).withColumns(filler)
        )
    salted = (
        salt_counts.join(many)
        .withColumn("share", pmod(xxhash64(*many.columns), "shares"))
        .drop("shares")
    )
    replicated = salt_counts.join(small_df).selectExpr(
        *small_df.columns, "explode(sequence(0L, shares - 1)) AS share"
    )
    keys = [*by, "share"]
    sides = (repartition_by_group(df, keys, total_rows) for df in (salted, replicated))
    return apply_per_cogroup(*sides, keys, kernel, schema).drop("share")


def apply_per_slice(
    rows: DataFrame,
    by: Keys,
    order: Keys,
    kernel: Kernel,
    schema: str,
    workload_rows: float,
) -> DataFrame:
    """Sort groups of any size and run the kernel on contiguous slices within the per-task row limit.

    If ``order`` is empty, there is no shuffle and each partition is sliced independently.
    """
    spark = rows.sparkSession
    limit = get_max_task_rows(rows.sparkSession)
    output_schema, run_kernel = _wrap_kernel(rows, by, kernel, schema)

    def run_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _rebatch(batches, limit):
            numbered = table.select(by).append_column(
                "row", pa.array(np.arange(len(table)))
            )
            starts = sorted(
                numbered.group_by(by).aggregate([("row", "min")])["row_min"].to_pylist()
            )
            for start, stop in zip(starts, [*starts[1:], len(table)]):
                yield from run_kernel(table[start:stop]).to_batches()

    partitioned = (
        rows.repartitionByRange(estimate_task_count(spark, workload_rows), *by, *order)
        if order
        else rows
    )
    return partitioned.sortWithinPartitions(*by, *order).mapInArrow(
        run_slices, output_schema
    )


def with_runtime(compute: Callable[[], DataFrame], by: Keys) -> DataFrame:
    """Add each group's kernel ``runtime``, in nanoseconds, to the materialized result of ``compute``.

    Totals are collected on the driver, so this is meant for groups too large for one task, which are few.
    """
    runtimes = SparkSession.active().sparkContext.accumulator(
        Counter(), _CounterAccumulatorParam(Counter())
    )
    token = _runtime_recorder.set(
        lambda keys, elapsed_ns: runtimes.add(
            {tuple(keys[key].as_py() for key in by): elapsed_ns}
        )
    )
    try:
        result = compute()
    finally:
        _runtime_recorder.reset(token)
    arrow_schema = to_arrow_schema(
        StructType(result.select(*by).schema.fields[:]).add("runtime", "long")
    )
    totals = [
        dict(zip(arrow_schema.names, (*group, elapsed_ns)))
        for group, elapsed_ns in runtimes.value.items()
    ]
    return lookup_join(
        result,
        result.sparkSession.createDataFrame(pa.Table.from_pylist(totals, arrow_schema)),
        by,
    )


class _CounterAccumulatorParam(AddingAccumulatorParam):
    def zero(self, value: Counter) -> Counter:
        return Counter()


def _rebatch(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.Table]:
    buffer = None
    for batch in batches:
        buffer = pa.Table.from_batches(
            [*(buffer.to_batches() if buffer else []), batch]
        )
        while len(buffer) >= size:
            yield buffer[:size]
            buffer = buffer[size:]
    if buffer:
        yield buffer


def _wrap_kernel(
    rows: DataFrame, by: Keys, kernel: Kernel, schema: str
) -> tuple[StructType, Callable]:
    input_schema = rows.schema
    output_schema = StructType(
        [*(input_schema[key] for key in by), *StructType.fromDDL(schema)]
    ).toNullable()
    arrow_schema = to_arrow_schema(output_schema)
    record_runtime = _runtime_recorder.get()

    def run_kernel(*tables: pa.Table) -> pa.Table:
        if not all(tables):
            return arrow_schema.empty_table()
        keys = {key: tables[0][key][0] for key in by}
        inputs = [
            _to_numpy(table.drop_columns(keys.keys() & table.column_names))
            for table in tables
        ]
        start_ns = time.perf_counter_ns()
        with np.errstate(all="ignore"):
            result = kernel(*inputs)
        if record_runtime:
            record_runtime(keys, time.perf_counter_ns() - start_ns)
        outputs = result if isinstance(result, list) else [result]
        return pa.concat_tables(
            _to_arrow(output | keys, arrow_schema) for output in outputs
        )

    return output_schema, run_kernel


def _to_numpy(table: pa.Table) -> Columns:
    columns = {}
    for name, column in zip(table.column_names, table.columns):
        if pa.types.is_list(column.type) and pa.types.is_floating(
            column.type.value_type
        ):
            columns[name] = (
                column.combine_chunks().flatten().to_numpy().reshape(len(table), -1)
            )
        else:
            columns[name] = column.to_numpy()
    return columns


def _to_arrow(columns: dict, arrow_schema: pa.Schema) -> pa.Table:
    row_count = next(
        (len(value) for value in columns.values() if isinstance(value, np.ndarray)), 1
    )

    def convert_column(field: pa.Field) -> pa.Array:
        value = columns.get(field.name)
        if not isinstance(value, np.ndarray):
            return pa.repeat(pa.scalar(value, field.type), row_count)
        if value.ndim == 2:
            return pa.FixedSizeListArray.from_arrays(
                value.ravel(), value.shape[1]
            ).cast(field.type)
        return pa.array(value, field.type)

    return pa.Table.from_arrays(
        [convert_column(field) for field in arrow_schema], schema=arrow_schema
    )
