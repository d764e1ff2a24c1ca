"""Helpers for processing Arrow batches in Python with bounded memory per task.

A kernel takes a record batch and returns a dict of columns keyed by the output schema's field names.
"""

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Kernel = Callable[[pa.RecordBatch], dict]
Batches = Iterator[pa.RecordBatch]

# Bytes of text per chunk, chosen so that the working arrays stay in the CPU cache.
CHUNK_BYTES = 1 << 20


class _PickleByValue:
    def __init__(self, model: object):
        self.pickled = cloudpickle.dumps(model)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self.pickled,)


def share(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a bounded-size model with its code, so executors do not need that code installed."""
    return spark.sparkContext.broadcast(_PickleByValue(model))


def to_arrow_output_schema(schema: str | StructType) -> pa.Schema:
    """Convert a Spark schema or DDL string to the Arrow schema required for task output."""
    return to_arrow_schema(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )


def values(batch: pa.RecordBatch, name: str) -> np.ndarray:
    """Return the named column as a NumPy array."""
    return batch[name].to_numpy(zero_copy_only=False)


def batch_to_columns(batch: pa.RecordBatch) -> dict:
    """Convert a batch to a dict of columns, the format that kernels return."""
    return dict(zip(batch.column_names, batch.columns))


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + size)`` into one array."""
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split a sequence into slices whose total size, excluding the last element, is below ``limit``."""
    chunk_ids = (np.cumsum(sizes) - sizes) // limit
    bounds = [*np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist(), len(sizes)]
    return (slice(start, stop) for start, stop in pairwise(bounds))


def group_start_mask(batch: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    """Return a mask of the first row and every row whose keys differ from the previous row's."""
    is_start = np.arange(len(batch)) == 0
    for column in (values(batch, key) for key in keys):
        is_start[1:] |= column[1:] != column[:-1]
    return is_start


def group_slices(batch: pa.RecordBatch, key: str) -> Iterator[slice]:
    """Return one slice per group. The batch must be sorted by ``key``."""
    bounds = [*np.flatnonzero(group_start_mask(batch, [key])).tolist(), len(batch)]
    return (slice(start, stop) for start, stop in pairwise(bounds))


def map_batches(
    df: DataFrame,
    kernel: Kernel,
    schema: str,
    rebatch: Callable[[Batches], Batches] = iter,
) -> DataFrame:
    """Apply the kernel to each partition's non-empty batches after passing them through ``rebatch``."""
    arrow_schema = to_arrow_output_schema(schema)

    def process_partition(batches: Batches) -> Batches:
        for batch in rebatch(filter(len, batches)):
            yield pa.record_batch(kernel(batch), schema=arrow_schema)

    return df.mapInArrow(process_partition, schema)


def map_chunks(
    df: DataFrame, kernel: Kernel, schema: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Apply the kernel to chunks of about ``chunk_bytes`` of ``text``, without splitting any row."""

    def split_batches(batches: Batches) -> Batches:
        for batch in batches:
            for row_slice in slice_by_size(
                pc.binary_length(batch["text"]).to_numpy(), chunk_bytes
            ):
                yield batch[row_slice]

    return map_batches(df, kernel, schema, split_batches)


def map_texts(
    df: DataFrame, func: Callable[..., Iterable[tuple]], schema: str
) -> DataFrame:
    """Call ``func`` with each row's values and emit the tuples it yields. Requires a ``text`` column."""
    names = to_arrow_output_schema(schema).names

    def kernel(chunk: pa.RecordBatch) -> dict:
        rows = zip(*(values(chunk, name) for name in chunk.column_names))
        results = [result for row in rows for result in func(*row)]
        return {name: [result[i] for result in results] for i, name in enumerate(names)}

    return map_chunks(df, kernel, schema)


def map_groups(
    df: DataFrame, key: str, kernel: Kernel, schema: str, order: Sequence[str] = ()
) -> DataFrame:
    """Apply the kernel to sorted batches of complete groups. The caller must bound each group's size."""

    def align_to_groups(batches: Batches) -> Batches:
        pending = []
        for batch in batches:
            combined = pa.concat_batches([*pending, batch])
            last_group_start = np.flatnonzero(group_start_mask(combined, [key]))[-1]
            if last_group_start:
                yield combined[:last_group_start]
            pending = [combined[last_group_start:]]
        yield from pending

    return map_batches(
        df.repartition(key).sortWithinPartitions(key, *order),
        kernel,
        schema,
        align_to_groups,
    )
