"""Shuffle billions of small integer keys as arrays, since Spark's per-row overhead would dominate the cost.

Blocks of arrays are never split. Each block sends its distinct keys in one message per key range and gets
a result for each key. Even a hot key that accounts for a third of all rows is shuffled only once per block.
"""

import io
import math
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import monotonically_increasing_id

from spinney.limits import estimate_task_count, get_max_task_rows
from spinney.llm.batches import Batches, map_batches, map_chunks
from spinney.operators.grouping import (
    Columns,
    apply_per_cogroup,
    apply_per_group,
    repartition_by_group,
)
from spinney.scratch import (
    use_default_conf,
    drop_materialized,
    materialize_with_aggregate,
)

LookupFn = Callable[[Columns], np.ndarray]
Partitioner = Callable[[np.ndarray], np.ndarray]

BLOCK_SCHEMA = "size bigint, arrays binary"
BATCH_BYTES = 6 << 20
# By default, Parquet first checks page and row group sizes after 100 rows, regardless of row width.
WIDE_ROW_SETTINGS = {
    "spark.sql.execution.arrow.maxBytesPerBatch": BATCH_BYTES,
    "parquet.block.size": BATCH_BYTES,
    "parquet.page.size.row.check.min": 1,
}
# Keys sampled per range to estimate boundaries, and the cap on the range count. Past the cap, ranges get larger.
SAMPLE_PER_RANGE, MOST_RANGES = 16, 1 << 18


@dataclass(frozen=True)
class Packed:
    """A materialized table with one block of named arrays per row; ``size`` sums their first arrays' lengths."""

    blocks: DataFrame
    size: int

    @classmethod
    def of(
        cls,
        texts: DataFrame,
        kernel: Callable[[pa.RecordBatch], Columns],
        chunk_bytes: int,
    ) -> "Packed":
        """Build one block per chunk of a DataFrame with a ``text`` column."""

        def pack_chunk(chunk: pa.RecordBatch) -> dict:
            return {
                name: [value] for name, value in _serialize_block(kernel(chunk)).items()
            }

        blocks = map_chunks(texts, pack_chunk, BLOCK_SCHEMA, chunk_bytes)
        blocks_with_ids = blocks.withColumn("block", monotonically_increasing_id())
        return cls(*materialize_with_aggregate(blocks_with_ids, "sum(size)"))

    @property
    def ranges(self) -> int:
        """The number of key ranges needed for each to fit in a task and for every core to get several."""
        spark = self.blocks.sparkSession
        return min(
            max(
                math.ceil(self.size / get_max_task_rows(spark)),
                2 * estimate_task_count(spark),
            ),
            MOST_RANGES,
        )

    def by_hash(self) -> Partitioner:
        """Return a partitioner on the first key column, which must be a hash."""
        num_ranges = self.ranges
        return lambda keys: (keys[:, 0] >> 16) % num_ranges

    def bounds(self, question: LookupFn, num_columns: int) -> np.ndarray:
        """Return sorted boundaries that split the keys from ``question`` into roughly equal ranges."""
        sample_rate = SAMPLE_PER_RANGE * self.ranges / max(self.size, 1)

        def sample_keys(block: Columns) -> dict:
            keys = _unique_with_inverse(question(block))[0]
            return {
                "keys": [
                    keys[
                        np.random.default_rng(len(keys)).random(len(keys)) < sample_rate
                    ].tobytes()
                ]
            }

        sample = _deserialize_matrix(
            self.rows(sample_keys, "keys binary").toArrow()["keys"].to_pylist(),
            num_columns,
        )
        step = max(1, len(sample) // self.ranges)
        return sample[np.argsort(to_sort_keys(sample))[step::step]]

    def rows(self, kernel: Callable[[Columns], dict], schema: str) -> DataFrame:
        """Apply ``kernel`` to each block and return its output as regular DataFrame rows."""
        return map_batches(
            self.blocks,
            lambda row: kernel(_deserialize_block(row.to_pydict())),
            schema,
            _iter_single_row_batches,
        )

    def ask(
        self,
        question: LookupFn,
        route: Partitioner,
        answer: Callable[[np.ndarray], np.ndarray],
        update: Callable[[Columns, np.ndarray, np.ndarray], Columns],
    ) -> "Packed":
        """Run a key lookup across all blocks, return the updated table and drop this one.

        ``question`` extracts a key matrix from a block, and ``route`` assigns each key to a range. ``answer``
        returns an integer for every key in a range, where the same key may come from several blocks. ``update``
        receives the block, the result for each of its keys, and that key's count within the block.
        """

        def partition_keys(block: Columns) -> tuple[np.ndarray, ...]:
            keys, inverse = _unique_with_inverse(question(block))
            range_ids = route(keys)
            downcast_ids = range_ids.astype(
                np.min_scalar_type(range_ids.max(initial=0))
            )
            return keys, range_ids, np.argsort(downcast_ids, kind="stable"), inverse

        def build_requests(row: pa.RecordBatch) -> dict:
            keys, range_ids, order, _ = partition_keys(
                _deserialize_block(block_row := row.to_pydict())
            )
            sizes = np.bincount(range_ids)
            nonempty = np.flatnonzero(sizes)
            payloads = _serialize_row_groups(keys[order], sizes[nonempty])
            return {
                "range": nonempty,
                "block": block_row["block"] * len(nonempty),
                "size": sizes[nonempty],
                "keys": payloads,
            }

        def build_responses(messages: Columns) -> Columns:
            keys = _deserialize_matrix(
                messages["keys"], len(messages["keys"][0]) // messages["size"][0] // 8
            )
            return messages | {
                "answers": _serialize_row_groups(
                    answer(keys).astype(np.int64), messages["size"]
                )
            }

        def apply_responses(block_row: Columns, messages: Columns) -> Columns:
            block = _deserialize_block(block_row)
            keys, _, order, inverse = partition_keys(block)
            results = np.empty(len(keys), np.int64)
            results[order] = _deserialize_matrix(
                messages["answers"][np.argsort(messages["range"])], 1
            )[:, 0]
            return _serialize_block(
                update(block, results[inverse], np.bincount(inverse)[inverse])
            )

        blocks = self.blocks.filter("size > 0")
        requests = map_batches(
            blocks,
            build_requests,
            "range int, block bigint, size int, keys binary",
            _iter_single_row_batches,
        )
        responses = apply_per_group(
            requests,
            ["range"],
            build_responses,
            "block bigint, answers binary",
            self.size / 8,
        )
        # Add an empty response per block so that blocks with no lookup keys are also updated.
        responses = responses.union(blocks.selectExpr("-1", "block", "binary('')"))
        sides = (
            repartition_by_group(side, ["block"], self.size / 8)
            for side in (blocks, responses)
        )
        updated = Packed(
            *materialize_with_aggregate(
                apply_per_cogroup(*sides, ["block"], apply_responses, BLOCK_SCHEMA),
                "sum(size)",
            )
        )
        drop_materialized(self.blocks)
        return updated


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Limit Arrow batch and Parquet row group sizes to save memory, since blocks are processed one at a time."""
    with ExitStack() as stack:
        for name, value in WIDE_ROW_SETTINGS.items():
            stack.enter_context(use_default_conf(spark, name, value))
        yield


def to_sort_keys(keys: np.ndarray) -> np.ndarray:
    """Encode each row of non-negative integers as a byte string that preserves lexicographic order."""
    return np.ascontiguousarray(keys, ">i8").view(f"S{8 * keys.shape[1]}")[:, 0]


def occurs_twice(keys: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the keys that occur more than once."""
    inverse = _unique_with_inverse(keys)[1]
    return np.bincount(inverse)[inverse] > 1


def _unique_with_inverse(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct rows and each input row's index into them."""
    data = pa.py_buffer(np.ascontiguousarray(keys, np.int64).ravel())
    encoded = pa.Array.from_buffers(
        pa.binary(8 * keys.shape[1]), len(keys), [None, data]
    ).dictionary_encode()
    inverse = encoded.indices.to_numpy()
    unique_indices = np.empty(len(encoded.dictionary), np.int64)
    unique_indices[inverse] = np.arange(len(keys))
    return keys[unique_indices].astype(np.int64, copy=False), inverse


def _serialize_row_groups(rows: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    return np.array(
        [rows[start:stop].tobytes() for start, stop in pairwise([0, *sizes.cumsum()])],
        object,
    )


def _deserialize_matrix(
    payloads: list[bytes] | np.ndarray, num_columns: int
) -> np.ndarray:
    return np.frombuffer(b"".join(payloads), np.int64).reshape(-1, num_columns)


def _serialize_block(block: Columns) -> dict:
    np.savez(buffer := io.BytesIO(), **block)
    return {"size": len(next(iter(block.values()))), "arrays": buffer.getvalue()}


def _deserialize_block(row: dict) -> Columns:
    return dict(np.load(io.BytesIO(row["arrays"][0])))


def _iter_single_row_batches(batches: Batches) -> Batches:
    return (batch[row : row + 1] for batch in batches for row in range(len(batch)))
