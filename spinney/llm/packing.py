"""Pack documents into training sequences with shortest-pack-first histogram packing (Krell et al., 2021).

The plan is computed from the histogram of segment lengths, whose size depends only on the capacity. Each
segment then looks up its assignment by rank, so a task only needs the segments in its own partition.
"""

import heapq
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr, make_valid_utf8

from spinney.limits import require_positive
from spinney.llm.batches import (
    batch_to_columns,
    map_batches,
    map_chunks,
    ranges,
    share,
    values,
)
from spinney.llm.corpus import deduplicate_by_id
from spinney.llm.sorted_scans import with_rank
from spinney.llm.tokens import Encoder
from spinney.scratch import materialize

SEQUENCE_LENGTH = 4096
EOS_TOKEN_ID = 2
ID_BYTES = 4
# Large chunks amortize the cost of lookups in the encoder's word cache.
ENCODING_CHUNK_BYTES = 8 << 20


class PackingStep(NamedTuple):
    """Starting at ``rank``, assigns ``each`` segments to every sequence from ``sequence`` onward, at ``offset``."""

    rank: int
    sequence: int
    offset: int
    each: int


def tokenize_and_split(
    docs: DataFrame,
    encoder: Encoder,
    capacity: int = SEQUENCE_LENGTH,
    eos_id: int = EOS_TOKEN_ID,
) -> DataFrame:
    """Tokenize each document, append ``eos_id`` and split it into segments of at most ``capacity`` tokens.

    Each segment has ``doc_id``, ``start``, ``length``, its document's ``doc_tokens``, and its ``ids`` as
    little-endian 32-bit integers. Null or empty text yields only the EOS token. Rows are deduplicated
    with ``deduplicate_by_id``, and other columns are ignored.
    """
    require_positive("capacity", capacity)
    shared_encoder = share(docs.sparkSession, encoder)

    def tokenize_chunk(chunk: pa.RecordBatch) -> dict:
        ids, counts = shared_encoder.value.encode(chunk["text"])
        ids = np.insert(ids, np.cumsum(counts), eos_id).astype("<u4", copy=False)
        doc_tokens = counts + 1
        segment_counts = -(-doc_tokens // capacity)
        doc_index = np.repeat(np.arange(len(chunk)), segment_counts)
        start = capacity * ranges(0, segment_counts)
        length = np.minimum(doc_tokens[doc_index] - start, capacity)
        offsets = pa.py_buffer((ID_BYTES * np.cumsum([0, *length])).astype(np.int32))
        return {
            "doc_id": chunk["doc_id"].take(doc_index),
            "start": start,
            "length": length,
            "ids": pa.Array.from_buffers(
                pa.binary(), len(doc_index), [None, offsets, pa.py_buffer(ids)]
            ),
            "doc_tokens": doc_tokens[doc_index],
        }

    texts = deduplicate_by_id(
        docs.selectExpr(
            "bigint(doc_id) AS doc_id", "coalesce(string(text), '') AS text"
        )
    )
    schema = "doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint"
    return map_chunks(
        texts.withColumn("text", make_valid_utf8("text")),
        tokenize_chunk,
        schema,
        ENCODING_CHUNK_BYTES,
    )


def plan_packs(histogram: Mapping[int, int], capacity: int) -> list[PackingStep]:
    """Build a plan that assigns segments, longest first, to the shortest packs that have room.

    Packs with the same pattern of lengths share one heap entry with a count, and have consecutive
    sequence IDs. Each length adds at most three patterns, regardless of its segment count.
    """
    if not all(0 < length <= capacity for length in histogram):
        raise ValueError(f"every length must lie between 1 and {capacity}")
    patterns = []
    steps = []
    num_assigned = 0
    num_sequences = 0
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining:
            if patterns and patterns[0][0] + length <= capacity:
                (pack_length, first_sequence, num_packs), per_pack = (
                    heapq.heappop(patterns),
                    1,
                )
                if num_packs > remaining:
                    heapq.heappush(
                        patterns,
                        (
                            pack_length,
                            first_sequence + remaining,
                            num_packs - remaining,
                        ),
                    )
                    num_packs = remaining
            else:
                per_pack = min(capacity // length, remaining)
                pack_length = 0
                first_sequence = num_sequences
                num_packs = remaining // per_pack
                num_sequences += num_packs
            steps.append(
                PackingStep(num_assigned, first_sequence, pack_length, per_pack)
            )
            heapq.heappush(
                patterns, (pack_length + per_pack * length, first_sequence, num_packs)
            )
            num_assigned = num_assigned + per_pack * num_packs
            remaining = remaining - per_pack * num_packs
    return steps


def pack_pieces(segments: DataFrame, capacity: int = SEQUENCE_LENGTH) -> DataFrame:
    """Assign each segment from ``tokenize_and_split`` a ``sequence_id`` and ``offset``, contiguous from 0.

    Segments of equal length are assigned in ``doc_id`` and ``start`` order. Other columns are
    preserved, and empty input produces no sequences.
    """
    segments = materialize(segments.drop("sequence_id", "offset"))
    steps = plan_packs(
        dict(segments.groupBy("length").count().head(capacity + 1)), capacity
    )
    plan = segments.sparkSession.sparkContext.broadcast(
        np.array(steps, np.int64).T.copy()
    )

    def assign_positions(batch: pa.RecordBatch) -> dict:
        rank = values(batch, "rank")
        step = PackingStep(
            *plan.value[:, np.searchsorted(plan.value[0], rank, side="right") - 1]
        )
        pack_index, slot = np.divmod(rank - step.rank, step.each)
        offset = step.offset + slot * values(batch, "length")
        return batch_to_columns(batch) | {
            "sequence_id": step.sequence + pack_index,
            "offset": offset,
        }

    segment_key = ["doc_id", "start"]
    ranked = with_rank(
        segments.select(*segment_key, "length"), [desc("length"), *segment_key], "rank"
    )
    assignments = map_batches(
        ranked,
        assign_positions,
        "doc_id bigint, start bigint, sequence_id bigint, offset bigint",
    )
    return segments.join(assignments.hint("shuffle_hash"), segment_key)


def build_sequences(
    packed: DataFrame, capacity: int = SEQUENCE_LENGTH, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence with its padded ``ids`` and its segments' ``doc_ids`` and ``lengths``."""
    parts = expr(
        "sort_array(collect_list(struct(offset, doc_id, length, ids))) AS parts"
    )
    concatenated_ids = (
        "aggregate(parts.ids, binary(''), (before, ids) -> concat(before, ids))"
    )
    padding = pad_id.to_bytes(ID_BYTES, "little").hex()
    return (
        packed.groupBy("sequence_id")
        .agg(parts)
        .selectExpr(
            "sequence_id",
            f"rpad({concatenated_ids}, {ID_BYTES * capacity}, X'{padding}') AS ids",
            "parts.doc_id AS doc_ids",
            "parts.length AS lengths",
        )
    )
