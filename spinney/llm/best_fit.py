"""Best-fit sequence packing that splits only documents longer than the sequence length.

Spark builds a histogram of piece lengths, ``bin_packing`` computes a plan from it, and each piece looks up
its placement by rank. Ranking uses range partitioning, so even heavily skewed lengths span partitions.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from spinney.limits import require_positive
from spinney.llm.batches import (
    batch_to_columns,
    map_batches,
    map_chunks,
    ranges,
    share,
    values,
)
from spinney.llm.bin_packing import BinPlacement, plan_bins
from spinney.llm.corpus import deduplicate_by_id
from spinney.llm.sorted_scans import with_rank
from spinney.llm.tokens import Encoder
from spinney.scratch import materialize

SEQUENCE_LENGTH = 1024
EOS_TOKEN_ID = 2
PIECE_KEY = ["doc_id", "piece"]
PLACEMENT_FIELDS = {"sequence_id": "bigint", "offset": "bigint", "fixed": "boolean"}


def split_documents(
    docs: DataFrame,
    encoder: Encoder,
    capacity: int = SEQUENCE_LENGTH,
    eos_token_id: int = EOS_TOKEN_ID,
) -> DataFrame:
    """Tokenize each document, append ``eos_token_id`` and split it into pieces of up to ``capacity`` tokens.

    Output rows have ``doc_id``, a zero-based ``piece`` index, ``start``, ``length`` and the token ``ids``
    as little-endian 32-bit integers. Documents are split from the end, so only the first piece can be
    shorter than ``capacity``. Null or empty text yields just the EOS token, and text is never truncated.
    Input rows are deduplicated with ``deduplicate_by_id``, and other columns are ignored.
    """
    require_positive("capacity", capacity)
    broadcast_encoder = share(docs.sparkSession, encoder)

    def tokenize_and_split(chunk: pa.RecordBatch) -> dict:
        ids, counts = broadcast_encoder.value.encode(chunk["text"])
        ids = np.insert(ids, np.cumsum(counts), eos_token_id).astype("<u4", copy=False)
        num_full, remainder = np.divmod(counts.astype(np.int64), capacity)
        row = np.repeat(np.arange(len(chunk)), num_full + 1)
        piece = ranges(0, num_full + 1)
        end = remainder[row] + 1 + capacity * piece
        length = np.minimum(end, capacity)
        offsets = pa.py_buffer(
            (ids.itemsize * np.append(0, np.cumsum(length))).astype(np.int32)
        )
        return {
            "doc_id": chunk["doc_id"].take(row),
            "piece": piece,
            "start": end - length,
            "length": length,
            "ids": pa.Array.from_buffers(
                pa.binary(), len(row), [None, offsets, pa.py_buffer(ids)]
            ),
        }

    texts = deduplicate_by_id(
        docs.selectExpr(
            "bigint(doc_id) AS doc_id", "coalesce(string(text), '') AS text"
        )
    )
    schema = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
    return map_chunks(
        texts.selectExpr("doc_id", "make_valid_utf8(text) AS text"),
        tokenize_and_split,
        schema,
    )


def pack_best_fit(pieces: DataFrame, capacity: int = SEQUENCE_LENGTH) -> DataFrame:
    """Assign each piece from ``split_documents`` a ``sequence_id`` and ``offset``, contiguously from 0.

    A sequence is ``fixed`` if it provably belongs to some packing with the fewest sequences. Pieces of
    equal length are placed in ``doc_id``, ``piece`` order. Input columns are preserved unless they share
    a name with a new column, in which case they are replaced. Empty input yields no sequences.
    """
    pieces = materialize(pieces.drop(*PLACEMENT_FIELDS))
    placements = sorted(plan_bins(_length_counts(pieces, capacity)))
    plan = BinPlacement(
        *np.array(placements, np.int64).reshape(-1, len(BinPlacement._fields)).T
    )
    broadcast_plan = share(
        pieces.sparkSession, (plan, np.cumsum(plan.bins * plan.each))
    )

    def assign_sequences(batch: pa.RecordBatch) -> dict:
        (plan, end_ranks), rank = broadcast_plan.value, values(batch, "rank")
        plan_index = np.searchsorted(end_ranks, rank, side="right")
        placement = BinPlacement(*(column[plan_index] for column in plan))
        bin_index, slot = np.divmod(
            rank - end_ranks[plan_index] + placement.bins * placement.each,
            placement.each,
        )
        new_columns = (
            placement.first + bin_index,
            placement.offset + slot * placement.length,
            placement.fixed > 0,
        )
        return batch_to_columns(batch) | dict(zip(PLACEMENT_FIELDS, new_columns))

    ranked = with_rank(
        pieces.select("length", *PIECE_KEY), ["length", *PIECE_KEY], "rank"
    )
    schema = ", ".join(
        ["doc_id bigint, piece int", *map(" ".join, PLACEMENT_FIELDS.items())]
    )
    return pieces.join(
        map_batches(ranked, assign_sequences, schema).hint("shuffle_hash"), PIECE_KEY
    )


def _length_counts(pieces: DataFrame, capacity: int) -> np.ndarray:
    counts = np.zeros(capacity + 1, np.int64)
    for length, count in pieces.groupBy("length").count().head(capacity + 1):
        if length is None or not 0 < length <= capacity:
            raise ValueError(
                f"every length must lie between 1 and {capacity}, not {length}"
            )
        counts[length] = count
    return counts
