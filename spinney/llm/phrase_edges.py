"""Task-local weighted edges of a word-level de Bruijn graph, and their serialization into blocks for shuffling.

An edge is an n-gram, stored as a row of ``order`` words. The shorter n-grams at the end of a text segment are
also stored, padded with ``END``. They account for flow that terminates at a node instead of leaving it.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from xxhash import xxh3_64_intdigest

from spinney.llm.characters import GOLDEN_RATIO_MULTIPLIER, SPACE
from spinney.llm.text_buffers import (
    build_byte_mask,
    split_words,
    to_text_buffer,
    from_text_buffer,
)

# Byte masks for segment delimiters, which phrases never cross, and for word characters.
STOP = build_byte_mask(rb"[.,;:!?\n-\r]")
IN_WORD = build_byte_mask(rb"[^.,;:!?\t-\r ]")
# Words are stored with a trailing space. The empty word has ID 0 and pads the end of a segment.
END, END_WORD = 0, b" "


class Edges(NamedTuple):
    """Distinct ``rows`` of indices into ``words``, with their occurrence counts as ``weights``."""

    words: pa.Array
    rows: np.ndarray
    weights: np.ndarray

    @classmethod
    def of_texts(cls, texts: pa.Array, order: int) -> "Edges":
        """Count the n-grams that start at each word in ``texts``."""
        (raw, offsets), (encoded, starts) = to_text_buffer(texts), split_words(
            texts, IN_WORD
        )
        segment_ids = np.searchsorted(
            np.union1d(np.flatnonzero(STOP[raw]), offsets), starts, side="right"
        )
        ids = encoded.indices.to_numpy() + 1
        rows = np.full((order, len(starts)), END, np.int32)
        for shift, column in enumerate(rows):
            shifted = ids[shift:]
            column[: len(shifted)] = np.where(
                segment_ids[shift:] == segment_ids[: len(shifted)], shifted, END
            )
        vocabulary = pa.concat_arrays([pa.array([b""]), encoded.dictionary])
        words = pc.binary_join_element_wise(vocabulary, b"", END_WORD)
        return cls(
            words,
            *_sum_weights_by_row(rows.T, np.ones(len(starts), np.int64), len(words))
        )

    @classmethod
    def of_parcels(
        cls, blocks: Iterable[bytes], sizes: Iterable[int], order: int
    ) -> "Edges":
        """Deserialize edge blocks and sum the weights of duplicate rows."""
        decompressed = zip(map(zstandard.ZstdDecompressor().decompress, blocks), sizes)
        weights, texts = zip(
            *((data[: 8 * size], data[8 * size :]) for data, size in decompressed)
        )
        raw = np.frombuffer(b"".join([END_WORD, *texts]), np.uint8)
        encoded = from_text_buffer(
            raw, np.append(0, np.flatnonzero(raw == SPACE) + 1)
        ).dictionary_encode()
        rows = encoded.indices.to_numpy()[1:].reshape(-1, order)
        words = encoded.dictionary.cast(pa.binary())
        return cls(
            words,
            *_sum_weights_by_row(
                rows, np.frombuffer(b"".join(weights), np.int64), len(words)
            )
        )

    def parcels(
        self, depth: int, num_partitions: int, seed: int
    ) -> Iterator[tuple[int, int, bytes]]:
        """Hash-partition rows by their first ``depth`` words and yield (partition ID, row count, compressed block)."""
        word_hashes = np.array(
            [xxh3_64_intdigest(word, seed) for word in self.words.to_pylist()],
            np.uint64,
        )
        prefix_hashes = np.zeros(len(self.rows), np.uint64)
        for column in self.rows.T[:depth]:
            prefix_hashes = (
                prefix_hashes ^ prefix_hashes >> 29 ^ word_hashes.take(column)
            ) * GOLDEN_RATIO_MULTIPLIER
        partition_ids = ((prefix_hashes >> 24) % np.uint64(num_partitions)).astype(
            np.min_scalar_type(num_partitions)
        )
        sort_order = np.argsort(partition_ids, kind="stable")
        (raw, offsets), weights = (
            self._spelt(self.rows[sort_order]),
            self.weights[sort_order],
        )
        compress = zstandard.ZstdCompressor(level=1).compress
        for partition_id, start, size in zip(
            *np.unique(partition_ids[sort_order], return_index=True, return_counts=True)
        ):
            text = raw[offsets[start] : offsets[start + size]]
            yield int(partition_id), int(size), compress(
                weights[start : start + size].tobytes() + text.tobytes()
            )

    def flows(self) -> "Edges":
        """Return the source nodes, each weighted by its outgoing edges plus the segments that end at it."""
        return Edges(
            self.words,
            *_sum_weights_by_row(self.rows[:, :-1], self.weights, len(self.words))
        )

    def phrases(self, min_count: int) -> tuple[np.ndarray, np.ndarray]:
        """Return unpadded n-grams that occur at least ``min_count`` times as space-separated UTF-8, with counts."""
        mask = (self.weights >= min_count) & (self.rows[:, -1] != END)
        texts = from_text_buffer(*self._spelt(self.rows[mask])).cast(pa.large_binary())
        return (
            pc.binary_slice(texts, 0, -1).to_numpy(zero_copy_only=False),
            self.weights[mask],
        )

    def _spelt(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        raw, offsets = to_text_buffer(
            self.words.cast(pa.large_binary()).take(rows.ravel())
        )
        return raw, offsets[:: rows.shape[1]]


def _sum_weights_by_row(
    rows: np.ndarray, weights: np.ndarray, vocab_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return distinct rows and their summed weights. Rows map to integer codes, compacted to avoid overflow."""

    def compact_codes(codes: np.ndarray) -> tuple[np.ndarray, int]:
        encoded = pa.array(codes).dictionary_encode()
        return encoded.indices.to_numpy().astype(np.int64), len(encoded.dictionary)

    codes, upper_bound = np.zeros(len(rows), np.int64), 1
    for column in rows.T:
        if upper_bound * vocab_size >= 2**63:
            codes, upper_bound = compact_codes(codes)
        codes, upper_bound = codes * vocab_size + column, upper_bound * vocab_size
    codes, upper_bound = compact_codes(codes)
    unique_indices = np.empty(upper_bound, np.int64)
    sums = np.zeros(upper_bound, np.int64)
    unique_indices[codes] = np.arange(len(rows))
    np.add.at(sums, codes, weights)
    return rows[unique_indices], sums
