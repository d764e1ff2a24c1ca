"""Cross-polytope locality-sensitive hashing (LSH) of unit vectors, with multiprobe (Andoni et al., 2015)."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

# Three rounds of random sign flips and a Hadamard transform are enough to approximate a random rotation.
ROTATION_ROUNDS = 3
# Approximate number of buckets, across all vectors, per batch when computing probe sequences.
PROBE_BATCH_SIZE = 1 << 16


def hadamard_transform(columns: np.ndarray) -> np.ndarray:
    """Apply the fast Walsh-Hadamard transform along the first axis, whose length must be a power of two."""
    shape, num_blocks = columns.shape, 1
    while num_blocks < shape[0]:
        low, high = columns.reshape(num_blocks, 2, -1).swapaxes(0, 1)
        columns = np.stack([low + high, low - high], axis=1)
        num_blocks = 2 * num_blocks
    return columns.reshape(shape)


@dataclass(frozen=True)
class CrossPolytopeLSH:
    """LSH with ``tables`` hash tables of 2**``bits`` buckets, for unit vectors of dimension ``axes``.

    ``axes`` must be a power of two. Each hash function rotates a vector and returns the nearest
    cross-polytope vertex (a signed axis). A table concatenates enough hash functions to fill its bits,
    and the last may use fewer dimensions. Bucket IDs are unique across tables.
    """

    axes: int
    bits: int
    tables: int
    seed: int

    @property
    def size(self) -> int:
        """The total number of buckets across all tables."""
        return self.tables << self.bits

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's bucket ID in every table."""
        bucket_ids = np.arange(self.tables)
        for similarities in self._nearness(vectors):
            bucket_ids = bucket_ids * similarities.shape[2] + similarities.argmax(
                axis=2
            )
        return bucket_ids

    def probes(self, vectors: np.ndarray, num_probes: int) -> np.ndarray:
        """Return the ``num_probes`` buckets most likely to contain each vector's neighbours, best first.

        A bucket's cost is the sum of the similarity gaps between its vertices and the vector's nearest ones.
        """
        step = max(1, PROBE_BATCH_SIZE // max(num_probes, self.tables))
        return np.vstack(
            [
                self._probes(vectors[i : i + step], num_probes)
                for i in range(0, len(vectors), step)
            ]
        )

    def _probes(self, vectors: np.ndarray, num_probes: int) -> np.ndarray:
        """Select probes from a limited number of candidates per table.

        Vectors that exhaust a table's candidates are retried with a higher limit.
        """
        probes, pending = np.empty(
            (len(vectors), min(num_probes, self.size)), np.int64
        ), np.arange(len(vectors))
        table_limit = 3 * (num_probes // self.tables + 1)
        while len(pending):
            costs, bucket_ids = self._offers(
                vectors[pending], min(table_limit, num_probes)
            )
            candidates = (
                array.reshape(len(pending), -1) for array in (costs, bucket_ids)
            )
            selected_costs, probes[pending] = _select_lowest_cost(
                *candidates, num_probes
            )
            if table_limit >= min(num_probes, 1 << self.bits):
                break
            pending, table_limit = (
                pending[costs[..., -1].min(axis=1) <= selected_costs[:, -1]],
                3 * table_limit,
            )
        return probes

    def _offers(self, vectors: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the costs and IDs of each vector's ``k`` lowest-cost buckets in every table."""
        costs = np.zeros((len(vectors), self.tables, 1), np.float32)
        ids = np.broadcast_to(np.arange(self.tables)[:, None], costs.shape)
        for similarities in self._nearness(vectors):
            num_vertices = similarities.shape[2]
            gaps = similarities.max(axis=2, keepdims=True) - similarities
            gaps, vertices = _select_lowest_cost(
                gaps, np.broadcast_to(np.arange(num_vertices), gaps.shape), k
            )
            # Prune pairs outside the top k: at least a * b pairs cost no more than the pair ranked (a, b).
            min_ranks = np.outer(
                np.arange(costs.shape[2]) + 1, np.arange(gaps.shape[2]) + 1
            )
            i, j = np.nonzero(min_ranks <= k)
            pair_costs = costs[..., i] + gaps[..., j]
            pair_ids = ids[..., i] * num_vertices + vertices[..., j]
            costs, ids = _select_lowest_cost(pair_costs, pair_ids, k)
        return costs, ids

    def _nearness(self, vectors: np.ndarray) -> Iterator[np.ndarray]:
        """Yield each hash function's inner products, indexed by (vector, table, vertex)."""
        rng = np.random.default_rng(self.seed)
        bits_per_hash = self.axes.bit_length()
        for remaining_bits in range(self.bits, 0, -bits_per_hash):
            rotated = vectors.T[:, None, :].astype(np.float32)
            for _ in range(ROTATION_ROUNDS):
                rotated = hadamard_transform(
                    rotated
                    * rng.choice(np.float32([-1, 1]), (self.axes, self.tables, 1))
                )
            projections = rotated[: 1 << min(remaining_bits, bits_per_hash) - 1].T
            yield np.concatenate([projections, -projections], axis=2)


def _select_lowest_cost(
    costs: np.ndarray, ids: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(costs, axis=-1, kind="stable")[..., :k]
    return np.take_along_axis(costs, order, -1), np.take_along_axis(ids, order, -1)
