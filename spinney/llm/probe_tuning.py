"""Tune the number of LSH tables, bits and probes on a sample of queries with known nearest neighbors.

Each extra table stores a copy of every vector, but lets a query reach the target recall with fewer probes.
More bits mean fewer candidates per probe, but require more probes. The optimal index thus grows with the workload.
"""

import math
from dataclasses import dataclass, replace
from functools import cache
from typing import NamedTuple

import numpy as np

from spinney.llm.cross_polytope import CrossPolytopeLSH

# Shuffling one vector to a bucket is assumed to cost as much as scoring this many pairs.
PAIRS_PER_ROW = 128


class ProbeConfig(NamedTuple):
    """An LSH configuration, the ``probes`` it needs, and the pairs scored per query as a ``share`` of the index."""

    hashing: CrossPolytopeLSH
    probes: int
    share: float

    def cost(self, num_vectors: int, num_queries: int) -> float:
        """Estimate the total search cost, measured in scored pairs."""
        shuffled_rows = num_vectors * self.hashing.tables + num_queries * self.probes
        return PAIRS_PER_ROW * shuffled_rows + self.share * num_vectors * num_queries


@dataclass(frozen=True)
class TuningSample:
    """Unit vectors: ``queries``, true ``neighbors`` (query index in ``owner``) and an index sample (``others``)."""

    queries: np.ndarray
    neighbors: np.ndarray
    owner: np.ndarray
    others: np.ndarray

    def probing(self, lsh: CrossPolytopeLSH, recall: float) -> ProbeConfig:
        """Find the minimum probe count, at least one per table, at which ``lsh`` reaches the target recall."""
        neighbor_buckets = lsh.buckets(self.neighbors)
        required_hits = math.ceil(recall * len(self.neighbors))
        max_probes, hit_ranks = lsh.tables, []
        while len(hit_ranks) < required_hits:
            max_probes *= 4
            probe_sequences = lsh.probes(self.queries, max_probes)
            hit_ranks = []
            for query_index, probe_sequence in enumerate(probe_sequences):
                hits = (
                    neighbor_buckets[self.owner == query_index][
                        :, probe_sequence >> lsh.bits
                    ]
                    == probe_sequence
                )
                hit_ranks += hits.argmax(axis=1)[hits.any(axis=1)].tolist()
        num_probes = max(sorted(hit_ranks)[required_hits - 1] + 1, lsh.tables)
        index_buckets = np.sort(lsh.buckets(self.others), axis=None)
        probed_buckets = probe_sequences[:, :num_probes]
        pair_counts = np.searchsorted(
            index_buckets, probed_buckets, side="right"
        ) - np.searchsorted(index_buckets, probed_buckets)
        return ProbeConfig(
            lsh, num_probes, pair_counts.sum() / len(self.queries) / len(self.others)
        )

    def cheapest(
        self, lsh: CrossPolytopeLSH, recall: float, num_vectors: int, num_queries: int
    ) -> ProbeConfig:
        """Greedily double the table or bucket count of ``lsh`` until the search cost stops decreasing."""
        evaluate = cache(lambda candidate: self.probing(candidate, recall))
        while True:
            candidates = [lsh, replace(lsh, bits=lsh.bits + 1)]
            doubled = replace(lsh, tables=2 * lsh.tables)
            if ProbeConfig(doubled, 0, 0).cost(num_vectors, num_queries) < evaluate(
                lsh
            ).cost(num_vectors, num_queries):
                candidates.append(doubled)
            best = min(
                map(evaluate, candidates),
                key=lambda config: config.cost(num_vectors, num_queries),
            )
            if best.hashing == lsh:
                return best
            lsh = best.hashing
