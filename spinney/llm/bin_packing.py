"""Bin packing on a histogram of lengths: dominance reduction (Martello and Toth, 1990), then best fit.

``counts[length]`` is the number of pieces of each length, from 0 to the capacity. Identical bins are
processed together, so the running time depends only on the capacity, not on the number of pieces.
"""

from collections import deque
from typing import NamedTuple

import numpy as np

Pattern = tuple[int, ...]


class BinPlacement(NamedTuple):
    """Placement of equal-length pieces in ``bins`` consecutive bins, starting at bin index ``first``.

    Every bin receives ``each`` pieces of the given ``length``, starting at ``offset``. The bins are
    ``fixed`` if dominance reduction proved that they belong to some optimal packing.
    """

    length: int
    first: int
    bins: int
    each: int
    offset: int
    fixed: bool


def plan_bins(counts: np.ndarray) -> list[BinPlacement]:
    """Build a packing plan with the fixed bins first, then pack the remaining pieces by best fit."""
    patterns, remaining_counts = reduce_instance(counts)
    placements, first_bin = [], 0
    for pattern, num_bins in patterns:
        offsets = np.cumsum([0, *pattern]).tolist()
        placements += [
            BinPlacement(length, first_bin, num_bins, 1, offset, True)
            for length, offset in zip(pattern, offsets)
        ]
        first_bin += num_bins
    return placements + best_fit_decreasing(remaining_counts, first_bin)


def reduce_instance(counts: np.ndarray) -> tuple[list[tuple[Pattern, int]], np.ndarray]:
    """Fix dominating bins until none remain. Return (pattern, bin count) pairs and the remaining histogram.

    Removing pieces only eliminates alternatives, so a pattern dominates for as long as it can be filled.
    """
    counts = counts.copy()
    fixed = []
    prev_num_fixed = None
    while prev_num_fixed != len(fixed):
        prev_num_fixed = len(fixed)
        for length in np.flatnonzero(counts)[::-1].tolist():
            while counts[length] and (pattern := find_dominating_bin(counts, length)):
                lengths, multiplicities = np.unique(pattern, return_counts=True)
                num_bins = int((counts[lengths] // multiplicities).min())
                counts[lengths] -= num_bins * multiplicities
                fixed.append((pattern, num_bins))
    return fixed, counts


def find_dominating_bin(counts: np.ndarray, length: int) -> Pattern | None:
    """Find a dominating bin of up to three pieces among those with a piece of ``length``, or return None.

    Bin A dominates bin B if B's pieces can be partitioned into subsets that each fit within a distinct
    piece of A. Swapping them then turns any packing that uses B into an equally good one that uses A.
    """
    free_space = len(counts) - 1 - length
    available = counts[: free_space + 1] - (np.arange(free_space + 1) == length)
    # The checks below involve at most three pieces, so three copies of each length are enough.
    candidates = np.repeat(np.arange(free_space + 1), np.minimum(available, 3))
    if not len(candidates):
        return (length,)
    longest = int(candidates[-1])
    if (
        longest == free_space
        or len(candidates) == 1
        or candidates[:2].sum() > free_space
    ):
        return length, longest
    if len(candidates) > 2 and candidates[:3].sum() <= free_space:
        return None

    # At most two more pieces fit. Pair each candidate with the longest earlier one that still fits.
    pair_index = (
        np.minimum(
            np.searchsorted(candidates, free_space - candidates, side="right"),
            np.arange(len(candidates)),
        )
        - 1
    )
    if longest >= (candidates + candidates[pair_index])[pair_index >= 0].max():
        return length, longest
    if pair_index[-1] == pair_index.max():
        return length, longest, int(candidates[pair_index[-1]])
    return None


def best_fit_decreasing(counts: np.ndarray, next_bin: int = 0) -> list[BinPlacement]:
    """Place each piece, longest first, in the fullest bin that fits it, opening a new bin if none does."""
    capacity, placements = len(counts) - 1, []
    # Ranges of bins as (first bin, bin count), indexed by free space.
    open_bins = [deque() for _ in counts]
    for length in np.flatnonzero(counts)[::-1].tolist():
        remaining = int(counts[length])
        free_space = length
        while remaining:
            while free_space < capacity and not open_bins[free_space]:
                free_space += 1
            per_bin = min(free_space // length, remaining)
            if free_space == capacity:
                first_bin = next_bin
                num_bins = remaining // per_bin
                next_bin += num_bins
            else:
                first_bin, available = open_bins[free_space].popleft()
                num_bins = min(available, remaining // per_bin)
                if num_bins < available:
                    open_bins[free_space].appendleft(
                        (first_bin + num_bins, available - num_bins)
                    )
            placements.append(
                BinPlacement(
                    length, first_bin, num_bins, per_bin, capacity - free_space, False
                )
            )
            open_bins[free_space - per_bin * length].append((first_bin, num_bins))
            remaining -= num_bins * per_bin
    return placements
