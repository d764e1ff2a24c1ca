"""Suffix sorting over many sequences with the difference cover modulo 3, or DC3 (Kärkkäinen et al., 2006).

Both the sort of the sampled triples and the merge are range-partitioned across the cluster. A symbol keeps
its position (``place``) throughout the recursion: at each level, its successor is ``stride`` positions
ahead. Lexicographic names and ranks combine a partition ID with a local index, so they are not contiguous.
"""

import numpy as np

from spinney.llm.packed import Packed, to_sort_keys
from spinney.operators.grouping import Columns

# Padding value for symbols and ranks past the end of a sequence.
END_SENTINEL = 0
# Merge key columns: a suffix's phase (index mod 3), first two symbols, and ranks 0, 1 and 2 steps ahead.
PHASE, FIRST, SECOND, RANK, RANK_1, RANK_2 = range(6)
# Comparison columns for each pair of phases. Any two suffixes both reach sampled positions within two steps.
COMPARISON_KEYS = {
    (0, 0): [FIRST, RANK_1],
    (0, 1): [FIRST, RANK_1],
    (0, 2): [FIRST, SECOND, RANK_2],
}


def rank_suffixes(
    sequences: Packed, depth: int, symbol_col: str = "symbol", stride: int = 1
) -> Packed:
    """Add each suffix's global ``rank``, ordered by its first ``depth`` symbols.

    Each block holds complete sequences, concatenated, with a zero-based ``place`` and a positive ``symbol``
    per element. Suffixes that share their first ``depth`` symbols are adjacent, in arbitrary order.
    """
    if 3 * stride >= depth:
        return _rank_triples(sequences, symbol_col, stride, among=stride, name="rank")
    name_col = f"names_{stride}"
    named = _rank_triples(
        sequences, symbol_col, stride, among=3 * stride, name=name_col
    )
    return _merge_suffix_ranks(
        rank_suffixes(named, depth, name_col, 3 * stride),
        symbol_col,
        stride,
        spent=name_col,
    )


def _rank_triples(
    sequences: Packed, symbol_col: str, stride: int, among: int, name: str
) -> Packed:
    """Rank the triples at the positions sampled for stride ``among`` and store the ranks in ``name``."""

    def get_triples(block: Columns) -> np.ndarray:
        rows = _get_sample_indices(block, among)
        return np.column_stack(
            [_lookahead(block, symbol_col, rows, steps * stride) for steps in range(3)]
        )

    def route(keys: np.ndarray) -> np.ndarray:
        return np.searchsorted(bounds, to_sort_keys(keys))

    def rank_keys(keys: np.ndarray) -> np.ndarray:
        return (
            (route(keys[:1]) << 32)
            + 1
            + np.unique(to_sort_keys(keys), return_inverse=True)[1]
        )

    bounds = to_sort_keys(sequences.bounds(get_triples, 3))
    return sequences.ask(
        get_triples,
        route,
        rank_keys,
        lambda block, ranks, _: _with_column(block, name, among, ranks),
    )


def _merge_suffix_ranks(
    sequences: Packed, symbol_col: str, stride: int, spent: str
) -> Packed:
    """Rank all suffixes at a recursion level from the phase 1 and 2 ranks, and drop the ``spent`` column."""

    def get_merge_keys(block: Columns) -> np.ndarray:
        rows = _get_sample_indices(block, stride)
        lookaheads = [
            (symbol_col, 0),
            (symbol_col, 1),
            ("rank", 0),
            ("rank", 1),
            ("rank", 2),
        ]
        key_columns = (
            _lookahead(block, column, rows, steps * stride)
            for column, steps in lookaheads
        )
        return np.column_stack([block["place"][rows] // stride % 3, *key_columns])

    def route(keys: np.ndarray) -> np.ndarray:
        by_symbol, by_rank = (
            np.searchsorted(
                np.sort(to_sort_keys(bounds[:, columns])),
                to_sort_keys(keys[:, columns]),
            )
            for columns in (COMPARISON_KEYS[0, 1], [RANK])
        )
        return np.where(keys[:, PHASE] == 0, by_symbol, by_rank)

    def rank_keys(keys: np.ndarray) -> np.ndarray:
        ranks = np.zeros(len(keys), np.int64)
        masks = [keys[:, PHASE] == phase for phase in range(3)]
        for left, right in np.ndindex(3, 3):
            sort_keys = to_sort_keys(
                keys[
                    :, COMPARISON_KEYS.get((min(left, right), max(left, right)), [RANK])
                ]
            )
            ranks[masks[left]] += np.searchsorted(
                np.sort(sort_keys[masks[right]]), sort_keys[masks[left]]
            )
        return (route(keys[:1]) << 32) + 1 + ranks

    def update_ranks(block: Columns, ranks: np.ndarray, _: np.ndarray) -> Columns:
        del block[spent]
        return _with_column(block, "rank", stride, ranks)

    bounds = sequences.bounds(
        lambda block: (keys := get_merge_keys(block))[keys[:, PHASE] == 1], RANK_2 + 1
    )
    return sequences.ask(get_merge_keys, route, rank_keys, update_ranks)


def _get_sample_indices(block: Columns, stride: int) -> np.ndarray:
    """Return the row indices for a recursion level: those in phase 1 or 2 at every earlier level."""
    if stride == 1:
        return np.arange(len(block["place"]))
    rows = _get_sample_indices(block, stride // 3)
    return rows[block["place"][rows] % stride >= stride // 3]


def _lookahead(
    block: Columns, column: str, rows: np.ndarray, offset: int
) -> np.ndarray:
    in_sequence = (
        block["place"].take(rows + offset, mode="clip") == block["place"][rows] + offset
    )
    return np.where(
        in_sequence, block[column].take(rows + offset, mode="clip"), END_SENTINEL
    )


def _with_column(block: Columns, name: str, stride: int, values: np.ndarray) -> Columns:
    column = np.full(len(block["place"]), END_SENTINEL)
    column[_get_sample_indices(block, stride)] = values
    return block | {name: column}
