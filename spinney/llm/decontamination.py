"""Exact and approximate matching of benchmark items, and excerpts of them, against documents.

A passage of m characters that occurs with k edits shares at least m + 1 - q(k + 1) of its q-grams with
the document, all on k + 1 adjacent diagonals (Jokinen and Ukkonen, 1991; Rasmussen et al., 2006).
Counting hits in overlapping diagonal bands is therefore a lossless filter, and only candidate bands
that reach this threshold are aligned.
"""

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from spinney.llm.batches import map_chunks, slice_by_size, ranges, share, values
from spinney.llm.characters import SPACE, folded, hash_ngrams
from spinney.llm.corpus import select_document_bytes, exclude_documents
from spinney.llm.stock_phrases import (
    normalize_item_text,
    find_non_boilerplate_spans,
    with_boilerplate_offsets,
)
from spinney.operators.grouping import union_all
from spinney.scratch import materialize

ERROR_RATE = 0.1
# Shorter items can occur by chance, so they must match exactly and on word boundaries.
EXACT_MATCH_THRESHOLD = 20
# Scripts without spaces between words: all from this code point on, plus the Thai to Khmer range.
UNSPACED_FROM = 0x2E80
THAI_TO_KHMER = range(0x0E00, 0x1800)
# Every sliding window of this length in an item is also searched separately.
WINDOW_CHARS = 50
# Text shared by this many distinct items is boilerplate and does not identify any of them.
BOILERPLATE_MIN_ITEMS = 4
# Passages are indexed in length tiers. This is the first tier's limit, and each further tier doubles it.
FIRST_TIER_CHARS = 1024
# Number of benchmark characters to index and broadcast per pass over the corpus.
BLOCK_CHARS = 4_000_000
MAX_QGRAM_SIZE = 8
# Longer q-grams lower a window's hit threshold so far that one shared word makes a band a candidate.
WINDOW_QGRAM_SIZE = 7
WINDOWS_PER_CORE = 16
# Maximum number of hits, and of alignment cells, that a task expands per batch.
HITS_AT_ONCE, CELLS_AT_ONCE = 1 << 18, 1 << 16
MATCH_COLUMNS = ("doc_id", "item_id", "edits", "start", "end", "excerpt", "covered")
MATCH_SCHEMA = "doc_id bigint, item_id bigint, edits int, start int, end int, excerpt boolean, covered double"


class Passage(NamedTuple):
    """A span of a benchmark item to search for, allowing at most ``budget`` edits.

    ``codes`` holds the code points starting at ``offset`` in an item of length ``item_chars``.
    """

    item: int | None
    item_chars: int
    offset: int
    codes: np.ndarray
    budget: int


class PassageIndex:
    """A q-gram index over passages, each with its item ID and edit budget."""

    excerpts = False

    def __init__(self, q: int, passages: Sequence[Passage]):
        self.q = q
        self.items, self.item_chars, self.offsets, texts, budgets = zip(*passages)
        self.codes = np.concatenate(texts)
        self.budget = np.array(budgets)
        self.size = np.array([len(text) for text in texts])
        self.first = np.cumsum(self.size) - self.size
        self.needed = self.size + 1 - q * (self.budget + 1)
        self.longest = int(self.size.max())
        # Enough padding that no alignment can run past it at either end of a text.
        self.margin = 4 * (self.longest + 1)

        qgram_counts = self.size - q + 1
        self.bits = min(int(qgram_counts.sum()).bit_length() + 4, 24)
        buckets = self._slots(self.codes)[ranges(self.first, qgram_counts)]
        order = np.argsort(buckets, kind="stable")
        self.owner = np.repeat(np.arange(len(texts), dtype=np.int32), qgram_counts)[
            order
        ]
        self.place = ranges(0, qgram_counts).astype(np.int32)[order]
        self.bounds = np.append(
            0, np.cumsum(np.bincount(buckets, minlength=1 << self.bits))
        ).astype(np.int32)
        self.occupied = np.diff(self.bounds) > 0

    def matches(self, code_points: np.ndarray) -> Iterator[tuple[int, ...]]:
        """Yield (passage, passage offset, edits, start, end) for the best alignment in each matching band."""
        padded = np.pad(code_points, self.margin)
        for bands in self._full_bands(code_points):
            yield from self._matches_in(padded, bands)

    def _matches_in(self, padded: np.ndarray, bands: np.ndarray) -> Iterator[tuple]:
        for column, *match in self._alignments(padded, bands):
            yield bands[0, column], bands[2, column], *match

    def _alignments(self, padded: np.ndarray, bands: np.ndarray) -> Iterator[tuple]:
        """Yield (column, edits, start, end) for each matching (passage, band, offset, size) column."""
        batch_size = 1 + CELLS_AT_ONCE // (3 * (self.budget.max() + 1))
        for start in range(0, bands.shape[1], batch_size):
            for column, *match in self._align(
                padded, *bands[:, start : start + batch_size]
            ):
                yield start + column, *match

    def _slots(self, code_points: np.ndarray) -> np.ndarray:
        """Hash q-grams into buckets by each character's low byte. A collision only adds a spurious hit."""
        hashes = hash_ngrams(code_points.astype(np.uint8).tobytes(), self.q)
        return (hashes >> np.uint64(64 - self.bits)).view(np.int64)

    def _hits(self, code_points: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of hits as packed (passage, band) keys and positions within the passage.

        Each band spans budget + 1 diagonals.
        """
        buckets = self._slots(code_points)
        text_positions = np.flatnonzero(self.occupied.take(buckets))
        starts = self.bounds[buckets[text_positions]]
        hit_counts = self.bounds[buckets[text_positions] + 1] - starts
        overlap = 2 * (WINDOW_CHARS if self.excerpts else self.longest)
        for batch in slice_by_size(hit_counts, HITS_AT_ONCE):
            # Overlap batches, since a match starting in this one can have hits up to its length past the end.
            extended = slice(
                batch.start,
                np.searchsorted(
                    text_positions, text_positions[batch.stop - 1] + overlap
                ),
            )
            postings = ranges(starts[extended], hit_counts[extended])
            passage = self.owner.take(postings).astype(np.int64)
            passage_position = self.place.take(postings)
            diagonal = (
                np.repeat(text_positions[extended] + self.longest, hit_counts[extended])
                - passage_position
            )
            yield passage << 32 | diagonal // (
                self.budget.take(passage) + 1
            ), passage_position

    def _full_bands(self, code_points: np.ndarray) -> Iterator[np.ndarray]:
        """Yield candidate bands, one per column, whose hits plus the next band's reach the threshold."""
        candidates = [np.zeros(0, np.int64)]
        for keys, _ in self._hits(code_points):
            bands, counts = np.unique(keys, return_counts=True)
            counts[:-1] += counts[1:] * (np.diff(bands) == 1)
            candidates.append(bands[counts >= self.needed.take(bands >> 32)])
        passage, band = np.divmod(np.unique(np.concatenate(candidates)), 1 << 32)
        yield np.stack([passage, band, np.zeros_like(band), self.size[passage]])

    def _align(
        self,
        padded: np.ndarray,
        passage: np.ndarray,
        band: np.ndarray,
        offset: np.ndarray,
        size: np.ndarray,
    ) -> Iterator[tuple]:
        """Compute edit distances within each band and its two neighbours, for ``size`` characters from ``offset``."""
        budget, start, column = (
            self.budget[passage],
            self.first[passage] + offset,
            np.arange(len(band)),
        )
        min_diag = (band - 1) * (budget + 1) - self.longest + offset
        # Each cell is encoded as edits * width + the starting diagonal of its alignment path.
        width = 3 * (int(budget.max()) + 1)
        edit_cost = (np.int32 if width < 1 << 15 else np.int64)(width)
        diagonals = np.arange(width, dtype=edit_cost.dtype)[:, None]
        # Any gap length within the edit budget is a sum of these powers of two.
        gaps = [1 << bit for bit in range(int(budget.max()).bit_length())]
        cells = np.tile(diagonals, len(band))
        text = padded[min_diag + self.margin + diagonals]
        step = 0
        while len(column):
            next_cells = cells + (text != self.codes[start + step]) * edit_cost
            np.minimum(next_cells[:-1], cells[1:] + edit_cost, out=next_cells[:-1])
            for gap in gaps:
                np.minimum(
                    next_cells[gap:],
                    next_cells[:-gap] + gap * edit_cost,
                    out=next_cells[gap:],
                )
            text[:-1], text[-1] = (
                text[1:],
                padded[min_diag + (self.margin + width + step)],
            )
            cells, step = next_cells, step + 1

            best = cells.min(axis=0)
            within_budget = best // edit_cost <= budget
            done = size == step
            if (matched := within_budget & done).any():
                (edits, rel_start), rel_end = (
                    np.divmod(best[matched], edit_cost),
                    cells[:, matched].argmin(axis=0) + step,
                )
                yield from zip(
                    column[matched],
                    edits,
                    min_diag[matched] + rel_start,
                    min_diag[matched] + rel_end,
                )
            if not (active := within_budget & ~done).all():
                state = column, budget, start, size, min_diag, cells, text
                column, budget, start, size, min_diag, cells, text = (
                    x.compress(active, -1) for x in state
                )


class WindowIndex(PassageIndex):
    """A q-gram index over every sliding window of the passages. Windows share q-grams and one edit budget."""

    excerpts = True

    def _matches_in(self, padded: np.ndarray, bands: np.ndarray) -> Iterator[tuple]:
        """Match windows, first pruning neighbouring windows whose shared core exceeds the edit budget."""
        cores = bands.copy()
        cores[2] += WINDOWS_PER_CORE - 1 - bands[2] % WINDOWS_PER_CORE
        cores[3] -= WINDOWS_PER_CORE - 1
        is_new_core = np.diff(cores, prepend=-1).any(axis=0)
        matched_cores = [
            core for core, *_ in self._alignments(padded, cores[:, is_new_core])
        ]
        return super()._matches_in(
            padded, bands[:, np.isin(np.cumsum(is_new_core) - 1, matched_cores)]
        )

    def _full_bands(self, code_points: np.ndarray) -> Iterator[np.ndarray]:
        """Yield each candidate band once for every window that reaches the hit threshold on its own."""
        lag = WINDOW_CHARS - self.q * (self.budget[0] + 1)
        stride = self.longest

        def get_run_endpoints(sorted_hits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            """Return the first and last element of every run of ``lag + 1`` hits, a window's threshold."""
            return sorted_hits[: len(sorted_hits[lag:])], sorted_hits[lag:]

        for keys, positions in self._hits(code_points):
            hits = np.sort(keys * stride + positions)
            bands = hits // stride
            first, last = get_run_endpoints(bands)
            candidates = np.unique(first[last - first <= 1])
            starts = np.searchsorted(bands, candidates)
            counts = np.searchsorted(bands, candidates + 2) - starts
            merged_hits = (
                np.repeat(candidates * stride, counts)
                + hits[ranges(starts, counts)] % stride
            )

            first, last = get_run_endpoints(np.sort(merged_hits))
            key, position = np.divmod(first, stride)
            min_start = np.maximum(last + self.q - WINDOW_CHARS, first - position)
            max_start = (
                first
                - position
                + np.minimum(position, self.size[key >> 32] - WINDOW_CHARS)
            )
            min_start[1:] = np.maximum(min_start[1:], max_start[:-1] + 1)
            key, offset = np.divmod(
                ranges(min_start, np.maximum(max_start + 1 - min_start, 0)), stride
            )
            yield np.stack(
                [*np.divmod(key, 1 << 32), offset, np.full_like(offset, WINDOW_CHARS)]
            )


def find_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    error_rate: float = ERROR_RATE,
    boilerplate_min_items: int = BOILERPLATE_MIN_ITEMS,
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """Return one row per matching document and benchmark item, with the fewest ``edits`` and their span.

    Texts are normalised to lower-case letters and digits, with one space between words. Items of any
    length are aligned in full and match with at most ``error_rate`` edits per character. Items shorter
    than ``EXACT_MATCH_THRESHOLD`` must match exactly and on word boundaries.

    If the full item does not match, any window of ``WINDOW_CHARS`` characters can match at the same rate,
    unless it contains boilerplate shared by ``boilerplate_min_items`` distinct items. The row is then
    flagged as an ``excerpt`` and describes the best window. ``covered`` is the fraction of the item that
    matched. ``start`` and ``end`` are code point offsets in the original text; ties go to the earliest.

    Null texts and texts without a letter or digit never match, and empty input returns no rows. Rows
    with the same ID, including null, are reported as one, and other columns are ignored. Documents are
    never truncated. The corpus is not shuffled; it is scanned once per ``block_chars`` of benchmark text.
    """
    if not 0 <= error_rate <= 0.5:
        raise ValueError(f"error_rate must lie between 0 and 0.5, not {error_rate}")
    block_matches = []
    for indexes in _build_index_blocks(
        with_boilerplate_offsets(benchmark, boilerplate_min_items),
        error_rate,
        block_chars,
    ):
        broadcast = share(docs.sparkSession, indexes)
        matches = map_chunks(
            select_document_bytes(docs),
            lambda chunk: _search_chunk(chunk, broadcast.value),
            MATCH_SCHEMA,
        )
        block_matches.append(materialize(matches))
        broadcast.unpersist()
    best = expr("min(struct(excerpt, edits, start, end)) AS best")
    best_matches = (
        union_all(block_matches)
        .groupBy("doc_id", "item_id")
        .agg(best, expr("max(covered) AS covered"))
    )
    return best_matches.select("*", "best.*").select(*MATCH_COLUMNS)


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, error_rate: float = ERROR_RATE
) -> DataFrame:
    """Drop rows with a null ``doc_id`` or a match from ``find_benchmark_matches``, keeping all columns."""
    return exclude_documents(
        docs.filter("doc_id IS NOT NULL"),
        find_benchmark_matches(docs, benchmark, error_rate),
    )


def _build_index_blocks(
    items: DataFrame, error_rate: float, block_chars: int
) -> Iterator[list[PassageIndex]]:
    """Yield the indexes for each block of items. Each passage uses the longest q-grams a match must share."""
    groups, buffered_chars = defaultdict(list), 0
    for item_id, text, boilerplate_offsets in items.toLocalIterator():
        if buffered_chars >= block_chars:
            yield [
                index_cls(q, passages) for (_, index_cls, q), passages in groups.items()
            ]
            groups, buffered_chars = defaultdict(list), 0
        code_points = normalize_item_text(bytes(text))
        searches = (
            [
                (
                    PassageIndex,
                    slice(0, len(code_points)),
                    len(code_points),
                    MAX_QGRAM_SIZE,
                )
            ]
            if len(code_points)
            else []
        )
        for non_boilerplate_span in find_non_boilerplate_spans(
            len(code_points), boilerplate_offsets, WINDOW_CHARS
        ):
            searches.append(
                (WindowIndex, non_boilerplate_span, WINDOW_CHARS, WINDOW_QGRAM_SIZE)
            )
        for index_cls, span, size, max_q in searches:
            budget = (
                int(error_rate * size + 1e-9) if size >= EXACT_MATCH_THRESHOLD else 0
            )
            tier = ((len(code_points[span]) - 1) // FIRST_TIER_CHARS).bit_length()
            passage = Passage(
                item_id, len(code_points), span.start, code_points[span], budget
            )
            groups[tier, index_cls, min(max_q, size // (budget + 1))].append(passage)
        buffered_chars += len(code_points)
    yield [index_cls(q, passages) for (_, index_cls, q), passages in groups.items()]


def _search_chunk(chunk: pa.RecordBatch, indexes: Sequence[PassageIndex]) -> dict:
    doc_ids, (documents, keep_masks) = chunk["doc_id"].to_pylist(), zip(
        *map(folded, values(chunk, "text"))
    )
    best_matches = {}
    window_offsets = defaultdict(set)
    for index, row, passage, offset, edits, *span in _find_alignments(
        documents, indexes
    ):
        key, match = (row, index.items[passage], index.item_chars[passage]), (
            index.excerpts,
            edits,
            *span,
        )
        if key[2] >= EXACT_MATCH_THRESHOLD or not any(
            _is_inside_word(documents[row], position) for position in span
        ):
            best_matches[key] = min(match, best_matches.get(key, match))
            window_offsets[key].add(index.offsets[passage] + offset)

    original_offsets = {
        row: np.flatnonzero(keep_masks[row]) for row in {key[0] for key in best_matches}
    }
    records = []
    for (row, item_id, item_chars), (
        is_excerpt,
        edits,
        start,
        end,
    ) in best_matches.items():
        gaps = np.diff(
            sorted(window_offsets[row, item_id, item_chars]), append=item_chars
        )
        coverage = (
            np.minimum(gaps, WINDOW_CHARS).sum() / item_chars if is_excerpt else 1.0
        )
        span = original_offsets[row][start], original_offsets[row][end - 1] + 1
        records.append((doc_ids[row], item_id, edits, *span, is_excerpt, coverage))
    return {
        name: [record[i] for record in records] for i, name in enumerate(MATCH_COLUMNS)
    }


def _find_alignments(
    documents: Sequence[np.ndarray], indexes: Sequence[PassageIndex]
) -> Iterator[tuple]:
    """Concatenate and search the documents long enough to match, with separators no alignment can span."""
    for index in indexes:
        min_lengths = (WINDOW_CHARS if index.excerpts else index.size) - index.budget
        rows = np.flatnonzero(
            np.fromiter(map(len, documents), int) >= min_lengths.min()
        )
        if not len(rows):
            continue
        separator = np.zeros(3 * (index.budget.max() + 1), np.uint32)
        code_points = np.concatenate(
            [part for row in rows for part in (documents[row], separator)]
        )
        doc_starts = np.cumsum(
            [0, *(len(documents[row]) + len(separator) for row in rows)]
        ).tolist()
        for passage, offset, edits, start, end in index.matches(code_points):
            doc_idx = bisect_left(doc_starts, end) - 1
            span = max(start - doc_starts[doc_idx], 0), min(
                end - doc_starts[doc_idx], len(documents[rows[doc_idx]])
            )
            yield index, rows[doc_idx], passage, offset, edits, *span


def _is_inside_word(code_points: np.ndarray, place: int) -> bool:
    adjacent = code_points[max(place - 1, 0) : place + 1].tolist()
    return (
        sum(
            SPACE < code < UNSPACED_FROM and code not in THAI_TO_KHMER
            for code in adjacent
        )
        == 2
    )
