"""Exact substring deduplication: remove every long byte string repeated in a corpus (Lee et al., 2022).

A byte-level suffix array would shuffle the corpus dozens of times, so the alphabet is made of phrases
instead. These are content-defined chunks: their boundaries depend only on nearby bytes, and so line up
in all copies of a string. Suffixes that start at phrase boundaries are sorted with the difference-cover
algorithm, and adjacent suffixes with a long enough common prefix identify the repeats. Only the windows
left unresolved (``open``), mostly at the ends of a repeat, are then compared individually to make the
result byte-exact. Phrases and windows are compared by fingerprint.

A long passage of short words can fall below the byte threshold. Running the same search over words
instead of bytes finds those passages.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr
from xxhash import xxh3_64_intdigest

from spinney.llm.batches import map_groups, ranges, values
from spinney.llm.characters import GOLDEN_RATIO_MULTIPLIER, hash_ngrams
from spinney.llm.corpus import (
    select_document_bytes,
    deduplicate_by_id,
    join_annotations,
)
from spinney.llm.packed import Packed, occurs_twice, small_batches
from spinney.llm.suffix_array import rank_suffixes
from spinney.operators.grouping import Columns, take
from spinney.scratch import materialized

MIN_REPEAT_BYTES = 400
MIN_PASSAGE_WORDS = 50
# Suffixes are sorted and compared on this many phrases, which nearly always cover the minimum repeat length.
DEPTH = 9
# The low bits of a phrase's symbol store its size, so this is also the maximum phrase size.
SIZE_MASK = 255
# Bytes of input text per block, for phrase parsing and for checking unresolved windows respectively.
PHRASE_BLOCK_BYTES = 3 << 20
WINDOW_BLOCK_BYTES = 1 << 20
SPAN_SCHEMA = "doc_id bigint, start int, end int"

Units = bytes | np.ndarray


@dataclass(frozen=True)
class BytePhraseParser:
    """Splits texts into content-defined phrases to find repeats of at least ``length`` bytes.

    Each window of that length is anchored at its minimizer, the n-gram with the smallest hash among
    its first ``choices`` n-grams. The anchors are the phrase boundaries. Identical windows have
    identical phrases for at least ``core`` bytes from their anchors.
    """

    length: int
    unit = np.uint8

    @property
    def choices(self) -> int:
        """Candidate anchors per window, and thus the maximum phrase size. Phrases average half of this."""
        return min(max(1, self.length // 3 - 3), SIZE_MASK)

    @property
    def gram(self) -> int:
        """Size in bytes of the n-grams that determine phrase boundaries."""
        return min(8, self.choices)

    @property
    def core(self) -> int:
        """Minimum number of bytes, in whole phrases, that identical windows share from their anchors."""
        return self.length - 2 * self.choices - self.gram + 2

    def units(self, text: bytes) -> Units:
        """Return the text as the units in which offsets and sizes are measured."""
        return text

    def hashes(self, units: Units) -> np.ndarray:
        """Hash every n-gram."""
        return hash_ngrams(bytes(units), self.gram)

    def phrases(self, batch: pa.RecordBatch) -> Columns:
        """Parse a batch of texts into phrases, each with its ``symbol`` and ``start`` offset.

        A phrase anchors ``windows`` consecutive windows, starting at offset ``first``. These can only
        repeat if its suffix shares a prefix of ``needed`` phrases with another suffix.
        """
        parts = [self._phrases_of(self.units(text)) for text in values(batch, "text")]
        symbol, start, first_window, window_counts, min_lcp = map(
            np.concatenate, zip(*parts)
        )
        return {
            "symbol": symbol,
            "doc_id": np.repeat(
                values(batch, "doc_id"), [len(part[0]) for part in parts]
            ),
            "start": start.astype(np.int32),
            "first": first_window.astype(np.int32),
            "windows": window_counts.astype(np.uint8),
            "needed": np.minimum(min_lcp, DEPTH).astype(np.uint8),
        }

    def _phrases_of(self, text: Units) -> tuple[np.ndarray, ...]:
        if len(text) < self.length:
            return (np.empty(0, np.int64),) * 5
        minimizers = self.hashes(text) & np.uint64(0xFFFFFFFF00000000)
        width = 1
        ngram_size = self.gram
        minimizers |= np.arange(len(minimizers), dtype=np.uint64)
        while step := min(width, self.choices - width):
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
            width = width + step
        offsets = np.concatenate(
            [[0], np.flatnonzero(minimizers[1:] != minimizers[:-1]) + 1]
        )
        anchors = minimizers[offsets].view(np.int64) & 0xFFFFFFFF

        bounds = anchors.tolist()
        hashes = [
            xxh3_64_intdigest(text[lo : hi + ngram_size]) >> 1
            for lo, hi in zip(bounds, bounds[1:])
        ]
        symbols = np.array(hashes, np.int64) & ~SIZE_MASK | anchors[1:] - anchors[:-1]
        window_bounds = np.minimum(offsets, len(text) - self.length + 1)
        min_lcp = np.searchsorted(
            offsets[1:], offsets[:-1] + self.core + self.choices
        ) - np.arange(len(symbols))
        return (
            symbols,
            anchors[:-1],
            offsets[:-1],
            window_bounds[1:] - window_bounds[:-1],
            min_lcp,
        )

    def runs(
        self, phrases: Columns, in_other_blocks: np.ndarray, local_counts: np.ndarray
    ) -> Columns:
        """Return runs of repeated phrases at least ``core`` long, with ``place`` as the index within a run.

        A unique phrase cannot be part of a common prefix, so it does not need to be sorted.
        """
        phrases = take(phrases, (in_other_blocks > 0) | (local_counts > 1))
        start = phrases["start"]
        size = phrases["symbol"] & SIZE_MASK
        doc_id = phrases["doc_id"]
        is_run_start = (doc_id != np.roll(doc_id, 1)) | (
            start != np.roll(start + size, 1)
        )
        run_id = np.cumsum(is_run_start) - 1
        phrases["place"] = (
            np.arange(len(run_id)) - np.flatnonzero(is_run_start)[run_id]
        ).astype(np.int32)
        return take(phrases, np.bincount(run_id, size)[run_id] >= self.core)

    def prefixes(self, runs: Columns, size: int) -> np.ndarray:
        """Return each suffix's symbols until they cover ``size`` bytes or its run ends, zero-padded."""
        symbol = runs["symbol"]
        position = runs["place"]
        rows = np.arange(len(runs["place"]))
        prefixes = np.zeros((DEPTH, len(rows)), np.int64)
        prefix_sizes = np.zeros(len(rows), np.int64)
        for step, column in enumerate(prefixes):
            in_prefix = (prefix_sizes < size) & (
                position.take(rows + step, mode="clip") == position + step
            )
            np.copyto(column, symbol.take(rows + step, mode="clip"), where=in_prefix)
            prefix_sizes += column & SIZE_MASK
        return prefixes.T

    def matches(
        self, runs: Columns, adjacent_lcp: np.ndarray, local_counts: np.ndarray
    ) -> Columns:
        """Return candidate suffixes with their matched bytes (``repeat``) and unresolved flag (``open``)."""
        sizes = self.prefixes(runs, self.length) & SIZE_MASK
        lcp = np.where(local_counts > 1, np.count_nonzero(sizes, axis=1), adjacent_lcp)
        runs["repeat"] = np.sum(
            sizes, axis=1, where=np.arange(DEPTH) < lcp[:, None], dtype=np.int32
        )
        runs["core"] = (
            (self.prefixes(runs, self.core).view(np.uint64) * GOLDEN_RATIO_MULTIPLIER)
            .sum(axis=1)
            .view(np.int64)
        )
        output_cols = ("core", "doc_id", "start", "first", "windows", "repeat")
        matches = take(
            {name: runs[name] for name in output_cols},
            (lcp >= runs["needed"]) | (lcp < 0),
        )

        base = _document_offsets(matches["doc_id"])
        spans = self.repeats(matches | {"base": base})
        ends = np.append(0, spans["base"] + spans["end"])
        max_end = ends[
            np.searchsorted(
                spans["base"] + spans["start"], base + matches["first"], side="right"
            )
        ]
        return matches | {
            "open": (matches["windows"] > 0)
            & (max_end < base + self.stretches(matches)["end"])
        }

    def repeats(self, matches: Columns) -> Columns:
        """Return the merged spans of suffixes that share a prefix of at least ``length`` with another."""
        full_matches = take(matches, matches["repeat"] >= self.length)
        return _merge_spans(
            full_matches | {"end": full_matches["start"] + full_matches["repeat"]}
        )

    def open_stretches(self, matches: Columns) -> Columns:
        """Return the span of each run of unresolved windows. Spans may overlap but never share a window."""
        anchors = take(matches, matches["open"])
        runs = _merge_spans(
            anchors
            | {"start": anchors["first"], "end": anchors["first"] + anchors["windows"]}
        )
        return self.stretches(runs | {"windows": runs["end"] - runs["first"]})

    def stretches(self, anchors: Columns) -> Columns:
        """Return the span covered by each anchor's ``windows``, starting at offset ``first``."""
        end = anchors["first"] + anchors["windows"] + (self.length - 1)
        return {"doc_id": anchors["doc_id"], "start": anchors["first"], "end": end}

    def excerpts(self, batch: pa.RecordBatch) -> Columns:
        """Concatenate the spans' ``units``, recording each span's ``first`` offset and ``windows`` count."""
        doc_spans = zip(
            map(self.units, values(batch, "text")),
            values(batch, "start"),
            values(batch, "end"),
        )
        data = b"".join(
            text[lo:hi] for text, *spans in doc_spans for lo, hi in zip(*spans)
        )
        start, end = (batch[name].flatten().to_numpy() for name in ("start", "end"))
        return {
            "units": np.frombuffer(data, self.unit),
            "doc_id": np.repeat(
                values(batch, "doc_id"), batch["start"].value_lengths()
            ),
            "first": start,
            "windows": end - start - (self.length - 1),
        }

    def fingerprints(self, excerpts: Columns) -> np.ndarray:
        """Compute each window's fingerprint from its n-gram hashes by prefix doubling."""
        width = self.gram
        window_counts = excerpts["windows"]
        hashes = self.hashes(excerpts["units"])
        while step := min(width, self.length - width):
            hashes ^= hashes >> np.uint64(32)
            hashes = (
                hashes[:-step] * GOLDEN_RATIO_MULTIPLIER + hashes[step:]
            ) * GOLDEN_RATIO_MULTIPLIER
            width = width + step
        sizes = window_counts + (self.length - 1)
        return hashes[ranges(np.cumsum(sizes) - sizes, window_counts), None].view(
            np.int64
        )

    def equal_windows(
        self, excerpts: Columns, in_other_blocks: np.ndarray, local_counts: np.ndarray
    ) -> Columns:
        """Return the merged spans of duplicate windows."""
        counts = excerpts["windows"]
        windows = {
            "doc_id": np.repeat(excerpts["doc_id"], counts),
            "first": ranges(excerpts["first"], counts),
        }
        return _merge_spans(
            self.stretches(
                take(windows, (in_other_blocks > 0) | (local_counts > 1))
                | {"windows": 1}
            )
        )


class WordPhraseParser(BytePhraseParser):
    """Phrase parser for repeats of at least ``length`` words, using word fingerprints instead of bytes."""

    unit = np.uint64
    gram = 1

    def units(self, text: bytes) -> Units:
        """Return the fingerprint of each word."""
        return np.fromiter(map(xxh3_64_intdigest, text.split()), self.unit)

    def hashes(self, units: Units) -> np.ndarray:
        """Return a copy of the units, since each n-gram is a single word that is already hashed."""
        return units.copy()


def find_repeated_spans(docs: DataFrame, length: int = MIN_REPEAT_BYTES) -> DataFrame:
    """Find the maximal byte ranges ``[start, end)`` covered by repeated substrings.

    A substring of ``length`` UTF-8 bytes is repeated if it also occurs at another offset or in another
    document. Overlapping occurrences count, and all occurrences are marked. Null and short texts have
    no spans. Input rows go through ``deduplicate_by_id``, and other columns are ignored.
    """
    if length < 2:
        raise ValueError(f"length must be at least 2, not {length}")
    texts = deduplicate_by_id(select_document_bytes(docs)).filter(
        F.length("text") >= length
    )
    with small_batches(docs.sparkSession):
        return _find_spans(texts, BytePhraseParser(length))


def find_repeated_passages(
    docs: DataFrame, words: int = MIN_PASSAGE_WORDS
) -> DataFrame:
    """Find the maximal word ranges ``[start, end)`` covered by repeated passages.

    A passage is ``words`` consecutive words, regardless of byte length. Words are split on ASCII whitespace,
    indexed from 0 and keep their case and punctuation. Otherwise behaves like ``find_repeated_spans``.
    """
    if words < 2:
        raise ValueError(f"words must be at least 2, not {words}")
    with small_batches(docs.sparkSession):
        return _find_spans(
            deduplicate_by_id(select_document_bytes(docs)), WordPhraseParser(words)
        )


def remove_repeats(docs: DataFrame, length: int = MIN_REPEAT_BYTES) -> DataFrame:
    """Remove repeated substrings and return each document's ``n_bytes``, ``spans`` and ``kept`` bytes.

    Spans come from ``find_repeated_spans`` and may end mid-character, so ``kept`` is binary. Null texts are
    treated as empty, long texts are never truncated, and an empty input returns no rows.
    """
    annotated = join_annotations(
        deduplicate_by_id(select_document_bytes(docs)),
        _collect_spans(find_repeated_spans(docs, length)),
        "left",
    )
    gaps_expr = """zip_with(array_prepend(spans.end, 0), array_append(spans.start, length(text)),
        (low, high) -> string(substring(text, low + 1, high - low)))"""
    return annotated.selectExpr(
        "doc_id",
        "bigint(length(text)) AS n_bytes",
        "coalesce(spans, array()) AS spans",
        f"if(spans IS NULL, text, binary(array_join({gaps_expr}, ''))) AS kept",
    )


@materialized
def _find_spans(texts: DataFrame, phrasing: BytePhraseParser) -> DataFrame:
    def merge(spans: pa.RecordBatch) -> Columns:
        return _merge_spans({name: values(spans, name) for name in spans.column_names})

    matches = _match_suffixes(texts, phrasing)
    repeats = matches.rows(phrasing.repeats, SPAN_SCHEMA).union(
        _resolve_open_windows(texts, matches, phrasing)
    )
    return map_groups(repeats, "doc_id", merge, SPAN_SCHEMA, ["start"])


def _match_suffixes(texts: DataFrame, phrasing: BytePhraseParser) -> Packed:
    """Find suffix ``matches`` across all texts, propagating ``open`` to suffixes with the same core."""
    phrases = Packed.of(texts, phrasing.phrases, PHRASE_BLOCK_BYTES)
    runs = phrases.ask(
        lambda block: block["symbol"][:, None],
        phrases.by_hash(),
        occurs_twice,
        phrasing.runs,
    )
    matches = rank_suffixes(runs, DEPTH).ask(
        question=lambda block: np.column_stack(
            [block["rank"], phrasing.prefixes(block, phrasing.length)]
        ),
        route=lambda suffixes: suffixes[:, 0] >> 32,
        answer=_max_adjacent_lcp,
        update=phrasing.matches,
    )
    return matches.ask(
        question=lambda block: np.column_stack([block["core"], block["open"]]),
        route=matches.by_hash(),
        answer=lambda cores: np.isin(cores[:, 0], cores[cores[:, 1] > 0, 0]),
        update=lambda block, is_open, _: block
        | {"open": (is_open > 0) & (block["windows"] > 0)},
    )


def _max_adjacent_lcp(suffixes: np.ndarray) -> np.ndarray:
    """Return each suffix's longest common prefix (LCP) with either neighbor, in phrases.

    Each row holds the rank and prefix of a suffix in one range partition. The first and last suffixes
    get -1 because they have a neighbor outside the partition.
    """
    order = np.argsort(suffixes[:, 0])
    prefixes = suffixes[order, 1:]
    is_match = (prefixes[1:] == prefixes[:-1]) & (prefixes[1:] > 0)
    lcp = np.logical_and.accumulate(is_match, axis=1).sum(axis=1)
    max_lcp = np.full(len(order), -1)
    max_lcp[order[1:-1]] = np.maximum(lcp[1:], lcp[:-1])
    return max_lcp


def _resolve_open_windows(
    texts: DataFrame, matches: Packed, phrasing: BytePhraseParser
) -> DataFrame:
    """Find duplicate spans among the ``open`` windows. Identical windows share a core, so both are open."""
    annotated = join_annotations(
        texts, _collect_spans(matches.rows(phrasing.open_stretches, SPAN_SCHEMA))
    )
    candidates = annotated.select("doc_id", "text", "spans.start", "spans.end")
    excerpts = Packed.of(candidates, phrasing.excerpts, WINDOW_BLOCK_BYTES)
    spans = excerpts.ask(
        phrasing.fingerprints, excerpts.by_hash(), occurs_twice, phrasing.equal_windows
    )
    return spans.rows(dict, SPAN_SCHEMA)


def _collect_spans(spans: DataFrame) -> DataFrame:
    return spans.groupBy("doc_id").agg(
        expr("sort_array(collect_list(struct(start, end))) AS spans")
    )


def _document_offsets(doc_id: np.ndarray) -> np.ndarray:
    """Return base offsets that map positions in consecutive documents to disjoint, increasing ranges."""
    return (1 + np.cumsum(doc_id != np.roll(doc_id, 1))) << 32


def _merge_spans(spans: Columns) -> Columns:
    """Merge overlapping or adjacent spans. The input must be grouped by document and sorted by start."""
    base = _document_offsets(spans["doc_id"])
    max_end = np.maximum.accumulate(base + spans["end"])
    is_span_start = base + spans["start"] > np.append(0, max_end)[:-1]
    return take(spans, is_span_start) | {
        "end": (max_end - base)[np.roll(is_span_start, -1)]
    }
