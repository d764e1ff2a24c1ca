"""Detect and mask personally identifiable information (PII).

Regexes detect PII with a fixed format. A conditional random field (CRF) over word shapes adds PII that can
only be recognized by shape or context, such as names, street addresses, local phone numbers and secrets.
"""

from bisect import bisect_left
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from spinney.llm.batches import map_chunks, values
from spinney.llm.corpus import select_document_bytes
from spinney.llm.crf import Chain
from spinney.llm.pii_patterns import PATTERNS, Span, find_pattern_spans
from spinney.llm.word_shapes import NUM_FEATURES, tokenize

FINDINGS_SCHEMA = "doc_id bigint, spans array<struct<kind: string, start: int, end: int, by_pattern: boolean>>"


@dataclass(frozen=True)
class Tagger:
    """A trained linear-chain CRF with BIO labels: 0 is outside, 2i + 1 begins kind i and 2i + 2 continues it."""

    kinds: tuple[str, ...]
    chain: Chain

    def spans(self, texts: Sequence[str]) -> list[list[Span]]:
        """Return the tagged (kind, start, end) spans for each text. All lines are decoded in one batch."""
        tokens = tokenize("\n".join(texts))
        text_offsets = _text_start_offsets(texts)
        labels = self.chain.decode(tokens.features, tokens.line_lengths)
        kind_ids = (labels - 1) // 2
        is_continuation = (labels % 2 == 0) & (kind_ids == np.roll(kind_ids, 1))
        is_continuation[np.cumsum(tokens.line_lengths) - tokens.line_lengths] = False
        is_start = (labels > 0) & ~is_continuation
        is_end = (labels > 0) & ~np.roll(is_continuation, -1)

        spans_by_text = [[] for _ in texts]
        starts = tokens.starts[is_start]
        ends = tokens.ends[is_end]
        for kind_id, start, end in zip(
            kind_ids[is_start], starts.tolist(), ends.tolist()
        ):
            row = bisect_left(text_offsets, end) - 1
            spans_by_text[row].append(
                (
                    self.kinds[kind_id],
                    start - text_offsets[row],
                    end - text_offsets[row],
                )
            )
        return spans_by_text


def train_tagger(labelled_df: DataFrame, max_rows: int = 5000) -> Tagger:
    """Fit a tagger to at most ``max_rows`` short rows of ``text`` with ``spans`` of (kind, start, end).

    Rows are sampled by a hash of their text. Rows with null text are dropped, and null spans are treated
    as empty. A tagger trained without any spans detects nothing.
    """
    valid_df = labelled_df.filter("text IS NOT NULL").selectExpr(
        "text", "coalesce(spans, array()) AS spans"
    )
    rows = valid_df.orderBy(xxhash64("text")).head(max_rows)
    texts = [row.text for row in rows]
    kinds = sorted({span.kind for row in rows for span in row.spans})

    tokens = tokenize("\n".join(texts))
    labels = np.zeros(len(tokens.starts), np.int64)
    for offset, row in zip(_text_start_offsets(texts), rows):
        for span in row.spans:
            low, high = np.searchsorted(
                tokens.starts, [offset + span.start, offset + span.end]
            )
            labels[low:high] = (
                2 * kinds.index(span.kind) + 1 + (np.arange(low, high) > low)
            )
    shape = NUM_FEATURES, 2 * len(kinds) + 1
    return Tagger(
        tuple(kinds), Chain.fit(tokens.features, tokens.line_lengths, labels, shape)
    )


def find_personal_data(
    docs: DataFrame, tagger: Tagger, mask: bool = False
) -> DataFrame:
    """Return each document's PII ``spans`` as (kind, start, end, by_pattern), in code points, end exclusive.

    All regex spans are kept, even where two kinds overlap. Tagger spans are added only if they overlap
    no regex span. Spans are sorted by kind, with the regex kinds first, and then by start.
    If ``mask`` is set, a ``text`` column is added with every span replaced by its kind in brackets.

    Each input row yields one output row, including duplicates, and other columns are ignored. Null text is
    treated as empty, texts are never truncated, and empty input yields no rows. No shuffle is required.
    """
    kinds = [*PATTERNS, *tagger.kinds]

    def detect_pii(chunk: pa.RecordBatch) -> dict:
        texts = [text.decode(errors="replace") for text in values(chunk, "text")]
        spans = [
            sorted(
                _merge_spans(find_pattern_spans(text), tagger_spans),
                key=lambda span: (kinds.index(span[0]), span[1]),
            )
            for text, tagger_spans in zip(texts, tagger.spans(texts))
        ]
        return {
            "doc_id": chunk["doc_id"],
            "spans": spans,
            "text": mask and list(map(_mask_spans, texts, spans)),
        }

    return map_chunks(
        select_document_bytes(docs),
        detect_pii,
        f"{FINDINGS_SCHEMA}, text string" if mask else FINDINGS_SCHEMA,
    )


def _text_start_offsets(texts: Sequence[str]) -> list[int]:
    """Return the start offset of each text when the texts are joined with newlines."""
    return list(accumulate((len(text) + 1 for text in texts), initial=0))


def _merge_spans(
    pattern_spans: list[Span], tagger_spans: list[Span]
) -> Iterator[tuple[str, int, int, bool]]:
    yield from ((*span, True) for span in pattern_spans)
    starts, ends = (sorted(span[index] for span in pattern_spans) for index in (1, 2))
    for kind, start, end in tagger_spans:
        if bisect_left(starts, end) == bisect_left(ends, start + 1):
            yield kind, start, end, False


def _mask_spans(text: str, spans: Sequence[tuple]) -> str:
    parts, cursor = [], 0
    for kind, start, end, _ in sorted(spans, key=lambda span: span[1]):
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
