import random
import re
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest

from spinney.llm import substring_dedup
from spinney.llm.batches import ranges
from spinney.llm.corpus import select_document_bytes
from spinney.llm.packed import Packed
from spinney.llm.queries import repeated_substrings
from spinney.llm.substring_dedup import remove_repeats, find_repeated_passages
from spinney.llm.suffix_array import rank_suffixes
from tests.llm.samples import (
    documents,
    load_document_texts,
    prose,
    create_dirty_documents_df,
)
from tests.support import assert_rows_equal, collect


def brute_force_substring_dedup(texts, length):
    """Yield (doc_id, size, repeated spans, remaining bytes) per document by counting all byte windows."""
    encoded = {doc_id: (text or "").encode() for doc_id, text in texts.items()}
    windows = {
        doc_id: [hash(raw[i : i + length]) for i in range(len(raw) - length + 1)]
        for doc_id, raw in encoded.items()
    }
    counts = Counter(
        window for doc_windows in windows.values() for window in doc_windows
    )
    for doc_id, raw in encoded.items():
        repeat_mask = bytearray(len(raw))
        for i, window in enumerate(windows[doc_id]):
            if counts[window] > 1:
                repeat_mask[i : i + length] = b"x" * length
        spans = [
            {"start": run.start(), "end": run.end()}
            for run in re.finditer(b"x+", repeat_mask)
        ]
        yield doc_id, len(raw), spans, bytes(
            byte for byte, is_repeated in zip(raw, repeat_mask) if not is_repeated
        )


def brute_force_repeated_passages(texts, length):
    """Yield (doc_id, start, end) for each span of repeated words by counting all word n-grams."""
    words = {
        doc_id: re.findall(r"[^ \t-\r]+", text or "") for doc_id, text in texts.items()
    }
    passages = {
        doc_id: [
            " ".join(doc_words[i : i + length])
            for i in range(len(doc_words) - length + 1)
        ]
        for doc_id, doc_words in words.items()
    }
    counts = Counter(
        passage for doc_passages in passages.values() for passage in doc_passages
    )
    for doc_id, doc_words in words.items():
        repeat_mask = bytearray(len(doc_words))
        for i, passage in enumerate(passages[doc_id]):
            if counts[passage] > 1:
                repeat_mask[i : i + length] = b"x" * length
        yield from ((doc_id, *run.span()) for run in re.finditer(b"x+", repeat_mask))


def make_overlapping_texts(seed, length):
    """Build texts from overlapping excerpts of one source, each roughly the minimum match length."""
    rng = random.Random(seed)
    source = prose(seed, length)

    def sample_excerpt():
        start = rng.randrange(len(source))
        return source[start : start + rng.randint(length // 2, 2 * length)] + prose(
            rng.random(), 3
        )

    return [
        "".join(sample_excerpt() for _ in range(rng.randint(1, 3))) for _ in range(8)
    ]


@pytest.mark.parametrize("depth", [3, 81])
def test_suffix_ranks_follow_prefix_order(spark, depth):
    def extract_symbols(chunk):
        texts = chunk["text"].to_pylist()
        sizes = np.array([len(text) for text in texts])
        symbols = np.frombuffer(b"".join(texts), np.uint8)
        return {
            "symbol": symbols,
            "place": ranges(0, sizes),
            "doc_id": np.repeat(chunk["doc_id"], sizes),
        }

    rng = random.Random(depth)
    texts = [
        "a" * 99,
        "ab" * 50,
        *("".join(rng.choices("aaab", k=size)) for size in range(1, 99)),
    ]
    sequences = Packed.of(
        select_document_bytes(documents(spark, dict(enumerate(texts)))),
        extract_symbols,
        chunk_bytes=400,
    )
    rows = collect(
        rank_suffixes(sequences, depth).rows(
            dict, "doc_id bigint, place int, rank bigint"
        )
    )
    ranked = sorted(
        (row.rank, texts[row.doc_id][row.place : row.place + depth]) for row in rows
    )
    assert len(ranked) == sum(map(len, texts)) and ranked[-1][0] >> 32 > 2
    for (rank, prefix), (next_rank, next_prefix) in zip(ranked, ranked[1:]):
        assert prefix == next_prefix or (prefix < next_prefix and rank < next_rank)


@pytest.mark.parametrize("length", [5, 24, 90])
def test_remove_repeats_matches_brute_force(spark, many_seams, monkeypatch, length):
    for name in ("PHRASE_BLOCK_BYTES", "WINDOW_BLOCK_BYTES"):
        monkeypatch.setattr(substring_dedup, name, 300)
    rng = random.Random(length)
    passage = "".join(rng.choices("ABCDEFGHIJ0123456789", k=3 * length))
    at_threshold = passage[:length]
    too_short = passage[length : 2 * length - 1]
    repeated = passage[2 * length :]
    texts = [
        *(
            None,
            "",
            "x",
            "=" * length,
            "-" * (length + 1),
            "😀é" * length,
            prose(0, 30_000),
        ),
        *(
            at_threshold,
            f"<{at_threshold}>",
            f"({too_short})",
            f"[{too_short}]",
            f"{repeated}+{repeated}",
        ),
        *("é" + "§" * length, "©" + "§" * length),
        *(f"{i} {prose(1, length)} {i}" for i in range(40)),
        *("".join(rng.choices("01", [9, 1], k=200)) for _ in range(3)),
        *(
            text
            for seed in range(2, 14)
            for text in make_overlapping_texts(seed, length)
        ),
        prose(99),
    ]
    texts = dict(enumerate(texts))
    assert_rows_equal(
        remove_repeats(create_dirty_documents_df(spark, texts), length),
        list(brute_force_substring_dedup(texts, length)),
    )


@pytest.mark.parametrize("words", [2, 17, 50])
def test_find_repeated_passages_matches_brute_force(
    spark, many_seams, monkeypatch, words
):
    for name in ("PHRASE_BLOCK_BYTES", "WINDOW_BLOCK_BYTES"):
        monkeypatch.setattr(substring_dedup, name, 300)
    rng = random.Random(words)
    at_threshold = prose("exact", words)
    too_short = prose("short", words - 1)
    repeated = prose("twice", words)
    texts = [
        *(
            None,
            "",
            " \n" * 200,
            "x" * 500,
            "= " * words,
            "- " * (words + 1),
            prose(0, 30_000),
        ),
        *(
            at_threshold,
            f"< {at_threshold} >",
            at_threshold.replace(" ", "\r\n\t"),
            at_threshold.replace(" ", "\xa0"),
            at_threshold.upper(),
        ),
        *(f"( {too_short} )", f"[ {too_short} ]", f"{repeated} + {repeated}"),
        *(f"{i} {prose(1, 4 * words)} {i}" for i in range(40)),
        *(" ".join(rng.choices("01", [9, 1], k=200)) for _ in range(3)),
        *(
            text
            for seed in range(2, 14)
            for text in make_overlapping_texts(seed, 6 * words)
        ),
        prose(99),
    ]
    texts = dict(enumerate(texts))
    passages_df = find_repeated_passages(create_dirty_documents_df(spark, texts), words)
    assert_rows_equal(passages_df, list(brute_force_repeated_passages(texts, words)))


def test_passage_below_byte_threshold_is_reported_but_not_removed(spark, tmp_path):
    passage = " ".join(f"a{i}" for i in range(51))
    short_passage = " ".join(f"b{i}" for i in range(49))
    texts = {
        doc_id: f"{prose(doc_id)} {shared} {prose(doc_id + 10)}"
        for doc_id, shared in enumerate(
            [passage, passage, short_passage, short_passage, ""]
        )
    }
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    expected = [
        (
            doc_id,
            len(text.encode()),
            0,
            0,
            sha256(text.encode()).hexdigest(),
            word_count,
        )
        for (doc_id, text), word_count in zip(texts.items(), [51, 51, 0, 0, 0])
    ]
    assert_rows_equal(repeated_substrings(spark, str(tmp_path)), expected)


def test_empty_input(spark):
    assert not collect(remove_repeats(documents(spark, {})))


@pytest.mark.parametrize(
    "texts", [{}, {1: None, 2: "too few words", 3: "too few words"}]
)
def test_empty_or_short_input_has_no_repeated_passages(spark, texts):
    assert not collect(find_repeated_passages(documents(spark, texts)))


def test_repeated_substrings_query_matches_brute_force(spark, given_tables):
    repeated_word_counts = Counter()
    for doc_id, start, end in brute_force_repeated_passages(
        load_document_texts(given_tables), 50
    ):
        repeated_word_counts[doc_id] += end - start
    expected = [
        (
            doc_id,
            size,
            size - len(deduped),
            len(spans),
            sha256(deduped).hexdigest(),
            repeated_word_counts[doc_id],
        )
        for doc_id, size, spans, deduped in brute_force_substring_dedup(
            load_document_texts(given_tables), 400
        )
    ]
    assert_rows_equal(repeated_substrings(spark, given_tables), expected)
