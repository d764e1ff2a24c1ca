import random
import re

import numpy as np
import pytest
from numpy.lib.stride_tricks import sliding_window_view

from spinney.llm import decontamination
from spinney.llm.decontamination import (
    WINDOW_CHARS,
    find_benchmark_matches,
    decontaminate,
)
from spinney.llm.queries import benchmark_leaks
from tests.llm.samples import (
    documents,
    load_document_texts,
    prose,
    create_dirty_documents_df,
)
from tests.support import assert_rows_equal, collect, create_df, load

ITEM_SCHEMA = "item_id bigint, text string"


def normalize_text(text):
    return re.sub(r"[\W_]+", " ", (text or "").lower()).lstrip()


def min_substring_edit_distance(item, text):
    """Return the minimum edit distance from the item to any substring of the text, using the full DP table."""
    code_points = np.array(list(map(ord, text)))
    positions = np.arange(len(text) + 1)
    row = np.zeros(len(text) + 1, int)
    for char in item:
        row = np.append(
            row[0] + 1, np.minimum(row[1:] + 1, row[:-1] + (code_points != ord(char)))
        )
        row = np.minimum.accumulate(row - positions) + positions
    return row.min()


def min_window_edit_distance(item, text):
    """Return the minimum substring edit distance over all windows of the item, using a full DP table for each."""
    code_points = np.array(list(map(ord, text)))
    positions = np.arange(len(text) + 1)
    windows = sliding_window_view(list(map(ord, item)), WINDOW_CHARS)
    rows = np.zeros((len(windows), len(text) + 1), int)
    for chars in windows.T:
        next_costs = np.minimum(
            rows[:, 1:] + 1, rows[:, :-1] + (code_points != chars[:, None])
        )
        rows = (
            np.minimum.accumulate(
                np.column_stack([rows[:, 0] + 1, next_costs]) - positions, axis=1
            )
            + positions
        )
    return rows.min()


def match_edit_distance(item, text, error_rate=0.1):
    """Return the edit distance of the full item if it matches, else of its best matching window, else None."""
    if (edits := min_substring_edit_distance(item, text)) <= error_rate * len(item):
        return int(edits)
    if (
        len(item) > WINDOW_CHARS
        and (edits := min_window_edit_distance(item, text)) <= error_rate * WINDOW_CHARS
    ):
        return int(edits)
    return None


def apply_random_edits(text, num_edits, rng):
    """Return a copy of the text corrupted with random deletions, substitutions and insertions."""
    for _ in range(num_edits):
        pos = rng.randrange(len(text))
        text = text[:pos] + rng.choice(["", "x", text[pos] + "y"]) + text[pos + 1 :]
    return text


@pytest.mark.parametrize("error_rate", [0, 0.1, 0.25])
def test_candidate_filter_has_no_false_negatives(spark, monkeypatch, error_rate):
    monkeypatch.setattr(decontamination, "HITS_AT_ONCE", 500)
    rng = random.Random(1)
    items = [
        prose(seed, num_words, "abcé")
        for seed, num_words in enumerate((5, 7, 12, 25, 40))
    ] + ["ab" * 20]
    texts = [
        None,
        "",
        "ab" * 300,
        items[3][:70],
        items[3][70:],
        items[2][3:],
        items[2][:-3],
    ]
    for i in range(120):
        item = rng.choice(items)
        padding = [
            prose(i + seed_offset, rng.choice([0, 9]), "abcé")
            for seed_offset in (0.25, 0.5)
        ]
        edits = rng.randint(0, round(1.6 * error_rate * len(item)) + 1)
        texts.append(apply_random_edits(item, edits, rng).join(padding))
    expected = [
        (doc_id, i, edits)
        for doc_id, text in enumerate(texts)
        for i, item in enumerate(items)
        if (edits := match_edit_distance(item, normalize_text(text), error_rate))
        is not None
    ]
    docs_df = documents(spark, dict(enumerate(texts)))
    benchmark_df = create_df(spark, enumerate(items), ITEM_SCHEMA)
    matches_df = find_benchmark_matches(
        docs_df, benchmark_df, error_rate, block_chars=250
    )
    assert 30 < len(expected) < 125
    assert_rows_equal(matches_df.select("doc_id", "item_id", "edits"), expected)


def test_finds_excerpt_at_any_offset(spark):
    item = prose(1, 450).replace(" ", "")
    excerpts = [
        item[start : start + WINDOW_CHARS]
        for start in range(len(item) - WINDOW_CHARS + 1)
    ]
    docs_df = documents(
        spark, {doc_id: f"123 {excerpt} 456" for doc_id, excerpt in enumerate(excerpts)}
    )
    matches_df = find_benchmark_matches(
        docs_df,
        create_df(spark, [(1, item)], ITEM_SCHEMA),
        error_rate=0,
        block_chars=1000,
    )
    assert len(item) > 2 * decontamination.FIRST_TIER_CHARS
    expected_match = 4, 4 + WINDOW_CHARS, True, WINDOW_CHARS / len(item)
    assert_rows_equal(
        matches_df, [(doc_id, 1, 0, *expected_match) for doc_id in range(len(excerpts))]
    )


def test_long_item_is_aligned_in_full(spark):
    rng, item = random.Random(3), prose(1, 500)
    texts = [
        f"{prose(edits)} {apply_random_edits(item, edits, rng)} {prose(edits + 1)}"
        for edits in (0, 40, 290, 450)
    ]
    texts.append(item[: len(item) // 2])
    edits = [min_substring_edit_distance(item, normalize_text(text)) for text in texts]
    docs_df = documents(spark, dict(enumerate(texts)))
    matches = sorted(
        collect(
            find_benchmark_matches(docs_df, create_df(spark, [(1, item)], ITEM_SCHEMA))
        )
    )
    assert len(item) > 3000 and edits[2] <= len(item) / 10 < edits[3]
    expected_full_matches = [(count, False, 1) for count in edits[:3]]
    assert [
        (row.edits, row.excerpt, row.covered) for row in matches[:3]
    ] == expected_full_matches
    assert texts[0][matches[0].start : matches[0].end] == item
    assert (
        matches[3].excerpt
        and matches[4].excerpt
        and matches[4].covered == pytest.approx(0.5, abs=0.01)
    )


def test_short_items_require_exact_whole_word_match(spark):
    items = [
        (1, "Who wrote Hamlet?"),
        (2, "世界上最长的河流是哪一条河流请回答"),
        (3, "X"),
    ]
    texts = ["So: who wrote HAMLET", "who wrote hamlets", "who wrote camlet"]
    texts += [f"问题是{items[1][1]}好吗", "box xylophone x."]
    matches_df = find_benchmark_matches(
        documents(spark, dict(enumerate(texts))), create_df(spark, items, ITEM_SCHEMA)
    )
    assert_rows_equal(
        [row[:5] for row in collect(matches_df)],
        [(0, 1, 0, 4, 20), (3, 2, 0, 3, 20), (4, 3, 0, 14, 15)],
    )


def test_prefix_shared_by_many_items_is_not_flagged(spark):
    prefix = "Which of the following statements is true about the"
    items = [(key, f"{prefix} {prose(key, 20)}") for key in range(6)]
    duplicate_items = [(10 + key, prose(50, 30)) for key in range(6)]
    texts = [
        f"{prefix} tax on my garden shed",
        items[2][1].replace("true", "trve"),
        prose(3, 20),
        prose(50, 15),
    ]
    docs_df = documents(spark, dict(enumerate(texts)))
    benchmark_df = create_df(spark, items + duplicate_items, ITEM_SCHEMA)
    matches_df = find_benchmark_matches(docs_df, benchmark_df, block_chars=500).select(
        "doc_id", "item_id", "edits", "excerpt"
    )
    assert_rows_equal(
        matches_df,
        [
            (1, 2, 1, False),
            (2, 3, 0, True),
            *((3, key, 0, True) for key, _ in duplicate_items),
        ],
    )


def test_excerpt_uses_per_window_edit_threshold(spark):
    rng, item = random.Random(2), prose(1, 40)
    starts = [rng.randrange(len(item) - WINDOW_CHARS) for _ in range(200)]
    texts = [
        apply_random_edits(
            item[start : start + rng.randint(42, 60)], rng.randint(0, 9), rng
        )
        for start in starts
    ]
    edits = [match_edit_distance(item, normalize_text(text)) for text in texts]
    expected = [
        (doc_id, count) for doc_id, count in enumerate(edits) if count is not None
    ]
    matches_df = find_benchmark_matches(
        documents(spark, dict(enumerate(texts))),
        create_df(spark, [(1, item)], ITEM_SCHEMA),
    )
    assert set(edits) == {None, 0, 1, 2, 3, 4, 5}
    assert_rows_equal(matches_df.select("doc_id", "edits"), expected)


def test_span_offsets_refer_to_original_text(spark):
    question = "Which river flows through Åby, and why?"
    essay = prose(1, 400)
    noisy_question = "WHICH   RIVER\nflows | through ÅBY and WHY"
    long_text = prose(2, 100_000)
    texts = {1: f"😀 … {noisy_question}!! {question}", 2: f"{long_text} {question}"}
    texts |= {3: essay[-900:], 4: "yes 2", 5: essay[:300]}
    items = [
        (7, question),
        (7, question),
        (None, essay),
        (8, "yes 2"),
        (9, None),
        (10, ""),
    ]
    matches = sorted(
        collect(
            find_benchmark_matches(
                documents(spark, texts), create_df(spark, items, ITEM_SCHEMA)
            )
        )
    )
    assert [row[:3] for row in matches] == [
        (1, 7, 0),
        (2, 7, 0),
        (3, None, 0),
        (4, 8, 0),
        (5, None, 0),
    ]
    assert [texts[row.doc_id][row.start : row.end] for row in matches[:2]] == [
        noisy_question,
        question[:-1],
    ]


def test_decontaminate_preserves_clean_documents_and_columns(spark):
    docs_df = create_dirty_documents_df(
        spark, {1: prose(1), 2: None, 3: prose(3) + prose(2)}
    )
    clean_df = decontaminate(docs_df, create_df(spark, [(1, prose(2))], ITEM_SCHEMA))
    assert clean_df.columns == docs_df.columns and sorted(
        row.doc_id for row in collect(clean_df)
    ) == [1, 2]


def test_empty_tables(spark):
    assert not collect(
        find_benchmark_matches(
            documents(spark, {1: prose(1), 2: ""}), create_df(spark, [], ITEM_SCHEMA)
        )
    )
    assert not collect(
        find_benchmark_matches(
            documents(spark, {}), create_df(spark, [(1, prose(1))], ITEM_SCHEMA)
        )
    )


def test_benchmark_leaks_match_brute_force_on_provided_data(spark, given_tables):
    texts = {
        doc_id: normalize_text(text)
        for doc_id, text in load_document_texts(given_tables).items()
    }
    items = {
        row.item_id: normalize_text(row.text).strip()
        for row in load(given_tables, "benchmark")
    }
    rows = collect(benchmark_leaks(spark, given_tables))
    assert sorted(row.doc_id for row in rows) == sorted(texts) and any(
        row.contaminated for row in rows
    )
    for row in rows:
        assert (row.edits == 0 and not row.excerpt) == any(
            item in texts[row.doc_id] for item in items.values()
        )
        assert not row.contaminated or row.edits == min_substring_edit_distance(
            items[row.item_id], texts[row.doc_id]
        )
