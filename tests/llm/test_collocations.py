import random
import re
from collections import Counter
from string import ascii_lowercase, ascii_uppercase

import pytest

from spinney.llm import queries
from spinney.llm.collocations import score_collocations, top_collocations
from spinney.llm.phrase_edges import Edges
from spinney.llm.phrase_graph import PhraseGraph, build_phrase_graph
from tests.llm.samples import assert_matches_sql, prose, with_clashing_columns
from tests.support import assert_rows_equal, collect, create_df

ASCII_LOWERCASE_TABLE = str.maketrans(ascii_uppercase, ascii_lowercase)


def create_corpus_df(spark, rows):
    return with_clashing_columns(
        create_df(spark, rows, "lang string, text string").selectExpr(
            "*", "1 AS phrase"
        )
    )


def count_ngrams(rows, order):
    counts = Counter()
    for lang, text in rows:
        for segment in re.split(
            "[.,;:!?\n-\r]", (text or "").translate(ASCII_LOWERCASE_TABLE)
        ):
            words = re.findall("[^ \t]+", segment)
            for size in range(1, order + 1):
                for start in range(len(words) - size + 1):
                    counts[
                        "und" if lang is None else lang,
                        tuple(words[start : start + size]),
                    ] += 1
    return counts


def rank_collocations(rows, order, min_count, top_k):
    counts = count_ngrams(rows, order)
    scored_by_lang = {}
    candidates = {
        key: freq
        for key, freq in counts.items()
        if len(key[1]) > 1 and freq >= min_count
    }
    subsumed = {
        (lang, words[start:stop])
        for (lang, words), freq in candidates.items()
        for stop in range(len(words) + 1)
        for start in range(stop)
        if stop - start < len(words)
        and 100 * freq >= 80 * counts[lang, words[start:stop]]
    }
    for lang, words in candidates.keys() - subsumed:
        freq = counts[lang, words]
        splits = [
            (k, counts[lang, words[:k]], counts[lang, words[k:]])
            for k in range(1, len(words))
        ]
        score, _, left, right = min(
            (2_000_000 * freq // (left + right), k, left, right)
            for k, left, right in splits
        )
        scored_by_lang.setdefault(lang, []).append(
            (-score, -freq, " ".join(words).encode(), left, right)
        )
    for lang, scored_phrases in scored_by_lang.items():
        total_words = sum(
            count
            for key, count in counts.items()
            if key[0] == lang and len(key[1]) == 1
        )
        for rank, (score, freq, phrase, left, right) in enumerate(
            sorted(scored_phrases)[:top_k], 1
        ):
            yield lang, rank, phrase.decode(), -freq, left, right, total_words, -score


def make_edge_case_corpus():
    rng = random.Random(0)
    parts = [
        "a ",
        "A ",
        "b\t",
        "c  ",
        "É ",
        "é ",
        "😀 ",
        "￮ ",
        "new york ",
        "x-y\xa0z ",
        ".",
        "?\r",
        "\x0b",
    ]
    rows = [
        (rng.choice(["en", "", None, "und"]), "".join(rng.choices(parts, k=60)))
        for _ in range(200)
    ]
    rows += [
        ("en", None),
        (None, ""),
        ("de", " \t,,"),
        ("loop", "la " * 500),
        ("loop", "ti ta " * 200),
    ]
    return (
        rows
        + [("long", prose(1, 1500))] * 4
        + [("short", "one. one two; one two three")] * 5
    )


@pytest.mark.parametrize(
    ("order", "least", "top"), [(4, 3, 2000), (3, 4, 7), (2, 1, 50)]
)
def test_top_collocations_match_brute_force(
    spark, many_seams, limit_rows, order, least, top
):
    limit_rows(100)
    rows = make_edge_case_corpus()
    graph = build_phrase_graph(
        create_corpus_df(spark, rows).repartition(3), order, least
    )
    assert_rows_equal(
        top_collocations(graph, top), list(rank_collocations(rows, order, least, top))
    )


def test_unary_paths_are_compacted_up_to_branches_and_segment_boundaries(spark):
    rows = [
        ("en", "a b c d e f g. b c d e x"),
        ("en", "p q r s t u v w. p q r s t"),
    ] * 2
    graph = build_phrase_graph(create_corpus_df(spark, rows), min_count=2)
    paths = {("".join(row.words), row.count) for row in collect(graph.paths)}
    assert paths == {
        ("abcd", 2),
        ("bcde", 4),
        ("cdefg", 2),
        ("cdex", 2),
        ("pqrst", 4),
        ("rstuvw", 2),
    }
    interior_nodes = {"d e f", "q r s", "s t u", "t u v"}
    expected = {
        " ".join(words): count for (_, words), count in count_ngrams(rows, 3).items()
    }
    actual = {row.phrase: row.count for row in collect(graph.shorter)}
    assert actual == {
        phrase: count
        for phrase, count in expected.items()
        if phrase not in interior_nodes
    }
    assert_rows_equal(graph.totals, [("en", 50)])


def test_skewed_bigram_node_and_edge_do_not_create_oversized_ranges(
    spark, limit_rows, tally
):
    limit_rows(50)
    rows = [
        ("en", f"hot pair {i} x. a hot node {i}. one very hot edge") for i in range(600)
    ]
    oversized_count = tally(Edges, "flows", lambda edges: len(edges.rows) > 100)
    graph = build_phrase_graph(create_corpus_df(spark, rows), min_count=2)
    assert_rows_equal(
        top_collocations(graph, 99), list(rank_collocations(rows, 4, 2, 99))
    )
    assert oversized_count.value == 0


def test_long_repeated_passage_compacts_to_single_path(spark):
    words = [f"w{i}" for i in range(700)]
    graph = build_phrase_graph(create_corpus_df(spark, [("en", " ".join(words))] * 30))
    assert_rows_equal(graph.paths, [("en", words, 30)])


def test_scoring_large_counts_avoids_int64_overflow(spark):
    freq = 3 * 10**18 + 1
    left = 4 * 10**18
    right = 9 * 10**18
    rows = [("en", "a b", 2, freq), ("en", "a", 1, left), ("en", "b", 1, right)]
    graph = PhraseGraph(
        3,
        create_df(spark, [], "lang string, words array<string>, count bigint"),
        create_df(spark, rows, "lang string, phrase string, size int, count bigint"),
        create_df(spark, [("en", right)], "lang string, n bigint"),
    )
    assert_rows_equal(
        score_collocations(graph),
        [("en", "a b", freq, left, right, right, 2_000_000 * freq // (left + right))],
    )


def test_corpus_without_words_returns_no_phrases(spark):
    for rows in ([], [(None, None), ("en", " . ")]):
        assert (
            collect(
                top_collocations(
                    build_phrase_graph(create_corpus_df(spark, rows)), 2000
                )
            )
            == []
        )


def test_query_matches_reference_sql(spark, given_tables):
    result_df = queries.phrase_collocations(spark, given_tables)
    assert result_df.count() > 100
    assert_matches_sql(result_df, given_tables, queries.PHRASE_COLLOCATIONS_SQL)
