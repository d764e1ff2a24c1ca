import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from spinney.limits import BROADCAST_ROWS_KEY
from spinney.llm import queries
from spinney.llm.lexical_index import build_index
from spinney.llm.lexical_search import TopKCollector, ImpactStrata, search
from tests.llm.samples import (
    assert_matches_sql,
    documents,
    prose,
    create_dirty_documents_df,
    with_clashing_columns,
)
from tests.support import assert_rows_equal, collect, create_df


def count_terms(text):
    return Counter(
        re.findall(
            rb"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").encode().lower()
        )
    )


def compute_length_norms(texts, b=90):
    lengths = {
        doc_id: n for doc_id, text in texts.items() if (n := count_terms(text).total())
    }
    return {
        doc_id: 100 - b + b * n * len(lengths) // sum(lengths.values())
        for doc_id, n in lengths.items()
    }


def brute_force_bm25(texts, items, k, b=90, k1=8):
    length_norms = compute_length_norms(texts, b)
    docs = {doc_id: count_terms(texts[doc_id]) for doc_id in length_norms}
    doc_freqs = Counter(term for terms in docs.values() for term in terms)
    idf = {
        term: math.floor(
            1000 * math.log((2 * len(docs) + 2) / (2 * doc_freqs[term] + 1))
        )
        for term in doc_freqs
    }
    for item_id, text in items.items():
        query_terms, scores = count_terms(text), {}
        for doc_id, tf in docs.items():
            term_scores = (
                idf[term]
                * (10**9 * tf[term] // (1000 * tf[term] + k1 * length_norms[doc_id]))
                for term in query_terms & tf
            )
            scores[doc_id] = sum(term_scores)
        top_hits = sorted(
            (-score, doc_id) for doc_id, score in scores.items() if score
        )[:k]
        yield from (
            (item_id, rank, doc_id, -score)
            for rank, (score, doc_id) in enumerate(top_hits, 1)
        )


def create_items_df(spark, rows):
    return with_clashing_columns(
        create_df(spark, rows, "item_id bigint, text string").selectExpr(
            "*", "1 AS term"
        )
    )


def make_edge_case_texts():
    rng = random.Random(0)
    words = [
        "The",
        "the",
        "É",
        "é",
        "x_y",
        "a1",
        "😀",
        "no\xa0break",
        "\0",
        *prose(0, 60).split(),
    ]
    weights = [1 / (rank + 1) for rank in range(len(words))]
    texts = {
        doc_id: " ".join(rng.choices(words, weights, k=rng.choice([1, 5, 5, 40])))
        for doc_id in range(200)
    }
    texts |= dict.fromkeys(range(300, 400), "equal copies of the text")
    return texts | {-1: None, -2: "", -3: "?!", 2**40: "the " * 3000 + prose(2, 3000)}


@pytest.mark.parametrize(
    ("k", "b", "k1", "block_terms"),
    [(10, 90, 8, 100_000), (3, 100, 12, 1500), (500, 0, 1, 999)],
)
def test_search_matches_brute_force_bm25(
    spark, many_seams, configure, k, b, k1, block_terms
):
    configure({BROADCAST_ROWS_KEY: block_terms})
    texts = make_edge_case_texts()
    items = {doc_id: texts[doc_id] for doc_id in (*range(12), 300, -1, -2, -3, 2**40)}
    items |= {50: "unheard", 51: "THE the, é"}
    items_df = create_items_df(
        spark, [*items.items(), (51, items[51]), (51, ""), (None, "the")]
    )
    index = build_index(create_dirty_documents_df(spark, texts), b, segment_terms=30)
    assert_rows_equal(
        search(index, items_df, k, k1), list(brute_force_bm25(texts, items, k, b, k1))
    )


def test_segments_store_all_postings_by_stratum_and_descending_frequency(spark):
    texts, actual = make_edge_case_texts(), {}
    length_norms = compute_length_norms(texts)
    for segment in collect(
        build_index(documents(spark, texts), segment_terms=50).segments
    ):
        assert {length_norms[doc_id] for doc_id in segment.doc_ids} == {segment.m}
        assert (
            sum(count_terms(texts[doc_id]).total() for doc_id in segment.doc_ids[:-1])
            < 50
        )
        postings, previous_tf = iter(segment.postings), {}
        for term, tf, size in zip(segment.terms, segment.tfs, segment.sizes):
            assert tf < previous_tf.get(term, math.inf)
            previous_tf[term] = tf
            for _ in range(size):
                actual.setdefault(segment.doc_ids[next(postings)], Counter())[
                    term
                ] += tf
    assert actual == {doc_id: count_terms(texts[doc_id]) for doc_id in length_norms}


def test_prunes_strata_with_low_score_bounds(spark):
    texts = {doc_id: "needle " + "hay " * (400 - doc_id) for doc_id in range(400)}
    segments = (
        build_index(documents(spark, texts).coalesce(1))
        .segments.toArrow()
        .combine_chunks()
    )
    strata = ImpactStrata(segments.to_batches()[0], pa.array([b"needle"]), 8)
    collector = TopKCollector(3)
    num_visited = strata.visit(np.array([0]), np.array([1000]), collector)
    assert num_visited <= 4 and len(segments) > 150
    length_norms = compute_length_norms(texts)
    assert (
        collector.doc_ids.tolist()
        == sorted(texts, key=lambda doc_id: (length_norms[doc_id], doc_id))[:3]
    )


def test_term_in_every_document_returns_no_hits(spark):
    index = build_index(
        documents(spark, dict.fromkeys(range(600), "all") | {600: "all rare"})
    )
    hits = collect(search(index, create_items_df(spark, [(1, "all"), (2, "all rare")])))
    assert [row[:3] for row in hits] == [(2, 1, 600)]


def test_empty_tables(spark):
    cases = [
        ({}, [(1, "word")]),
        ({1: None}, [(1, "word")]),
        ({1: "word"}, []),
        ({1: "a"}, [(1, "")]),
    ]
    for texts, items in cases:
        assert (
            collect(
                search(
                    build_index(documents(spark, texts)), create_items_df(spark, items)
                )
            )
            == []
        )


def test_query_matches_reference_sql(spark, given_tables):
    result_df = queries.benchmark_search_hits(spark, given_tables)
    assert_matches_sql(result_df, given_tables, queries.BENCHMARK_SEARCH_HITS_SQL)
