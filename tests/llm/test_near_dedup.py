import random
from itertools import combinations

import numpy as np
import pytest

from spinney.llm import near_dedup
from spinney.llm.loners import find_loners
from spinney.llm.minhash import MinHasher
from spinney.llm.near_dedup import drop_near_duplicates, near_duplicates
from spinney.llm.queries import NEAR_DUPLICATE_GROUPS_SQL, near_duplicate_groups
from tests.llm.samples import (
    assert_matches_sql,
    documents,
    prose,
    create_dirty_documents_df,
)
from tests.support import assert_rows_equal, collect, create_df


def brute_force_near_dedup(texts, shingle_size):
    shingles, components = {}, {doc_id: {doc_id} for doc_id in texts}
    for doc_id, text in texts.items():
        words = (text or "").encode().lower().split()
        shingles[doc_id] = {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, bool(words)))
        }
    for left, right in combinations(texts, 2):
        if components[left] is not components[right] and shingles[left]:
            if 100 * len(shingles[left] & shingles[right]) >= 80 * len(
                shingles[left] | shingles[right]
            ):
                components |= dict.fromkeys(
                    merged := components[left] | components[right], merged
                )
    return [
        (
            doc_id,
            len(shingles[doc_id]),
            min(components[doc_id]),
            doc_id == min(components[doc_id]),
        )
        for doc_id in texts
    ]


def generate_near_duplicates(text, count, max_edits):
    rng = random.Random(count)
    for i in range(count):
        words = text.split()
        for pos in rng.sample(range(len(words)), rng.randint(1, max_edits)):
            words[pos] = f"changed{i}"
        yield " ".join(words)


def make_templated_pages(count):
    """Return pages that share a template, with a pairwise Jaccard similarity of about 0.73."""
    template = " ".join(f"fixed{i}" for i in range(109))
    return [f"{template} {prose(seed, 20)}" for seed in range(count)]


@pytest.fixture
def placed(monkeypatch):
    """Record the total number of tile rows in each comparison round."""
    counts, original_links = [], near_dedup._links

    def links_spy(tiles, details, test):
        counts.append(tiles.count())
        return original_links(tiles, details, test)

    monkeypatch.setattr(near_dedup, "_links", links_spy)
    return counts


def test_minhash_estimate_is_unbiased_with_bounded_variance():
    hasher = MinHasher(1, 0.8, 32, seed=0)
    match_counts = []
    for seed in range(300):
        words = [f"{seed}-{i}".encode() for i in range(100)]
        left, right = (
            hasher.signature(hasher.shingles(b" ".join(subset)))
            for subset in (words[:90], words[10:])
        )
        match_counts.append(sum(a == b for a, b in zip(left, right)))
    assert (
        np.mean(match_counts) == pytest.approx(205, abs=1.5)
        and np.std(match_counts) < 7.2
    )


@pytest.mark.parametrize(("words", "first_candidates"), [(2, 3), (5, 1)])
def test_components_match_brute_force(
    spark, many_seams, monkeypatch, words, first_candidates
):
    monkeypatch.setattr(near_dedup, "FIRST_CANDIDATES", first_candidates)
    monkeypatch.setattr(near_dedup, "BLOCK_SIGNATURES", 40)
    monkeypatch.setattr(near_dedup, "BLOCK_TEXTS", 20)
    monkeypatch.setattr(near_dedup, "CROWD", 5)
    long_text = prose(1, 40_000)
    chain_words = prose(2, 300).split()
    texts = [
        *(None, "", " \t", "one", " ONE\n", "É", "é", "two words", "words two"),
        *(long_text, f"{long_text} more"),
        *(
            " ".join(prose(3, 200).split()[: size + words - 1])
            for size in (63, 80, 100, 126)
        ),
        *(" ".join(chain_words[start : start + 100]) for start in range(0, 200, 10)),
        *[prose(4)] * 50,
        *generate_near_duplicates(prose(5, 100), 120, 24 // words),
        *(f"{prose(6, 40)} {prose(seed, 15)}" for seed in range(10, 60)),
    ]
    texts = dict(zip(random.Random(0).sample(range(-50, 2**40), len(texts)), texts))
    assert_rows_equal(
        near_duplicates(create_dirty_documents_df(spark, texts), words),
        brute_force_near_dedup(texts, words),
    )


def test_large_duplicate_cluster_needs_few_comparisons_per_document(spark, placed):
    docs = documents(
        spark, dict(enumerate(generate_near_duplicates(prose(0, 200), 1500, 1)))
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns and [
        row.doc_id for row in collect(deduped_df)
    ] == [0]
    assert sum(placed) <= 15 * 1500


def test_templated_pages_skip_all_pairs_comparison(spark, placed):
    pages = make_templated_pages(4000)
    docs = documents(
        spark, dict(enumerate([*pages, *(f"{page} again" for page in pages[:50])]))
    )
    duplicates_df = (
        near_duplicates(docs, 2).filter("NOT kept").select("doc_id", "component_id")
    )
    assert_rows_equal(duplicates_df, [(4000 + doc_id, doc_id) for doc_id in range(50)])
    assert sum(placed[:2]) <= 12 * 4050 and sum(placed[2:]) == 0


def test_template_only_document_connects_all_templated_pages(spark):
    pages = make_templated_pages(1000)
    docs = documents(spark, dict(enumerate([*pages, " ".join(pages[0].split()[:109])])))
    assert {row.component_id for row in collect(near_duplicates(docs, 2))} == {0}


def test_finds_documents_below_threshold_with_all_other_components(spark):
    def make_row(doc_id, component, num_shared, num_unique):
        words = [f"{num_shared}-{i}" for i in range(num_shared)] + [
            f"{doc_id}:{i}" for i in range(num_unique)
        ]
        return doc_id, component, " ".join(words).encode()

    at_threshold = (8, 1)
    below_threshold = (79, 10)
    same_component = (50, 1)
    rows = [
        make_row(1, 1, *at_threshold),
        make_row(2, 2, *at_threshold),
        make_row(3, 3, *below_threshold),
        make_row(4, 4, *below_threshold),
    ]
    rows += [
        make_row(5, 5, *same_component),
        make_row(6, 5, *same_component),
        (7, 7, b""),
    ]
    docs = create_df(spark, rows, "doc_id bigint, component bigint, text binary")
    assert_rows_equal(
        find_loners(docs, MinHasher(1, 0.8, 32, seed=0)), [(3,), (4,), (5,), (6,)]
    )


def test_empty_input(spark):
    assert not collect(near_duplicates(documents(spark, {})))


def test_near_duplicate_groups_query_matches_sql(spark, given_tables):
    assert_matches_sql(
        near_duplicate_groups(spark, given_tables),
        given_tables,
        NEAR_DUPLICATE_GROUPS_SQL,
    )
