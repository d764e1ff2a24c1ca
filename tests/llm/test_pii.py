"""All names, numbers, addresses and secrets in this module are synthetic test data."""

import re
from hashlib import sha256
from itertools import product

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from spinney.llm.crf import Chain, TimeMajorBatch
from spinney.llm.pii import find_personal_data, train_tagger
from spinney.llm.pii_examples import LABELLED_SCHEMA, generate_training_examples
from spinney.llm.pii_patterns import find_pattern_spans
from spinney.llm.queries import personal_data
from tests.llm.samples import (
    documents,
    load_document_texts,
    prose,
    create_dirty_documents_df,
)
from tests.support import assert_rows_equal, collect, create_df

SEQUENCE_LENGTHS = np.array([2, 4, 1, 4, 3])
TEXT_FRAGMENTS = [
    *"a@.- +(é٣0",
    "b.c",
    "1.",
    "255",
    "256",
    "00",
    "4111",
    "1111 1111 1111",
]


@pytest.fixture(scope="module")
def tagger(spark):
    return train_tagger(generate_training_examples(spark))


def find_reference_spans(text):
    def is_luhn_valid(digits):
        doubled = "".join(
            str(int(digit) << i % 2) for i, digit in enumerate(digits[::-1])
        )
        return sum(map(int, doubled)) % 10 == 0

    detectors = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda value, digits: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value, digits: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda value, digits: 16 <= len(digits) <= 19 and is_luhn_valid(digits),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value, digits: 8 <= len(digits) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in detectors.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    ]


def make_small_chain():
    rng = np.random.default_rng(0)
    chain = Chain(rng.normal(size=(6, 3)), rng.normal(size=(3, 3)))
    return (
        chain,
        rng.integers(6, size=(2, SEQUENCE_LENGTHS.sum())),
        rng.integers(3, size=SEQUENCE_LENGTHS.sum()),
    )


def score_all_paths(chain, features):
    """Yield one dict per sequence, mapping every possible label path to its score."""
    for emissions in np.split(
        chain.weights[features].sum(axis=0), np.cumsum(SEQUENCE_LENGTHS)[:-1]
    ):
        yield {
            path: emissions[range(len(path)), path].sum()
            + chain.transitions[path[:-1], path[1:]].sum()
            for path in product(range(3), repeat=len(emissions))
        }


@given(
    st.lists(st.sampled_from(TEXT_FRAGMENTS), min_size=30, max_size=200).map("".join)
)
def test_pattern_spans_match_reference_regexes(text):
    assert find_pattern_spans(text) == find_reference_spans(text)


def test_finds_adjacent_matches_and_scans_long_runs_in_linear_time():
    assert find_pattern_spans("a@b.c_d@e.f") == [("email", 0, 5), ("email", 5, 11)]
    assert find_pattern_spans(f"{'a' * 500_000} @ {'1' * 200_000}.1.1.1") == []


def test_viterbi_finds_highest_scoring_path():
    chain, features, _ = make_small_chain()
    expected = [
        label
        for paths in score_all_paths(chain, features)
        for label in max(paths, key=paths.get)
    ]
    assert chain.decode(features, SEQUENCE_LENGTHS).tolist() == expected


def test_log_likelihood_gradient_matches_finite_differences():
    chain, features, labels = make_small_chain()
    batch = TimeMajorBatch(SEQUENCE_LENGTHS)
    gold_paths = np.split(labels, np.cumsum(SEQUENCE_LENGTHS)[:-1])

    def log_likelihood():
        scored = zip(score_all_paths(chain, features), gold_paths)
        return sum(
            scores[tuple(gold)] - np.logaddexp.reduce(list(scores.values()))
            for scores, gold in scored
        )

    gradients = chain.gradient(features[:, batch.order], batch, labels[batch.order])
    baseline = log_likelihood()
    for parameters, gradient in zip((chain.weights, chain.transitions), gradients):
        for index in np.ndindex(parameters.shape):
            parameters[index] += 1e-6
            assert (log_likelihood() - baseline) / 1e-6 == pytest.approx(
                gradient[index], abs=1e-4
            )
            parameters[index] -= 1e-6


def test_tagger_precision_and_recall_on_held_out_examples(spark, tagger):
    examples = collect(generate_training_examples(spark, 600, seed=1))
    expected = {
        (i, *span.values())
        for i, example in enumerate(examples)
        for span in example.spans
    }
    batch_spans = tagger.spans([example.text for example in examples])
    predicted = {(i, *span) for i, spans in enumerate(batch_spans) for span in spans}
    assert len(predicted & expected) >= 0.9 * max(len(predicted), len(expected))
    assert batch_spans[:50] == [
        tagger.spans([example.text])[0] for example in examples[:50]
    ]


def test_masks_both_pattern_and_tagger_spans(spark, tagger):
    long_line = prose(0, 30_000)
    cases = {
        None: "",
        "": "",
        " \n": " \n",
        "😀 write to jo.doe@mail.test or 10.0.0.255 today": "😀 write to [email] or [ip] today",
        "ask Dr. Jördis Quill about it, or ring 202-555-0143": "ask Dr. [name] about it, or ring [phone]",
        "we met at 12 Elm Street in May 2020.": "we met at [address] in May 2020.",
        "Great Britain won.\nSpain lost": "Great Britain won.\nSpain lost",
        f'the token = "{"0a1b" * 9}" leaked': 'the token = "[secret]" leaked',
        f"{long_line} 4111 1111 1111 1111": f"{long_line} [card]",
        "+1.2.3.44444 +44 20 7946 0000": "[phone] [phone]",
    }
    expected = list(enumerate(cases.values()))
    expected += [expected[-1], (expected[-1][0], ""), (None, expected[-1][1])]
    masked_df = find_personal_data(
        create_dirty_documents_df(spark, dict(enumerate(cases))), tagger, mask=True
    )
    assert_rows_equal(masked_df.drop("spans"), expected)


def test_empty_input(spark, tagger):
    assert not collect(find_personal_data(documents(spark, {}), tagger))
    assert train_tagger(create_df(spark, [], LABELLED_SCHEMA)).spans(
        ["Mr. Nobody", ""]
    ) == [[], []]


def test_personal_data_query_matches_reference(spark, given_tables):
    texts = load_document_texts(given_tables)
    rows = collect(personal_data(spark, given_tables))
    assert len(rows) == len(texts)
    for row in rows:
        reference_spans = find_reference_spans(texts[row.doc_id])
        formatted_spans = [":".join(map(str, span)) for span in reference_spans]
        assert row[1:5] == tuple(
            map(
                [span[0] for span in reference_spans].count,
                ("email", "ip", "card", "phone"),
            )
        )
        assert row.base_sha256 == sha256(",".join(formatted_spans).encode()).hexdigest()
        assert set(formatted_spans) <= set(row.spans.split(","))
        assert not row.spans or re.search("[0-9@]", texts[row.doc_id])
