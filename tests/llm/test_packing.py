import os
import zlib
from collections import Counter
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from spinney.llm import tokens
from spinney.llm.packing import (
    build_sequences,
    tokenize_and_split,
    pack_pieces,
    plan_packs,
)
from spinney.llm.queries import packed_pieces
from spinney.llm.tokens import Encoder, WordEncoder
from tests.llm.samples import (
    documents,
    load_document_texts,
    prose,
    create_dirty_documents_df,
)
from tests.support import collect, group_rows

pytestmark = pytest.mark.skipif(
    "TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set"
)

EDGE_CASE_TEXTS = ["", " \n\t", "It's 12½, a.,b…", "e\u0301 \u0301x ΟΔΟΣ İ"]
EDGE_CASE_TEXTS += ["a\xa0b\x1cc\x85d", "x<|endoftext|>😀"]


@pytest.fixture(scope="module")
def encoder():
    return WordEncoder()


def encode_with_eos(encoder, text):
    return [*encoder.tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


def pack_sequentially(lengths, capacity):
    packs = []
    for length in sorted(lengths, reverse=True):
        packs.sort()
        if packs and packs[0] + length <= capacity:
            packs[0] += length
        else:
            packs.append(length)
    return sorted(packs)


def check_sequence_sizes(pieces):
    """Assert that each sequence's pieces are contiguous and return the sorted sequence sizes."""
    sizes = []
    for sequence_pieces in group_rows(
        sorted(pieces, key=lambda row: row.offset), lambda row: row.sequence_id
    ).values():
        *offsets, size = accumulate(
            (piece.length for piece in sequence_pieces), initial=0
        )
        assert [piece.offset for piece in sequence_pieces] == offsets
        sizes.append(size)
    return sorted(sizes)


@given(st.lists(st.text() | st.sampled_from(EDGE_CASE_TEXTS), min_size=1))
@settings(deadline=None)
def test_cached_word_encoding_matches_full_text_encoding(encoder, texts):
    for actual, expected in zip(
        encoder.encode(pa.array(texts)), Encoder.encode(encoder, pa.array(texts))
    ):
        assert actual.tolist() == expected.tolist()


def test_full_word_cache_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED_WORDS", 10)
    small_cache_encoder = WordEncoder()
    for text in map(prose, (1, 2, 1)):
        assert (
            small_cache_encoder.encode(pa.array([text]))[0].tolist()
            == encode_with_eos(small_cache_encoder, text)[:-1]
        )
    assert len(small_cache_encoder.words) == 10


def test_word_encoder_rejects_whitespace_preserving_tokenizer():
    with pytest.raises(ValueError, match="white space"):
        WordEncoder(Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


@given(st.lists(st.integers(1, 12), max_size=80))
def test_plan_matches_sequential_packing(lengths):
    steps = plan_packs(Counter(lengths), 12)
    sequence_sizes = Counter()
    for rank, length in enumerate(sorted(lengths, reverse=True)):
        step = max(step for step in steps if step.rank <= rank)
        pack_index, piece_index = divmod(rank - step.rank, step.each)
        assert (
            sequence_sizes[step.sequence + pack_index]
            == step.offset + piece_index * length
        )
        sequence_sizes[step.sequence + pack_index] += length
    assert sorted(sequence_sizes.values()) == pack_sequentially(lengths, 12)


def test_plan_size_does_not_grow_with_corpus():
    assert len(plan_packs({700: 10**12, 300: 10**13, 4096: 7}, 4096)) < 30
    with pytest.raises(ValueError, match="between 1 and 8"):
        plan_packs({9: 1}, 8)


def test_documents_round_trip_through_packed_sequences(spark, encoder, many_seams):
    texts = dict(
        enumerate(
            [
                None,
                *EDGE_CASE_TEXTS,
                *["equally long"] * 40,
                prose(1, 20_000),
                prose(2, 30),
            ]
        )
    )
    packed_df = pack_pieces(
        tokenize_and_split(create_dirty_documents_df(spark, texts), encoder, 256), 256
    )
    pieces = collect(packed_df)
    sequences = sorted(collect(build_sequences(packed_df, 256)))
    assert check_sequence_sizes(pieces) == pack_sequentially(
        [piece.length for piece in pieces], 256
    )
    restored = {doc_id: [] for doc_id in texts}
    for piece in sorted(pieces):
        sequence = sequences[piece.sequence_id]
        ids = np.frombuffer(sequence.ids, "<u4").tolist()
        assert (
            len(ids) == 256
            and not any(ids[sum(sequence.lengths) :])
            and piece.doc_id in sequence.doc_ids
        )
        assert piece.start == len(restored[piece.doc_id])
        restored[piece.doc_id] += ids[piece.offset : piece.offset + piece.length]
    assert restored == {
        doc_id: encode_with_eos(encoder, text) for doc_id, text in texts.items()
    }


def test_empty_input_produces_no_sequences(spark, encoder):
    assert not collect(
        build_sequences(pack_pieces(tokenize_and_split(documents(spark, {}), encoder)))
    )


def test_packed_pieces_query_has_little_padding(spark, encoder, given_tables):
    ids_by_doc = {
        doc_id: encode_with_eos(encoder, text)
        for doc_id, text in load_document_texts(given_tables).items()
    }
    pieces = collect(packed_pieces(spark, given_tables))
    for piece in pieces:
        token_ids = np.array(ids_by_doc[piece.doc_id], "<u4")
        assert piece.doc_tokens == len(token_ids)
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[piece.start : piece.start + piece.length]
        )
    sizes = check_sequence_sizes(pieces)
    assert max(sizes) <= 4096 and sum(sizes) == sum(
        map(len, ids_by_doc.values())
    ) > 0.99 * 4096 * len(sizes)
