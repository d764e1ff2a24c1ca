"""Encode texts as token ids using a given ``tokenizers`` vocabulary."""

import os
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

WORD_VOCABULARY_FILE = "word_bpe_49k.json"
# Maximum number of words in each worker's token id cache.
REMEMBERED_WORDS = 2_000_000
WORDS_PER_CALL = 1000


class Encoder:
    """Encodes whole texts without special tokens. The tokenizer is loaded on the driver and sent to executors."""

    def __init__(self, path: str | Path):
        self.tokenizer = Tokenizer.from_file(str(path))
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each text."""
        encodings = self.tokenizer.encode_batch_fast(
            texts.to_pylist(), add_special_tokens=False
        )
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), np.uint32
        )
        return ids, np.fromiter(map(len, encodings), np.int64)


class WordEncoder(Encoder):
    """Produces the same ids as ``Encoder`` several times faster by caching each distinct word's ids per worker.

    The tokenizer must split on and discard whitespace, and split between letters and punctuation.
    The default vocabulary is ``word_bpe_49k.json`` in the ``TOKENIZER_DIR`` directory.
    """

    def __init__(self, path: str | Path | None = None):
        super().__init__(
            path or Path(os.environ["TOKENIZER_DIR"], WORD_VOCABULARY_FILE)
        )
        self.words = pa.array([], pa.string())
        self.ids = pa.array([], pa.list_(pa.uint32()))
        probe = pa.array([" Two  plain words,\tthen\nanother line... "])
        if not np.array_equal(self.encode(probe)[0], super().encode(probe)[0]):
            raise ValueError(
                "this vocabulary doesn't split at white space and punctuation; use Encoder"
            )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each text."""
        word_lists = pc.ascii_split_whitespace(
            _separate_punctuation(texts.cast(pa.string()))
        )
        dict_encoded = (
            pa.chunked_array([self.words, word_lists.flatten()])
            .dictionary_encode()
            .chunks[-1]
        )
        dictionary_ids = pa.concat_arrays(
            [self.ids, self._encode_words(dict_encoded.dictionary[len(self.words) :])]
        )
        self.words, self.ids = (
            dict_encoded.dictionary[:REMEMBERED_WORDS],
            dictionary_ids[:REMEMBERED_WORDS],
        )
        token_ids = dictionary_ids.take(dict_encoded.indices)
        return token_ids.values.to_numpy(), np.diff(
            token_ids.offsets.to_numpy()[word_lists.offsets.to_numpy()]
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Return each word's token ids. Lowercase ASCII words need no normalization or pre-tokenization."""
        is_plain = pc.and_(pc.ascii_is_alpha(words), pc.ascii_is_lower(words)).to_numpy(
            zero_copy_only=False
        )
        chunks = [self.ids[:0]]
        for mask, tokenizer in (
            (~is_plain, self.tokenizer),
            (is_plain, Tokenizer(self.tokenizer.model)),
        ):
            for batch in batched(
                words.filter(mask).to_numpy(zero_copy_only=False), WORDS_PER_CALL
            ):
                encoding = tokenizer.encode(
                    batch, is_pretokenized=True, add_special_tokens=False
                )
                offsets = np.searchsorted(encoding.word_ids, np.arange(len(batch) + 1))
                chunks.append(
                    pa.ListArray.from_arrays(
                        offsets, pa.array(encoding.ids, pa.uint32())
                    )
                )
        return pa.concat_arrays(chunks).take(
            np.argsort(np.argsort(is_plain, kind="stable"), kind="stable")
        )


def _separate_punctuation(texts: pa.StringArray) -> pa.StringArray:
    """Insert a space between a lowercase letter and a period or comma to reduce the number of distinct words."""
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int32, len(texts) + 1, 4 * texts.offset)
    raw = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    punct_indices = np.flatnonzero((raw[1:] == ord(".")) | (raw[1:] == ord(","))) + 1
    punct_indices = punct_indices[
        (raw[punct_indices - 1] >= ord("a")) & (raw[punct_indices - 1] <= ord("z"))
    ]
    new_offsets = pa.py_buffer(
        (offsets + np.searchsorted(punct_indices, offsets)).astype(np.int32)
    )
    return pa.StringArray.from_buffers(
        len(texts), new_offsets, pa.py_buffer(np.insert(raw, punct_indices, ord(" ")))
    )
