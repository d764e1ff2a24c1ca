"""Store many texts in one contiguous UTF-8 buffer for zero-copy slicing."""

import re

import numpy as np
import pyarrow as pa

LOWERCASE_TABLE = np.frombuffer(bytes(range(256)).lower(), np.uint8)


def build_byte_mask(pattern: bytes) -> np.ndarray:
    """Build a 256-entry boolean lookup table of the byte values that match a regex character class."""
    return np.array(
        [bool(re.fullmatch(pattern, bytes([value]))) for value in range(256)]
    )


def to_text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets, from 0 through the buffer length."""
    texts = texts.cast(pa.large_binary())
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_text_buffer(data: np.ndarray, offsets: np.ndarray) -> pa.LargeStringArray:
    """Build an Arrow string array by splitting a byte buffer at ascending offsets."""
    offset_buffer = pa.py_buffer(np.ascontiguousarray(offsets, np.int64))
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, offset_buffer, pa.py_buffer(data)
    )


def find_word_starts(
    data: np.ndarray, offsets: np.ndarray, byte_mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return masks of word bytes (per a ``build_byte_mask`` table) and of word starts within each text."""
    in_word = byte_mask[data]
    prev_in_word = np.append(False, in_word)
    prev_in_word[offsets] = False
    return in_word, in_word & ~prev_in_word[:-1]


def split_words(
    texts: pa.Array, byte_mask: np.ndarray
) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return dictionary-encoded, ASCII-lowercased words and their offsets in the ``to_text_buffer`` bytes."""
    data, offsets = to_text_buffer(texts)
    in_word, is_word_start = find_word_starts(data, offsets, byte_mask)
    word_bytes = LOWERCASE_TABLE[data[in_word]]
    words = from_text_buffer(
        word_bytes, np.append(np.flatnonzero(is_word_start[in_word]), len(word_bytes))
    )
    return words.cast(pa.binary()).dictionary_encode(), np.flatnonzero(is_word_start)
