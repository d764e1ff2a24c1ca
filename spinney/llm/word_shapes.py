"""Tokenize text and extract word shape features, which describe a token's form rather than its content."""

from typing import NamedTuple

import numpy as np

from spinney.llm.characters import (
    DIGIT,
    LETTER,
    SYMBOL,
    UPPER,
    classify_code_points,
    code_points,
)

# Cue words of up to eight ASCII letters that signal PII. Words in the same group share a shape id.
CUE_WORDS = (
    "mr mrs ms miss dr prof herr frau mme mlle monsieur madame sr sra",
    "dear signed regards",
    "name nom nombre",
    "street road avenue lane drive",
    "phone tel telefon mobile call fax",
    "born birth birthday dob geboren",
    "ssn passport account iban",
    "token password passwort secret key",
    "at",
    "dot",
)
# Inclusive upper bound of each word length bucket. Words without digits share one bucket unless very short.
LENGTH_BUCKET_BOUNDS = (1, 2, 3, 4, 5, 8, 11, 15, 19, 31)
MAX_PLAIN_LENGTH_BUCKET = 2
# A token's features include the shapes of this many tokens on each side, within the same line.
CONTEXT_RADIUS = 3

FIRST_WORD_SHAPE = 128
FIRST_CUE_SHAPE = FIRST_WORD_SHAPE + 16 * (len(LENGTH_BUCKET_BOUNDS) + 1)
NUM_SHAPES = 2 * (FIRST_CUE_SHAPE + len(CUE_WORDS)) + 1
NUM_FEATURES = (2 * CONTEXT_RADIUS + 1) * NUM_SHAPES


class Tokens(NamedTuple):
    """Token start and end offsets, ``features`` indexed by (template, token), and token counts per line."""

    starts: np.ndarray
    ends: np.ndarray
    features: np.ndarray
    line_lengths: np.ndarray


def tokenize(text: str) -> Tokens:
    """Split text into alphanumeric runs and single symbols."""
    codes = code_points(text)
    classes = classify_code_points(codes)
    in_word = classes & (LETTER | DIGIT) > 0
    is_start, is_end = classes > 0, classes > 0
    is_boundary = ~(in_word[1:] & in_word[:-1])
    is_start[1:] &= is_boundary
    is_end[:-1] &= is_boundary
    starts = np.flatnonzero(is_start)
    ends = np.flatnonzero(is_end) + 1

    line_ends = np.searchsorted(starts, np.flatnonzero(codes == ord("\n")))
    line_lengths = np.diff(line_ends, prepend=0, append=len(starts))
    line_lengths = line_lengths[line_lengths > 0]
    positions = np.arange(len(starts)) + CONTEXT_RADIUS * np.repeat(
        np.arange(len(line_lengths)), line_lengths
    )
    padded = np.full(
        len(starts) + CONTEXT_RADIUS * (len(line_lengths) + 1), NUM_SHAPES - 1, np.int16
    )
    is_adjacent = starts == np.append(-1, ends)[:-1]
    padded[positions + CONTEXT_RADIUS] = (
        2 * _compute_shape_ids(codes, classes, starts, ends - starts) + is_adjacent
    )
    features = [
        padded[offset:].take(positions) + offset * NUM_SHAPES
        for offset in range(2 * CONTEXT_RADIUS + 1)
    ]
    return Tokens(starts, ends, np.array(features), line_lengths)


def _compute_shape_ids(
    codes: np.ndarray, classes: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Encode symbols by code point, cue words by group, and other words by character classes, case and length."""
    first_class = classes[starts]
    class_flags = np.bitwise_or.reduceat(classes, starts)
    buckets = np.searchsorted(
        LENGTH_BUCKET_BOUNDS, np.arange(LENGTH_BUCKET_BOUNDS[-1] + 2)
    ).take(lengths, mode="clip")
    buckets = np.where(
        class_flags & DIGIT, buckets, np.minimum(buckets, MAX_PLAIN_LENGTH_BUCKET)
    )
    word_shapes = (
        FIRST_WORD_SHAPE + 16 * buckets + 2 * class_flags + (first_class == UPPER)
    )

    cues = sorted(
        (int.from_bytes(word.encode(), "little"), group)
        for group, group_words in enumerate(CUE_WORDS)
        for word in group_words.split()
    )
    cue_keys, cue_groups = np.array(cues).T
    lowercased = (np.minimum(codes, 127).astype(np.uint8) | 32).tobytes() + bytes(8)
    masks = np.array([256**length - 1 for length in range(8)] + [-1, 0])
    token_keys = np.ndarray(len(codes), "<i8", lowercased, strides=(1,))[
        starts
    ] & masks.take(lengths, mode="clip")
    cue_indices = np.searchsorted(cue_keys[:-1], token_keys)
    word_shapes = np.where(
        cue_keys[cue_indices] == token_keys,
        FIRST_CUE_SHAPE + cue_groups[cue_indices],
        word_shapes,
    )
    return np.where(
        first_class == SYMBOL,
        np.minimum(codes[starts], FIRST_WORD_SHAPE - 1),
        word_shapes,
    )
