"""Text processing on NumPy arrays of Unicode code points."""

import numpy as np

SPACE = ord(" ")
# Character class bit flags. Whitespace has no flag set.
LOWER, UPPER, DIGIT, SYMBOL = 1, 2, 4, 8
LETTER = LOWER | UPPER
# All letters and digits are in the first four Unicode planes.
TABLE_SIZE = 0x40000
# An odd number near 2**64 divided by the golden ratio, for multiplicative hashing.
GOLDEN_RATIO_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _tables() -> tuple[np.ndarray, np.ndarray]:
    codes = np.arange(TABLE_SIZE, dtype=np.uint32)
    chars = codes.view("U1")
    predicates = [
        np.strings.isupper,
        np.strings.isalpha,
        np.strings.isdecimal,
        np.strings.isspace,
    ]
    classes = np.select(
        [pred(chars) for pred in predicates], [UPPER, LOWER, DIGIT, 0], SYMBOL
    ).astype(np.uint8)
    chars[classes == UPPER] = [char.lower()[0] for char in chars[classes == UPPER]]
    return classes, np.where(classes & (LETTER | DIGIT), codes, SPACE)


CLASSES, FOLDED = _tables()


def code_points(text: str) -> np.ndarray:
    """Convert text to an array of Unicode code points."""
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def classify_code_points(codes: np.ndarray) -> np.ndarray:
    """Return the character class of each code point."""
    return CLASSES.take(codes, mode="clip")


def folded(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Normalize text to lowercase letters and digits, collapsing the separators after each word to a space.

    Returns the normalized code points and a mask of their positions among the original code points.
    """
    codes = FOLDED.take(code_points(text.decode(errors="replace")), mode="clip")
    keep_mask = codes != SPACE
    keep_mask[1:] |= codes[:-1] != SPACE
    return codes.compress(keep_mask), keep_mask


def hash_ngrams(data: bytes, size: int) -> np.ndarray:
    """Hash every n-gram of ``size`` bytes (at most 8). The high bits of each hash are the best mixed."""
    windows = np.ndarray(
        max(0, len(data) - size + 1), "<u8", data + bytes(8), strides=(1,)
    )
    return (windows & np.uint64(256**size - 1)) * GOLDEN_RATIO_MULTIPLIER
