"""Word shingling, MinHash signatures, and approximate and exact Jaccard similarity checks."""

import math
from collections.abc import Sequence
from fractions import Fraction

import numpy as np
from xxhash import xxh3_64_intdigest

from spinney.limits import require_positive
from spinney.llm.characters import GOLDEN_RATIO_MULTIPLIER

# Number of MinHash values in a document's label for one tree; each contributes one byte.
LABEL_DIGITS = 8
# Maximum probability that a pair exactly at the threshold shares no region in any tree.
FALSE_NEGATIVE_RATE = 1e-5
# The approximate check only rejects pairs more than this many standard deviations below the threshold.
NUM_STD_DEVS = 5
# Maximum number of matrix cells allocated at a time.
CELLS_PER_BATCH = 1 << 21
SHINGLES_PER_BATCH = 512


class MinHasher:
    """MinHash configuration for finding documents with similar sets of ``words``-word shingles."""

    def __init__(self, words: int, similarity: float, trees: int, seed: int):
        require_positive("words", words)
        if not 0 < similarity <= 1:
            raise ValueError(
                f"similarity must be above 0 and at most 1, not {similarity}"
            )
        depths = [
            d
            for d in range(1, LABEL_DIGITS + 1)
            if (1 - similarity**d) ** trees <= FALSE_NEGATIVE_RATE
        ]
        if not depths:
            raise ValueError(
                f"{trees} trees are too few for a similarity of {similarity}"
            )
        self.words = words
        self.trees = trees
        self.min_depth = max(depths)
        self.similarity = Fraction(similarity).limit_denominator()
        num_hashes = trees * LABEL_DIGITS
        expected = num_hashes * similarity
        self.least_agreement = expected - NUM_STD_DEVS * math.sqrt(
            expected * (1 - similarity)
        )
        self.multipliers = (
            np.random.default_rng(seed).integers(
                2**32, size=num_hashes, dtype=np.uint32
            )
            | 1
        )

    def shingles(self, text: bytes) -> np.ndarray:
        """Return sorted, distinct 64-bit shingle hashes. Words too few to fill a shingle still form one."""
        word_hashes = np.fromiter(
            map(xxh3_64_intdigest, text.lower().split()), np.uint64
        )
        hashes = word_hashes
        for offset in range(1, min(self.words, len(word_hashes))):
            hashes = hashes[:-1] * GOLDEN_RATIO_MULTIPLIER + word_hashes[offset:]
        hashes = np.sort(hashes)
        return np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])

    def signature(self, shingles: np.ndarray) -> bytes:
        """Return the MinHash signature of a shingle set: its labels for all trees, concatenated."""
        keys = (shingles >> np.uint64(32)).astype(np.uint32)
        min_hashes = np.full(len(self.multipliers), 2**32 - 1, np.uint32)
        for start in range(0, len(keys), SHINGLES_PER_BATCH):
            permuted = keys[start : start + SHINGLES_PER_BATCH, None] * self.multipliers
            np.minimum(min_hashes, permuted.min(axis=0), out=min_hashes)
        return (
            (min_hashes * GOLDEN_RATIO_MULTIPLIER >> np.uint64(56))
            .astype(np.uint8)
            .tobytes()
        )

    def may_be_similar(
        self, signatures: Sequence[bytes], left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        """Return a ``left`` by ``right`` mask of the pairs whose signatures match in enough positions."""
        digits = np.frombuffer(b"".join(signatures), np.uint8).reshape(
            len(signatures), -1
        )
        right_digits = digits[right]
        step = max(1, CELLS_PER_BATCH // right_digits.size)
        masks = (
            digits[left[start : start + step], None] == right_digits
            for start in range(0, len(left), step)
        )
        match_counts = (
            np.bitwise_count(mask.view(np.uint64)).sum(axis=2, dtype=np.uint16)
            for mask in masks
        )
        return np.concatenate(
            [counts >= self.least_agreement for counts in match_counts]
        )

    def are_similar(
        self, texts: Sequence[bytes], left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        """Return a ``left`` by ``right`` mask of pairs whose exact Jaccard similarity meets the threshold."""
        sets = [self.shingles(text) for text in texts]
        sizes = np.array([len(shingles) for shingles in sets])
        all_shingles = np.concatenate(sets)
        order = np.argsort(all_shingles, kind="stable")
        is_repeat = np.append(False, np.diff(all_shingles[order]) == 0)
        is_shared = is_repeat | np.append(is_repeat[1:], False)
        row = np.repeat(np.arange(len(sets)), sizes)[order[is_shared]]
        col = np.cumsum(~is_repeat[is_shared]) - 1

        intersection = np.zeros((len(left), len(right)), np.int64)
        step = max(1, CELLS_PER_BATCH // len(sets))
        for start in range(0, col.max(initial=-1) + 1, step):
            chunk = slice(*np.searchsorted(col, [start, start + step]))
            incidence = np.zeros((len(sets), col[chunk][-1] - start + 1), np.float32)
            incidence[row[chunk], col[chunk] - start] = 1
            intersection += (incidence[left] @ incidence[right].T).astype(np.int64)
        union = sizes[left, None] + sizes[right] - intersection
        return (
            intersection * self.similarity.denominator
            >= union * self.similarity.numerator
        )
