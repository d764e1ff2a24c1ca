"""Fast byte-level BPE tokenization that preserves all spaces and newlines."""

import json
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken

from spinney.llm.tokens import Encoder

BYTE_VOCABULARY_FILE = "byte_bpe_50k.json"
# Pre-tokenization regex that splits text before byte-level BPE merges are applied.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
BYTE_LEVEL_PRETOKENIZER = {
    "type": "ByteLevel",
    "add_prefix_space": False,
    "use_regex": True,
}
# ``tiktoken`` is slow or overflows the stack on very long words or whitespace runs, so texts that
# contain them fall back to the base encoder.
LONG_RUN_PATTERN = r"[^ ]{500}|[\s\p{Z}\x0b\x85]{500}"


class ByteEncoder(Encoder):
    """An ``Encoder`` backed by ``tiktoken`` that produces the same token ids several times faster.

    Loads ``byte_bpe_50k.json`` from the ``TOKENIZER_DIR`` directory by default.
    """

    def __init__(self, path: str | Path | None = None):
        super().__init__(
            path or Path(os.environ["TOKENIZER_DIR"], BYTE_VOCABULARY_FILE)
        )
        config = json.loads(self.tokenizer.to_str())
        if (
            config["normalizer"]
            or not BYTE_LEVEL_PRETOKENIZER.items()
            <= (config["pre_tokenizer"] or {}).items()
        ):
            raise ValueError(
                "this vocabulary is not a plain byte-level one; use Encoder"
            )
        vocab = config["model"]["vocab"]
        special_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        merge_ids = [vocab["".join(pair)] for pair in config["model"]["merges"]]
        if merge_ids != sorted(merge_ids):
            raise ValueError(
                "this vocabulary's ids don't follow the order of its merges; use Encoder"
            )
        char_to_byte = _build_char_to_byte_map()
        ranks = {
            bytes(map(char_to_byte.get, token)): rank
            for token, rank in vocab.items()
            if token not in special_tokens
        }
        self.encoding = tiktoken.Encoding(
            "bytes",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=ranks,
            special_tokens=special_tokens,
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each text."""
        token_ids = []
        needs_fallback = pc.match_substring_regex(texts, LONG_RUN_PATTERN).to_pylist()
        for row, text in enumerate(texts.to_pylist()):
            if needs_fallback[row]:
                token_ids.append(super().encode(texts[row : row + 1])[0])
            else:
                token_ids.append(
                    self.encoding.encode_to_numpy(text, allowed_special="all")
                )
        return np.concatenate(token_ids), np.fromiter(map(len, token_ids), np.int64)


def _build_char_to_byte_map() -> dict[str, int]:
    """Map vocabulary characters to bytes. Printable bytes use Latin-1, and the rest start at U+0100."""
    printable = [
        value for value in range(256) if chr(value).isprintable() and chr(value) != " "
    ]
    remapped = sorted(set(range(256)) - set(printable))
    return {
        chr(code): value
        for code, value in [*zip(printable, printable), *enumerate(remapped, 256)]
    }
