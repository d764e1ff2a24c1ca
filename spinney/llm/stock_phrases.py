"""Find boilerplate shared by many benchmark items, such as a standard preamble, and the spans outside it."""

from collections.abc import Iterator, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, md5
from xxhash import xxh3_64_intdigest

from spinney.llm.batches import map_texts
from spinney.llm.characters import SPACE, folded
from spinney.llm.corpus import text_bytes
from spinney.operators.lookup import lookup_join

# Minimum length for a shared substring to count as boilerplate.
BOILERPLATE_CHARS = 25


def normalize_item_text(text: bytes) -> np.ndarray:
    """Return an item's character codes, normalized by ``folded``, without a trailing space."""
    codes = folded(text)[0]
    return codes[:-1] if len(codes) and codes[-1] == SPACE else codes


def with_boilerplate_offsets(benchmark: DataFrame, min_items: int) -> DataFrame:
    """Return each ``item_id`` and ``text``, with the start offsets of its boilerplate n-grams in ``stock``.

    An n-gram is boilerplate if it occurs in at least ``min_items`` items that are distinct after
    ``normalize_item_text``.
    """

    def hash_item_ngrams(digest: str, text: bytes) -> Iterator[tuple]:
        codes = normalize_item_text(text)
        offsets = range(len(codes) - BOILERPLATE_CHARS + 1)
        yield digest, _hash(codes), [
            _hash(codes[offset : offset + BOILERPLATE_CHARS]) for offset in offsets
        ]

    items = benchmark.select("item_id", text_bytes()).withColumn("digest", md5("text"))
    schema = "digest string, wording bigint, hashes array<bigint>"
    hashed = map_texts(items.select("digest", "text"), hash_item_ngrams, schema)
    ngrams = hashed.selectExpr(
        "digest", "wording", "posexplode(hashes) AS (place, stretch)"
    )
    item_counts = ngrams.groupBy("stretch").agg(
        expr("count(DISTINCT wording) AS items")
    )
    shared = lookup_join(
        ngrams, item_counts.filter(col("items") >= min_items), ["stretch"]
    )
    joined = items.join(
        shared.groupBy("digest").agg(expr("collect_set(place) AS stock")),
        "digest",
        "left",
    )
    return joined.selectExpr("item_id", "text", "coalesce(stock, array()) AS stock")


def find_non_boilerplate_spans(
    length: int, boilerplate_offsets: Sequence[int], min_length: int
) -> list[slice]:
    """Return an item's spans of at least ``min_length`` characters that do not overlap boilerplate."""
    stops = [*sorted(boilerplate_offsets), length]
    starts = [0, *(offset + BOILERPLATE_CHARS for offset in stops)]
    return [
        slice(start, stop)
        for start, stop in zip(starts, stops)
        if stop - start >= min_length
    ]


def _hash(codes: np.ndarray) -> int:
    return xxh3_64_intdigest(codes.tobytes()) >> 1
