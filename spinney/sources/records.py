"""Read records from multiline CSV files in parallel, with one task per file split.

Embedded quotes are doubled, so a line feed ends a record if and only if an even number of quotes precedes it.
The first scan counts the quotes in each split, and a prefix sum over those counts determines whether a split
starts inside a quoted field. The second scan assembles lines into records within each split. Only fragments
of records that cross a split boundary are shuffled.
"""

from collections.abc import Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, monotonically_increasing_id

from spinney.limits import get_max_broadcast_rows
from spinney.operators.lookup import Lookup, lookup_join
from spinney.scratch import drop_materialized, materialize_with_aggregate

FILE_SPLIT_KEYS = ["file_path", "file_block_start"]
FRAGMENT_SCHEMA = """file_path string, file_block_start bigint,
    place bigint, text string, opens boolean, closes boolean"""
# Matches an RFC 4180 record. Unquoted U+FFFF is excluded because ``from_csv`` would treat it as a line ending.
FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",\r\n\uFFFF]*+)'
RECORD_PATTERN = rf"\A{FIELD_PATTERN}(?:,{FIELD_PATTERN})*+\z"


def read_records(spark: SparkSession, path: str) -> DataFrame | None:
    """Return the ``text`` of every non-header record, with a 1-based ``record_no`` in file order.

    Empty lines are skipped. Returns None if a quote appears in an unquoted field or is never closed, since
    quote counting is unreliable for such files. Also returns None if the files have different headers.
    """
    lines = spark.read.text(path, lineSep="\n").select(
        *(f"_metadata.{name}" for name in FILE_SPLIT_KEYS), "value"
    )
    quote_count = expr(
        """sum(octet_length(value) - octet_length(replace(value, '"'))) AS quotes"""
    )
    cumulative_quotes = (
        "sum(quotes) OVER (PARTITION BY file_path ORDER BY file_block_start)"
    )
    splits = (
        lines.groupBy(*FILE_SPLIT_KEYS)
        .agg(quote_count)
        .selectExpr(
            *FILE_SPLIT_KEYS,
            f"({cumulative_quotes} - quotes) % 2 = 1 AS inside",
            "sum(quotes) OVER (PARTITION BY file_path) % 2 AS unclosed",
        )
    )
    counts_sql = "array(count_if(inside), count_if(unclosed = 1), count_if(file_block_start = 0), count(*))"
    splits, (in_quotes_count, unclosed_count, file_count, split_count) = (
        materialize_with_aggregate(splits, counts_sql)
    )
    if unclosed_count:
        return None

    splits_in_quotes = Lookup(
        splits.filter("inside").drop("unclosed"), FILE_SPLIT_KEYS, in_quotes_count
    )
    lines = splits_in_quotes.join(
        lines.withColumn("line", monotonically_increasing_id()), "left"
    )
    if in_quotes_count > get_max_broadcast_rows(spark):
        lines = lines.repartition(split_count, *FILE_SPLIT_KEYS).sortWithinPartitions(
            *FILE_SPLIT_KEYS, "line"
        )
    is_header = "file_block_start = 0 AND place = 1"
    balanced = expr("""concat(if(opens, '', '"'), text, if(closes, '', '"'))""")
    fragments = lines.mapInArrow(_fragments, FRAGMENT_SCHEMA).withColumn(
        "regular", balanced.rlike(RECORD_PATTERN)
    )
    headers_match = (
        f"min(if({is_header}, text, NULL)) <=> max(if({is_header}, text, NULL))"
    )
    is_valid = f"count_if(NOT regular) = 0 AND count_if({is_header} AND closes) = {file_count} AND {headers_match}"
    fragments, is_valid = materialize_with_aggregate(fragments, is_valid)
    if not is_valid:
        drop_materialized(fragments)
        return None
    return _numbered(_reassemble_records(fragments.filter(f"NOT ({is_header})")))


def _reassemble_records(fragments: DataFrame) -> DataFrame:
    """Merge fragments into complete records, each keyed by the split and ``place`` where it starts."""
    record_id = "count_if(opens) OVER (PARTITION BY file_path ORDER BY file_block_start, place) AS record"
    parts = expr(
        "sort_array(collect_list(struct(file_block_start, place, text))) AS parts"
    )
    by_record = (
        fragments.filter("NOT (opens AND closes)")
        .selectExpr("*", record_id)
        .groupBy("file_path", "record")
    )
    text_sql = r"array_join(parts.text, '\n')"
    reassembled = by_record.agg(parts).selectExpr(
        "file_path", "parts[0].file_block_start", "parts[0].place", text_sql
    )
    return (
        fragments.filter("opens AND closes")
        .select(*FILE_SPLIT_KEYS, "place", "text")
        .union(reassembled)
    )


def _numbered(records: DataFrame) -> DataFrame:
    """Assign ``record_no`` from per-split offsets, so the global window processes only one row per split."""
    splits = records.groupBy(*FILE_SPLIT_KEYS).agg(
        expr("count(*) AS size"), expr("max(place) AS last")
    )
    offsets = splits.selectExpr(
        *FILE_SPLIT_KEYS,
        f"sum(size) OVER (ORDER BY {', '.join(FILE_SPLIT_KEYS)}) - last AS shift",
    )
    return lookup_join(records, offsets, FILE_SPLIT_KEYS).selectExpr(
        "place + shift AS record_no", "text"
    )


def _fragments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each split's record fragments, numbered from 1. A continuation from an earlier split has ``place`` 0."""
    for (*split_key, starts_in_quotes), chunks in groupby(
        _group_lines_by_split(batches), key=lambda chunk: chunk[0]
    ):
        pending, record_count = [], 0
        for _, lines in chunks:
            lines = pa.concat_arrays([*pending, lines])
            quote_parity = (
                np.cumsum(pc.count_substring(lines, '"').to_numpy()) + starts_in_quotes
            ) % 2
            offsets = np.append(0, np.flatnonzero(quote_parity == 0) + 1)
            texts = pc.replace_substring_regex(
                _concat_lines(lines, offsets), r"\r\z", ""
            )
            texts = texts.filter(pc.not_equal(texts, ""))
            if len(texts):
                positions = (
                    np.arange(len(texts)) + record_count + (not starts_in_quotes)
                )
                yield _build_fragment_batch(split_key, positions, texts, closes=True)
                starts_in_quotes = False
                record_count = positions[-1]
            pending = [lines[offsets[-1] :]]
        if len(pending[0]):
            tail = _concat_lines(pending[0], [0, len(pending[0])])
            yield _build_fragment_batch(
                split_key,
                np.array([record_count + (not starts_in_quotes)]),
                tail,
                closes=False,
            )


def _group_lines_by_split(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple, pa.Array]]:
    for batch in filter(len, batches):
        file_ids = batch["file_path"].dictionary_encode().indices.to_numpy()
        block_starts = batch["file_block_start"].to_numpy()
        for start, end in pairwise(
            [
                0,
                *(np.flatnonzero(np.diff(file_ids) | np.diff(block_starts)) + 1),
                len(batch),
            ]
        ):
            *split_key, starts_in_quotes = (
                batch[name][start].as_py() for name in (*FILE_SPLIT_KEYS, "inside")
            )
            yield (*split_key, bool(starts_in_quotes)), batch["value"][start:end]


def _concat_lines(lines: pa.Array, offsets: np.ndarray | list[int]) -> pa.Array:
    return pc.binary_join(
        pa.ListArray.from_arrays(offsets, lines), pa.scalar("\n", lines.type)
    )


def _build_fragment_batch(
    split_key: list, positions: np.ndarray, texts: pa.Array, closes: bool
) -> pa.RecordBatch:
    key_columns = {
        name: pa.repeat(value, len(texts))
        for name, value in zip(FILE_SPLIT_KEYS, split_key)
    }
    boundary_flags = {"opens": positions > 0, "closes": np.full(len(texts), closes)}
    return pa.record_batch(
        key_columns | {"place": positions, "text": texts} | boundary_flags
    )
