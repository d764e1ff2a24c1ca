"""Count all phrases (word n-grams) in a corpus using a weighted de Bruijn graph of the longest ones.

Only phrases of ``order`` words are counted directly from the text. Each is an edge from its prefix node to
its suffix node. Every occurrence of a node either continues along an edge or ends a text segment, so a node's
count is its outgoing flow plus the number of segments that end there. The nodes of one graph are the edges
of the next lower-order graph, down to unigrams.

Nearly every edge occurs once, so one Spark row per edge would cost more than the counting itself. Tasks
pre-aggregate their edges and shuffle them in blocks, one per hash range of leading bigrams. A range thus holds
all the flow of its nodes, and one shuffle yields every count. Ranges skewed by a frequent bigram are split first.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit
from xxhash import xxh3_64_intdigest

from spinney.limits import require_positive, estimate_task_count, get_max_task_rows
from spinney.llm.batches import map_batches, map_chunks
from spinney.llm.corpus import text_bytes
from spinney.llm.packed import small_batches
from spinney.llm.phrase_edges import Edges
from spinney.operators.grouping import Columns, apply_per_group, union_all
from spinney.operators.lookup import Lookup, lookup_join
from spinney.operators.nearest import group_indices_by_name
from spinney.scratch import (
    drop_materialized,
    materialize,
    materialize_with_aggregate,
    materialized,
)

# Bytes of text per pre-aggregation chunk, and the estimated bytes per word used to size ranges.
CHUNK_BYTES, WORD_BYTES = 3 << 20, 6
# Edges are assigned to a ``range`` by their first ``depth`` words; splitting a range appends a suffix to its name.
EDGE_BLOCK_FIELDS = {
    "lang": "string",
    "range": "string",
    "depth": "int",
    "size": "int",
    "edges": "binary",
}
RANGE_KEY = ["lang", "range"]
UNDETERMINED_LANGUAGE = "und"
PHRASE_KEY = ["lang", "phrase"]


@dataclass(frozen=True)
class PhraseGraph:
    """The frequent phrases per ``lang``. Words in a phrase are separated by a single space.

    ``paths`` holds the compacted frequent edges: all phrases of ``order`` words in a path's ``words``
    occur ``count`` times and always together, as do the nodes between them. ``shorter`` holds the
    ``size`` and ``count`` of every other frequent ``phrase``, and ``totals`` holds the total word count ``n``.
    """

    order: int
    paths: DataFrame
    shorter: DataFrame
    totals: DataFrame

    def edges(self) -> DataFrame:
        """Expand the compacted paths into the frequent phrases of ``order`` words."""
        exploded = self.paths.selectExpr(
            "*", f"explode(sequence(1, size(words) - {self.order - 1})) AS step"
        )
        phrase = f"concat_ws(' ', slice(words, step, {self.order})) AS phrase"
        return exploded.selectExpr("lang", phrase, f"{self.order} AS size", "count")


def build_phrase_graph(
    docs: DataFrame, order: int = 4, min_count: int = 30
) -> PhraseGraph:
    """Count phrases of up to ``order`` words in ``text`` and keep those that occur at least ``min_count`` times.

    A-Z are lowercased. Texts are split into segments on ``.,;:!?`` and line breaks, and segments into words on
    spaces and tabs. Overlapping occurrences and duplicate rows are all counted. A null ``lang`` becomes ``und``,
    null text is treated as empty, texts are never truncated, and other columns are ignored. Input with no words
    produces an empty graph.
    """
    require_positive("min_count", min_count)
    if order < 2:
        raise ValueError(f"an edge needs at least two words, not {order}")
    with small_batches(docs.sparkSession):
        counts = _count_frequent_phrases(docs, order, min_count)
    edges, nodes = (counts.filter(col("size") == size) for size in (order, order - 1))
    unary_nodes = materialize(_find_unary_nodes(edges, nodes, order))
    shorter = materialize(
        counts.filter(col("size").between(1, order - 1)).join(
            unary_nodes, PHRASE_KEY, "left_anti"
        )
    )
    totals = counts.filter("size = 0").selectExpr("lang", "count AS n")
    return PhraseGraph(order, _compact_paths(edges, unary_nodes), shorter, totals)


@materialized
def _count_frequent_phrases(docs: DataFrame, order: int, min_count: int) -> DataFrame:
    """Return the ``size`` and ``count`` of each frequent ``phrase``. Rows of size 0 hold total word counts."""

    def count_range(blocks: Columns) -> list[Columns]:
        """Count the phrases in one range. Counts are complete for ``depth`` or more words, and partial otherwise."""
        ngrams = Edges.of_parcels(blocks["edges"], blocks["size"].tolist(), order)
        results = [{"phrase": b"", "size": 0, "count": ngrams.weights.sum()}]
        for size in range(order, 0, -1):
            phrases, counts = ngrams.phrases(
                min_count if size >= blocks["depth"][0] else 1
            )
            results.append({"phrase": phrases, "size": size, "count": counts})
            ngrams = ngrams.flows()
        return results

    blocks, num_edges = _partition_edges_by_range(docs, order)
    partial_counts = apply_per_group(
        blocks,
        RANGE_KEY,
        count_range,
        "phrase binary, size int, count bigint",
        num_edges,
    )
    totals = partial_counts.groupBy("lang", col("phrase").cast("string"), "size").agg(
        expr("sum(count) AS count")
    )
    return totals.filter(f"count >= {min_count} OR size = 0")


def _partition_edges_by_range(docs: DataFrame, order: int) -> tuple[DataFrame, int]:
    """Return the serialized edge blocks and the total number of edges in them.

    A range that is too large for one task is split locally by adding one more word to the hash key. Once all
    words are in the key, the range holds duplicates of a single edge, which are spread with a pseudorandom salt.
    """

    def build_edge_blocks(chunk: pa.RecordBatch) -> Iterator[tuple]:
        for lang, rows in group_indices_by_name(chunk["lang"]).items():
            edges = Edges.of_texts(chunk["text"].take(rows), order)
            for partition_id, *block in edges.parcels(
                2, chunk["parts"][rows[0]].as_py(), seed=0
            ):
                yield lang, str(partition_id), 2, *block

    def split_ranges(batch: pa.RecordBatch) -> Iterator[tuple]:
        rows = zip(*(batch[name].to_pylist() for name in ("parts", *EDGE_BLOCK_FIELDS)))
        for (num_partitions, lang, range_name, depth), group in groupby(
            rows, key=lambda row: row[:4]
        ):
            *_, sizes, blocks = zip(*group)
            seed = depth if depth < order else xxh3_64_intdigest(b"".join(blocks))
            for partition_id, *block in Edges.of_parcels(blocks, sizes, order).parcels(
                depth + 1, num_partitions, seed
            ):
                yield lang, f"{range_name}.{partition_id}", depth + 1, *block

    spark = docs.sparkSession
    schema = ", ".join(map(" ".join, EDGE_BLOCK_FIELDS.items()))
    max_rows = get_max_task_rows(spark)
    lang = coalesce(col("lang").cast("string"), lit(UNDETERMINED_LANGUAGE))
    texts = docs.select(lang.alias("lang"), text_bytes())
    num_partitions_expr = f"greatest({estimate_task_count(spark)}, ceil(sum(length(text)) / {WORD_BYTES * max_rows})) AS parts"
    texts = lookup_join(
        texts, texts.groupBy("lang").agg(expr(num_partitions_expr)), ["lang"]
    )
    initial_blocks = map_chunks(
        texts,
        lambda chunk: _edge_blocks_to_columns(build_edge_blocks(chunk)),
        schema,
        CHUNK_BYTES,
    )
    (blocks, num_edges), balanced_dfs = (
        materialize_with_aggregate(initial_blocks, "sum(size)"),
        [],
    )
    for _ in range(2, order + 1):
        split_counts = blocks.groupBy(*RANGE_KEY).agg(
            expr(f"ceil(sum(size) / {max_rows}) AS parts")
        )
        if not (
            skewed_ranges := Lookup.of(split_counts.filter("parts > 2"), RANGE_KEY)
        ).size:
            break
        balanced_dfs.append(skewed_ranges.join(blocks, "left_anti"))
        skewed_blocks = skewed_ranges.join(blocks).sortWithinPartitions(*RANGE_KEY)
        blocks = materialize(
            map_batches(
                skewed_blocks,
                lambda batch: _edge_blocks_to_columns(split_ranges(batch)),
                schema,
            )
        )
    return union_all([*balanced_dfs, blocks]), num_edges


def _edge_blocks_to_columns(blocks: Iterator[tuple]) -> dict:
    rows = list(blocks)
    return {
        name: [row[index] for row in rows]
        for index, name in enumerate(EDGE_BLOCK_FIELDS)
    }


def _find_unary_nodes(edges: DataFrame, nodes: DataFrame, order: int) -> DataFrame:
    """Return the nodes whose entire flow passes through one ``entering`` edge and one ``leaving`` edge.

    Only a node's highest-weight edges can carry all its flow, so even a high-degree node joins as one row.
    """

    def get_max_weight_edges(alias: str, signed_word_count: int) -> DataFrame:
        endpoints = edges.selectExpr(
            "lang",
            f"substring_index(phrase, ' ', {signed_word_count}) AS node",
            "count",
            "phrase",
        )
        max_edges = endpoints.groupBy("lang", "node").agg(
            expr("max(struct(count, phrase)) AS best")
        )
        return max_edges.selectExpr(
            "lang", "node AS phrase", "best.count", f"best.phrase AS {alias}"
        )

    join_keys = [*PHRASE_KEY, "count"]
    with_incoming = nodes.join(get_max_weight_edges("entering", 1 - order), join_keys)
    return with_incoming.join(
        get_max_weight_edges("leaving", order - 1), join_keys
    ).select(*PHRASE_KEY, "entering", "leaving")


@materialized
def _compact_paths(edges: DataFrame, joints: DataFrame) -> DataFrame:
    """Merge edges across the unary nodes in ``joints``, using pointer doubling to find each path's ``head``.

    Such a path always occurs in full within a segment, so it is acyclic and no longer than one text.
    """
    predecessors = joints.selectExpr("lang", "leaving AS phrase", "entering")
    pointers = edges.join(predecessors, PHRASE_KEY, "left").selectExpr(
        *PHRASE_KEY,
        "count",
        "coalesce(entering, phrase) AS head",
        "int(entering IS NOT NULL) AS step",
        "entering IS NOT NULL AS open",
    )
    pointers, num_pending = materialize_with_aggregate(pointers, "count_if(open)")
    while num_pending:
        heads = pointers.selectExpr(
            "lang", "phrase AS head", "struct(head, step, open) AS next"
        )
        doubled = pointers.filter("open").join(heads, ["lang", "head"])
        doubled = doubled.selectExpr(
            *PHRASE_KEY, "count", "next.head", "step + next.step AS step", "next.open"
        )
        previous_pointers = pointers
        pointers, num_pending = materialize_with_aggregate(
            doubled.union(pointers.filter("NOT open")), "count_if(open)"
        )
        drop_materialized(previous_pointers)
    last_words = expr(
        "sort_array(collect_list(struct(step, split_part(phrase, ' ', -1) AS word))) AS added"
    )
    paths = pointers.groupBy("lang", "head", "count").agg(last_words)
    words = "concat(split(head, ' '), slice(added.word, 2, size(added))) AS words"
    return paths.selectExpr("lang", words, "count")
