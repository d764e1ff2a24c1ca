"""Collocation extraction, scoring each phrase by its minimum Dice coefficient over all two-way splits."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, expr

from spinney.limits import require_positive
from spinney.llm.phrase_graph import PHRASE_KEY, PhraseGraph
from spinney.operators.lookup import Lookup, lookup_join
from spinney.operators.ordering import top_n_per_group
from spinney.scratch import materialize

# Score of a phrase whose parts never occur outside it.
MAX_SCORE = 1_000_000
# Products of counts can overflow 64-bit integers.
WIDE_DECIMAL_TYPE = "decimal(28, 0)"


def score_collocations(graph: PhraseGraph, covered_percent: int = 80) -> DataFrame:
    """Score the graph's multi-word phrases, excluding those that mostly occur inside a longer phrase.

    ``a`` is the count of the ``phrase``, ``n`` is the total word count of its ``lang``, and ``l`` and ``r``
    are the counts of its left and right parts. The ``score`` is 2a / (l + r) in millionths, rounded down,
    for the lowest-scoring split (the first on ties). A phrase is excluded if any frequent superphrase,
    even an excluded one, has at least ``covered_percent`` of its count. This holds for all interior nodes
    of a path, so they are never evaluated. An empty graph yields no rows.
    """
    if not 0 < covered_percent <= 100:
        raise ValueError(
            f"covered_percent must lie between 1 and 100, not {covered_percent}"
        )
    candidates = (
        graph.edges()
        .unionByName(graph.shorter.filter("size > 1"))
        .withColumnRenamed("count", "a")
    )
    is_covered = (
        col("longer").cast(WIDE_DECIMAL_TYPE) * 100
        >= col("a").cast(WIDE_DECIMAL_TYPE) * covered_percent
    )
    uncovered = candidates.join(
        _max_superphrase_counts(candidates, graph.order), PHRASE_KEY, "left"
    )
    uncovered = uncovered.filter(col("longer").isNull() | ~is_covered)
    scored = materialize(_find_weakest_splits(uncovered, graph.shorter))
    return lookup_join(scored, graph.totals, ["lang"]).select(
        *PHRASE_KEY, "a", "l", "r", "n", "score"
    )


def top_collocations(
    graph: PhraseGraph, count: int, covered_percent: int = 80
) -> DataFrame:
    """Return the top ``count`` collocations per language, with a ``rank`` by score, frequency and UTF-8 order."""
    require_positive("count", count)
    order = [desc("score"), desc("a"), "phrase"]
    ranked = top_n_per_group(
        score_collocations(graph, covered_percent), ["lang"], order, count, "rank"
    )
    return ranked.selectExpr("lang", "bigint(rank) AS rank", "* EXCEPT (lang, rank)")


def _max_superphrase_counts(candidates: DataFrame, order: int) -> DataFrame:
    """For each subphrase, return the maximum count of any longer candidate containing it, as ``longer``."""
    spans = [
        f"struct({start}, {size})"
        for size in range(2, order + 1)
        for start in range(order - size + 1)
    ]
    exploded = candidates.selectExpr(
        "*", f"inline(array({', '.join(spans)})) AS (start, words)"
    )
    exploded = exploded.filter("words < size AND start + words <= size")
    subphrases = exploded.withColumn(
        "phrase", expr("concat_ws(' ', slice(split(phrase, ' '), start + 1, words))")
    )
    return subphrases.groupBy(*PHRASE_KEY).agg(expr("max(a) AS longer"))


def _find_weakest_splits(
    candidates: DataFrame, shorter_phrases: DataFrame
) -> DataFrame:
    """Return the lowest-scoring split of each candidate.

    A part missing from ``shorter_phrases`` is an interior node of the candidate's path and shares its count.
    """
    splits = materialize(
        candidates.selectExpr(
            *PHRASE_KEY, "a", "size", "explode(sequence(1, size - 1)) AS cut"
        )
    )
    num_phrases = shorter_phrases.count()
    for name, index_expr in (("l", "cut"), ("r", "cut - size")):
        counts = Lookup(
            shorter_phrases.selectExpr("lang", "phrase AS part", "count"),
            ["lang", "part"],
            num_phrases,
        )
        splits = counts.join(
            splits.selectExpr(
                "*", f"substring_index(phrase, ' ', {index_expr}) AS part"
            ),
            "left",
        )
        splits = splits.selectExpr(
            "* EXCEPT (part, count)", f"coalesce(count, a) AS {name}"
        )
    score_expr = f"cast(a AS {WIDE_DECIMAL_TYPE}) * {2 * MAX_SCORE} DIV (cast(l AS {WIDE_DECIMAL_TYPE}) + r) AS score"
    weakest_splits = splits.groupBy(*PHRASE_KEY, "a").agg(
        expr(f"min(struct({score_expr}, cut, l, r)) AS weakest")
    )
    return weakest_splits.select(*PHRASE_KEY, "a", "weakest.*")
