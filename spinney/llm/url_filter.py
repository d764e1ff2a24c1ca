"""Filter web pages using URL rules and link-based host reputation.

Trust propagates forward along links from trusted hosts (Gyöngyi et al., 2004), and distrust backward
from blocked hosts (Krishnan and Raj, 2006). Implemented entirely with built-in DataFrame functions.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    ceil,
    coalesce,
    col,
    concat,
    explode,
    expr,
    lit,
    regexp_extract_all,
    struct,
    when,
)

from spinney.limits import require_positive, estimate_task_count, get_max_task_rows
from spinney.llm.addresses import ascii_lower, extract_host, extract_path
from spinney.operators.grouping import union_all
from spinney.operators.lookup import Lookup, lookup_join
from spinney.scratch import (
    cached,
    drop_materialized,
    materialize,
    materialize_with_aggregate,
    materialized,
)

LINK_HOST_PATTERN = (
    r"""(?i)<a\s[^<>]*?\bhref\s*+=\s*+["']?(?:https?:)?//([^/?#"'\s<>]+)"""
)
NODE = ["kind", "host"]
KINDS = ("trust", "distrust")
# Each iteration materializes only score deltas. Host totals are updated after this many iterations.
ITERATIONS_PER_AGGREGATION = 4


class UrlRule(NamedTuple):
    """An allow or block rule for a host and all its subdomains, matching paths that start with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"


def match_longest_rule(rules: Sequence[UrlRule], host: Column, path: Column) -> Column:
    """Return the ``rule`` and ``verdict`` of the longest matching rule, or null. Block rules win ties."""
    candidates = [
        when(
            concat(lit("."), host).endswith(f".{rule.host}")
            & path.startswith(rule.path),
            struct(
                lit(rule.host + rule.path).alias("rule"),
                lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(
            rules,
            key=lambda rule: (-len(rule.host + rule.path), rule.verdict != "block"),
        )
    ]
    return coalesce(
        *candidates, lit(None).cast("struct<rule: string, verdict: string>")
    )


def extract_host_links(pages: DataFrame) -> DataFrame:
    """Return the distinct host-level links from ``src`` to ``dst``, excluding self-links."""
    targets = array_distinct(regexp_extract_all("html", lit(LINK_HOST_PATTERN)))
    links = pages.select(
        extract_host("url").alias("src"), explode(targets).alias("dst")
    )
    return (
        links.withColumn("dst", ascii_lower(col("dst")))
        .filter("src NOT IN ('', dst)")
        .distinct()
    )


class _PropagationGraph(NamedTuple):
    """Cached propagation edges, partitioned by host. Edges of high-degree ``hubs`` are salted across ``lanes``."""

    edges: DataFrame
    hubs: Lookup

    def hand_on(self, deltas: DataFrame) -> DataFrame:
        """Propagate score deltas by one hop. Only the deltas are shuffled, not the cached edges."""
        deltas = (
            self.hubs.join(deltas, "left")
            if self.hubs.size
            else deltas.withColumn("lanes", lit(1))
        )
        salted = deltas.selectExpr(
            *NODE, "score", "explode(sequence(0L, coalesce(lanes, 1) - 1)) AS lane"
        )
        joined = self.edges.join(salted.hint("shuffle_hash"), [*NODE, "lane"])
        return joined.selectExpr("kind", "heir AS host", "score * share AS score")


@contextmanager
def _cache_propagation_graph(
    links: DataFrame, damping: float
) -> Iterator[_PropagationGraph]:
    spark = links.sparkSession
    edges = links.selectExpr(
        "stack(2, 'trust', src, dst, 'distrust', dst, src) AS (kind, host, heir)"
    )
    degrees = (
        edges.groupBy(*NODE)
        .count()
        .withColumn("lanes", ceil(col("count") / get_max_task_rows(spark)))
    )
    degrees, num_edges = materialize_with_aggregate(degrees, "sum(count)")
    edges = lookup_join(edges, degrees, NODE).selectExpr(
        *NODE,
        "pmod(xxhash64(heir), lanes) AS lane",
        "heir",
        f"double({damping}) / count AS share",
    )
    with cached(
        edges.repartition(estimate_task_count(spark, num_edges), *NODE, "lane")
    ) as cached_edges:
        yield _PropagationGraph(
            cached_edges, Lookup.of(degrees.filter("lanes > 1").drop("count"), NODE)
        )


@materialized
def propagate(
    links: DataFrame,
    seeds: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-3,
    threshold: float | None = None,
) -> DataFrame:
    """Compute personalized PageRank per ``host``: ``trust`` along links and ``distrust`` along reversed links.

    ``seeds`` has the same columns as the result. A host's score is its seed plus incoming contributions,
    and ``damping`` times that score is split evenly among its neighbors. Scores are therefore in units
    of one seed, regardless of graph size. ``tolerance`` uses the same unit and bounds the total
    underestimate of each kind of score, for any number of seeds. Unreached hosts are omitted.

    If ``threshold`` is set, iteration also stops once no host's distrust minus trust can still cross it.
    The scores are then lower bounds whose difference is on the same side of it as the exact difference.
    """
    if not 0 <= damping < 1:
        raise ValueError(f"damping must be at least 0 and below 1, not {damping}")
    require_positive("tolerance", tolerance)
    deltas, error_bounds = _aggregate_score_deltas(
        _unpivot_scores(seeds).filter("score > 0"), damping
    )
    totals, pending_deltas = [], [deltas]
    with _cache_propagation_graph(links, damping) as graph:
        while max(error_bounds) > tolerance:
            deltas, error_bounds = _aggregate_score_deltas(
                graph.hand_on(deltas), damping
            )
            pending_deltas.append(deltas)
            if len(pending_deltas) == ITERATIONS_PER_AGGREGATION:
                scores, converged = _check_convergence(
                    _sum_scores_by_host(
                        [*map(_unpivot_scores, totals), *pending_deltas]
                    ),
                    error_bounds,
                    threshold,
                )
                if converged:
                    return scores
                drop_materialized(*totals, *pending_deltas[:-1])
                totals, pending_deltas = [scores], []
    return _sum_scores_by_host([*map(_unpivot_scores, totals), *pending_deltas])


def _aggregate_score_deltas(
    contributions: DataFrame, damping: float
) -> tuple[DataFrame, list[float]]:
    """Materialize one score delta per node and bound how much later iterations can add to each kind of score."""
    sums = ", ".join(
        f"coalesce(sum(if(kind = '{kind}', score, 0D)), 0D)" for kind in KINDS
    )
    aggregated = contributions.groupBy(*NODE).agg(expr("sum(score) AS score"))
    deltas, delta_totals = materialize_with_aggregate(aggregated, f"array({sums})")
    return deltas, [total * damping / (1 - damping) for total in delta_totals]


def _check_convergence(
    scores: DataFrame, error_bounds: Sequence[float], threshold: float | None
) -> tuple[DataFrame, bool]:
    """Materialize the scores and check that no host can cross the threshold within the error bounds."""
    if threshold is None:
        return materialize(scores), False
    trust_bound, distrust_bound = error_bounds
    low = threshold - distrust_bound
    high = threshold + trust_bound
    scores, num_undecided = materialize_with_aggregate(
        scores, f"count_if(distrust - trust BETWEEN {low}D AND {high}D)"
    )
    # Hosts that have not been reached yet have an implicit score of zero.
    return scores, not (num_undecided or low <= 0 <= high)


def _unpivot_scores(scores: DataFrame) -> DataFrame:
    stack_args = ", ".join(f"'{kind}', host, double({kind})" for kind in KINDS)
    return scores.selectExpr(f"stack(2, {stack_args}) AS (kind, host, score)")


def _sum_scores_by_host(score_dfs: Sequence[DataFrame]) -> DataFrame:
    sums = (expr(f"sum(if(kind = '{kind}', score, 0D)) AS {kind}") for kind in KINDS)
    return union_all(score_dfs).groupBy("host").agg(*sums)


def filter_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    seeds: DataFrame | None = None,
    threshold: float = 0.4,
    damping: float = 0.85,
) -> DataFrame:
    """Annotate each page with its ``host``, ``path``, ``rule``, ``verdict`` and host trust and distrust scores.

    A host's trust and distrust seeds are the fractions of its pages that the rules allow and block.
    Hosts that appear only as link targets are seeded from their root path. ``seeds`` may supply any
    number of additional seeds. A page with no matching rule is blocked if its host's distrust exceeds
    its trust by at least ``threshold``. Propagation stops once these verdicts are determined.

    Returns one row per row of ``pages``, including duplicates, and ignores extra columns. A null URL,
    or one without ``://``, gets an empty host and path and is allowed. A null ``html`` has no links, and
    long values are never truncated. Empty input produces empty output.
    """
    parsed_urls = pages.select(
        "page_id", extract_host("url").alias("host"), extract_path("url").alias("path")
    )
    with_rules = parsed_urls.withColumn(
        "best", match_longest_rule(rules, col("host"), col("path"))
    )
    with_rules = materialize(with_rules.select(*parsed_urls.columns, "best.*"))
    links = materialize(extract_host_links(pages))

    root_verdict = match_longest_rule(rules, col("dst"), lit("/"))["verdict"]
    host_verdicts = with_rules.selectExpr("host", "verdict", "true AS crawled")
    host_verdicts = host_verdicts.union(links.select("dst", root_verdict, lit(False)))
    fraction_sql = "coalesce(avg(int(verdict <=> '{0}')) FILTER (WHERE crawled), max(int(verdict <=> '{0}'))) AS {1}"
    host_seeds = host_verdicts.groupBy("host").agg(
        expr(fraction_sql.format("allow", "trust")),
        expr(fraction_sql.format("block", "distrust")),
    )
    host_seeds = (
        host_seeds
        if seeds is None
        else host_seeds.union(seeds.select(*host_seeds.columns))
    )

    scores = propagate(
        links, host_seeds.filter("host != ''"), damping, threshold=threshold
    )
    scored = lookup_join(with_rules, scores, ["host"], "left")
    link_verdict = when(col("distrust") - col("trust") >= threshold, "block").otherwise(
        "allow"
    )
    classified = scored.fillna(0.0, ["trust", "distrust"]).withColumn(
        "verdict", coalesce("verdict", link_verdict)
    )
    return classified.select(*with_rules.columns, "trust", "distrust")
