"""Cleaning, indexing and profiling of graphs whose vertices are identified by their coordinates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, when

from spinney.functions.geometry import (
    EDGE_COLUMNS,
    END_COLUMNS,
    POINT_COLUMNS,
    START_COLUMNS,
    VERTEX_HASH,
    is_finite,
    canonicalize_endpoints,
    normalize_negative_zero,
)
from spinney.limits import get_max_broadcast_rows, require_positive
from spinney.operators.grouping import DATASET, Keys, union_all
from spinney.operators.lookup import Lookup
from spinney.operators.ordering import number_rows
from spinney.operators.points import deduplicate_points
from spinney.scratch import use_default_conf, materialize

# Unless this is disabled, Spark shuffles tables that are bucketed by only a subset of the join keys.
REQUIRE_ALL_CLUSTER_KEYS_CONF = "spark.sql.requireAllClusterKeysForCoPartition"


def filter_valid_edges(rows: DataFrame) -> DataFrame:
    """Return the rows whose endpoints and weight are finite."""
    return rows.filter(is_finite(*EDGE_COLUMNS))


def canonicalize_edges(rows: DataFrame) -> DataFrame:
    """Drop invalid edges and self-loops, normalize -0.0, and make the smaller endpoint p1."""
    edges = filter_valid_edges(rows).filter("p1x != p2x OR p1y != p2y")
    return edges.withColumns(normalize_negative_zero(*EDGE_COLUMNS)).withColumns(
        canonicalize_endpoints()
    )


def index_edges(
    edges: DataFrame, vertices: DataFrame, how: str = "inner", by: Keys = DATASET
) -> DataFrame:
    """Add each endpoint's vertex ``id`` as ``src`` and ``dst``. ``vertices`` must be distinct.

    Edges with an unmatched endpoint are dropped, or kept with a null id if ``how`` is "left". If both
    tables are bucketed by ``vertex_hash``, the start point is joined within its bucket.
    """
    join_keys = _get_join_keys(edges, vertices, by)
    return (
        edges.join(
            vertices.select(*join_keys, *POINT_COLUMNS, "id").toDF(
                *join_keys, *START_COLUMNS, "src"
            ),
            [*join_keys, *START_COLUMNS],
            how,
        )
        .join(
            vertices.select(*by, *POINT_COLUMNS, "id").toDF(*by, *END_COLUMNS, "dst"),
            [*by, *END_COLUMNS],
            how,
        )
        .select(*edges.columns, "src", "dst")
    )


def classify_edges(
    rows: DataFrame, vertices: DataFrame, by: Keys = DATASET
) -> DataFrame:
    """Index every edge row and add a rejection ``reason``, which is null for valid edges."""
    return index_edges(rows, vertices, "left", by).withColumn(
        "reason", _rejection_reason("src IS NULL OR dst IS NULL")
    )


def find_unmatched_endpoints(
    edges: DataFrame, vertices: DataFrame, by: Keys = DATASET
) -> Lookup:
    """Find endpoints of valid edges that are missing from ``vertices``, with their counts in ``ends``.

    Endpoints are pre-aggregated before the shuffle, so each task emits a high-degree vertex only once.
    If both tables are bucketed by ``vertex_hash``, start points are joined within their buckets.
    """
    unmatched_dfs = []
    for endpoint_columns, join_keys in (
        (START_COLUMNS, _get_join_keys(edges, vertices, by)),
        (END_COLUMNS, by),
    ):
        endpoints = deduplicate_points(
            filter_valid_edges(edges)
            .select(*join_keys, *endpoint_columns)
            .toDF(*join_keys, *POINT_COLUMNS),
            by=join_keys,
        )
        unmatched_dfs.append(
            endpoints.join(vertices, [*join_keys, *POINT_COLUMNS], "left_anti").select(
                *by, *POINT_COLUMNS, "copies"
            )
        )
    endpoint_counts = (
        union_all(unmatched_dfs)
        .groupBy(*by, *POINT_COLUMNS)
        .agg(expr("sum(copies) AS ends"))
    )
    with use_default_conf(edges.sparkSession, REQUIRE_ALL_CLUSTER_KEYS_CONF, "false"):
        return Lookup.of(endpoint_counts, [*by, *POINT_COLUMNS])


def with_reasons(rows: DataFrame, vertices: DataFrame, by: Keys = DATASET) -> DataFrame:
    """Like ``classify_edges``, without the ids. Edges aren't shuffled if unmatched endpoints can be broadcast."""
    unmatched = find_unmatched_endpoints(rows, vertices, by)
    flagged = rows
    for endpoint_columns, flag_column in (
        (START_COLUMNS, "unlisted_start"),
        (END_COLUMNS, "unlisted_end"),
    ):
        flagged = Lookup(
            unmatched.table.toDF(*by, *endpoint_columns, flag_column),
            [*by, *endpoint_columns],
            unmatched.size,
        ).join(flagged, "left")
    reason = _rejection_reason("coalesce(unlisted_start, unlisted_end) IS NOT NULL")
    classified = flagged.select(*rows.columns, reason.alias("reason")).drop(VERTEX_HASH)
    return (
        classified
        if unmatched.size <= get_max_broadcast_rows(rows.sparkSession)
        else materialize(classified)
    )


def flatten_edges(
    edges: DataFrame, vertices: DataFrame, by: Keys = DATASET
) -> DataFrame:
    """Replace vertex ids with endpoint coordinates to produce the five-column edge schema."""
    vertex_coords = vertices.select(*by, "id", *POINT_COLUMNS)
    return (
        edges.join(vertex_coords.toDF(*by, "src", *START_COLUMNS), [*by, "src"])
        .join(vertex_coords.toDF(*by, "dst", *END_COLUMNS), [*by, "dst"])
        .select(*by, *EDGE_COLUMNS)
    )


def to_simple_graph(edges: DataFrame, by: Keys = DATASET) -> DataFrame:
    """Deduplicate to one edge per pair ``src < dst``, with the minimum weight and a ``copies`` count."""
    return (
        edges.filter("src != dst")
        .selectExpr(*by, "least(src, dst) AS src", "greatest(src, dst) AS dst", "w")
        .groupBy(*by, "src", "dst")
        .agg(expr("min(w) AS w"), expr("count(*) AS copies"))
    )


def count_edges(
    edges: DataFrame, output_column: str = "edges", by: Keys = DATASET
) -> DataFrame:
    """Count the edges in each graph."""
    return edges.groupBy(*by).agg(expr(f"count(*) AS {output_column}"))


def build_adjacency_lists(
    edges: DataFrame,
    vertices: DataFrame,
    page_size: int | None = None,
    by: Keys = DATASET,
) -> DataFrame:
    """Collect each vertex's sorted ``neighbors``, one entry per edge endpoint; empty for isolated vertices.

    Each list is a single value and must fit in one task. If a high-degree vertex's list might not, set
    ``page_size`` to split the lists into rows ``page`` 0, 1, ... of at most that many neighbors.
    """
    neighbor_pairs = edges.selectExpr(
        *by, "stack(2, src, dst, dst, src) AS (id, neighbor)"
    ).union(vertices.selectExpr(*by, "id", "NULL"))
    keys = [*by, "id"]
    if page_size is not None:
        require_positive("page_size", page_size)
        numbered = number_rows(neighbor_pairs, keys, ["neighbor"], "place")
        neighbor_pairs = numbered.withColumn(
            "page", expr(f"greatest(place - 2, 0) DIV {page_size}")
        )
        keys.append("page")
    return neighbor_pairs.groupBy(*keys).agg(
        expr("sort_array(collect_list(neighbor)) AS neighbors")
    )


def profile_graphs(edges: DataFrame, by: Keys = DATASET) -> DataFrame:
    """Compute edge count, min/max weight, and approximate vertex count and quantiles in a single scan."""
    sketches = ", ".join(
        f"hll_sketch_agg(xxhash64({x}, {y}), 14)"
        for x, y in (START_COLUMNS, END_COLUMNS)
    )
    return (
        edges.groupBy(*by)
        .agg(
            expr("count(*) AS edges"),
            expr("min(w) AS min_w"),
            expr("max(w) AS max_w"),
            expr(f"hll_sketch_estimate(hll_union({sketches})) AS vertices"),
            expr("approx_percentile(w, array(0.5D, 0.99D), 1000) AS quantiles"),
        )
        .selectExpr(
            "* EXCEPT (quantiles)", "quantiles[0] AS median_w", "quantiles[1] AS p99_w"
        )
    )


def _get_join_keys(edges: DataFrame, vertices: DataFrame, by: Keys) -> list[str]:
    return [*by, *({VERTEX_HASH} & set(edges.columns) & set(vertices.columns))]


def _rejection_reason(unmatched_condition: str) -> Column:
    return when(~is_finite(*EDGE_COLUMNS), "bad_number").when(
        expr(unmatched_condition), "unlisted_end"
    )
