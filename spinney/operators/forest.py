"""Exact minimum spanning forests of weighted graphs of any size."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, pmod, xxhash64

from spinney.functions.geometry import (
    EDGE_COLUMNS,
    EDGE_SCHEMA,
    END_COLUMNS,
    START_COLUMNS,
)
from spinney.kernels.graph import spanning_forest_mask, index_endpoints, sort_order
from spinney.limits import require_positive
from spinney.operators.components import connected_components
from spinney.operators.grouping import (
    DATASET,
    Columns,
    Keys,
    apply_per_group,
    apply_per_slice,
    split_by_size,
    take,
    union_all,
)
from spinney.operators.lookup import Lookup
from spinney.operators.ordering import with_increasing_id
from spinney.scratch import drop_materialized, materialize, materialized

EDGE_ORDER = ("w", *START_COLUMNS, *END_COLUMNS)


def minimum_spanning_forest(
    edges: DataFrame,
    by: Keys = DATASET,
    src: Keys = START_COLUMNS,
    dst: Keys = END_COLUMNS,
    order: Keys = EDGE_ORDER,
) -> DataFrame:
    """Return the edges of each group's minimum spanning forest, which is unique under ``order``.

    ``src`` and ``dst`` name the numeric columns that identify the endpoints. Negative weights,
    parallel edges and self-loops are supported.

    An edge excluded from a subgraph's forest is also excluded from the full graph's. Graphs are
    therefore sparsified slice by slice (Lattanzi et al., 2011), first within their input partitions,
    before any materialization or shuffle. Large graphs are then sparsified in sorted order while each
    pass halves the edge count. A sparse graph that is still too large for one task is contracted instead.
    """
    columns = list(dict.fromkeys([*src, *dst, *order]))
    edges = edges.select(*by, *columns)
    schema = ", ".join(f"{name} {dtype}" for name, dtype in edges.dtypes[len(by) :])
    kernel = partial(_compute_local_forest, src=src, dst=dst, order=order)

    sparsified = apply_per_slice(edges, by, (), kernel, schema, 0)
    groups = split_by_size(sparsified, by)
    forests = []
    prev_count = float("inf")
    while True:
        small_forests = apply_per_group(
            groups.small, by, kernel, schema, groups.small_rows
        )
        if groups.large is None:
            return union_all([*forests, small_forests])
        edges = groups.large.drop("group_rows")
        forests.append(materialize(small_forests))
        if groups.large_rows > prev_count / 2:
            forests.append(_compute_boruvka_forest(edges, by, src, dst, order))
            drop_materialized(*groups.stored)
            return union_all(forests)
        prev_count = groups.large_rows
        groups = groups.replaced_by(
            apply_per_slice(edges, by, (*src, *dst), kernel, schema, prev_count), by
        )


def sparsify_edges(edges: DataFrame, num_buckets: int, by: Keys = DATASET) -> DataFrame:
    """Hash each graph's edges into buckets (``share``) and keep each bucket's minimum spanning forest."""
    require_positive("shares", num_buckets)
    bucketed = edges.withColumn(
        "share", pmod(xxhash64(*EDGE_COLUMNS), lit(num_buckets)).cast("int")
    )
    return minimum_spanning_forest(bucketed, (*by, "share"))


def sparsify_within_partitions(edges: DataFrame, by: Keys = DATASET) -> DataFrame:
    """Drop edges that close a cycle within their own partition, without a shuffle."""
    kernel = partial(
        _compute_local_forest, src=START_COLUMNS, dst=END_COLUMNS, order=EDGE_ORDER
    )
    return apply_per_slice(
        edges.select(*by, *EDGE_COLUMNS), by, (), kernel, EDGE_SCHEMA, 0
    )


def _compute_local_forest(edges: Columns, src: Keys, dst: Keys, order: Keys) -> Columns:
    n, src_ids, dst_ids = index_endpoints(
        [edges[name] for name in src], [edges[name] for name in dst]
    )
    sort_indices = sort_order(*(edges[name] for name in order))
    return take(
        edges,
        sort_indices[
            spanning_forest_mask(n, src_ids[sort_indices], dst_ids[sort_indices])
        ],
    )


@materialized
def _compute_boruvka_forest(
    edges: DataFrame, by: Keys, src: Keys, dst: Keys, order: Keys
) -> DataFrame:
    """Run Borůvka's algorithm on integer vertex ids and edge ranks.

    Each round selects every vertex's lightest edge and contracts the resulting trees, at least halving
    the vertex count. High-degree vertices add no cost because minima are aggregated before the shuffle.
    """
    ranked_edges, _, links = encode_integer_graph(edges, by, src, dst, order)
    kernel = partial(_compute_local_forest, src=["src"], dst=["dst"], order=["rank"])

    groups = split_by_size(links, by)
    forest_ranks = []
    while True:
        forest_ranks.append(
            materialize(
                apply_per_group(
                    groups.small, by, kernel, "rank bigint", groups.small_rows
                )
            )
        )
        if groups.large is None:
            return ranked_edges.join(
                union_all(forest_ranks).select("rank"), "rank", "left_semi"
            ).drop("rank")
        selected_links, components, links = contract_graph(groups.large, by)
        forest_ranks.append(selected_links.select(*by, "rank"))
        groups = groups.replaced_by(links, by)
        drop_materialized(components)


def encode_integer_graph(
    edges: DataFrame, by: Keys, src: Keys, dst: Keys, order: Keys
) -> tuple[DataFrame, ...]:
    """Return the edges with an increasing ``rank``, the vertices with an ``id``, and the ranked links between ids."""
    ranked_edges = with_increasing_id(edges, (*by, *order), "rank")
    endpoints = (
        ranked_edges.select(*by, *src).union(ranked_edges.select(*by, *dst)).distinct()
    )
    vertices = with_increasing_id(endpoints, (*by, *src), "id")
    return (
        ranked_edges,
        vertices,
        _relabel_endpoints(ranked_edges, vertices, by, src, dst),
    )


def find_lightest_links(links: DataFrame) -> DataFrame:
    """Return the minimum incident edge ``rank`` for each vertex ``id``."""
    endpoints = links.selectExpr("rank", "explode(array(src, dst)) AS id")
    return endpoints.groupBy("id").agg(expr("min(rank) AS rank"))


def contract_graph(links: DataFrame, by: Keys) -> tuple[DataFrame, ...]:
    """Run one round of Borůvka's algorithm.

    Returns the selected links, each vertex's ``component``, and the links between components.
    """
    selected_links = materialize(
        links.join(find_lightest_links(links), "rank", "left_semi")
    )
    components = materialized(connected_components)(selected_links, by=by)
    return (
        selected_links,
        components,
        _relabel_endpoints(links, components.drop("size"), by, ["src"], ["dst"]),
    )


def _relabel_endpoints(
    edges: DataFrame, labels: DataFrame, by: Keys, src: Keys, dst: Keys
) -> DataFrame:
    """Map both endpoints to the last column of ``labels``, drop self-loops and keep the lightest edge per pair."""
    num_labels = labels.count()
    for endpoint_cols, label_col in ((src, "one"), (dst, "other")):
        edges = Lookup(
            labels.toDF(*by, *endpoint_cols, label_col),
            [*by, *endpoint_cols],
            num_labels,
        ).join(edges)
    return (
        edges.filter("one != other")
        .selectExpr(
            *by, "least(one, other) AS src", "greatest(one, other) AS dst", "rank"
        )
        .groupBy(*by, "src", "dst")
        .agg(expr("min(rank) AS rank"))
    )
