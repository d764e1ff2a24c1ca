"""Path maximum (bottleneck edge) queries on a spanning forest, for any number of pairs and any path length.

The heaviest edge between two vertices is the heaviest one selected by either vertex's component in the Boruvka
rounds before the components merge (King, 1997). Each query therefore tracks its endpoints through a logarithmic
number of contractions instead of traversing the path.
"""

from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest, lit

from spinney.functions.geometry import EDGE_COLUMNS, END_COLUMNS, START_COLUMNS
from spinney.kernels.graph import find_bottleneck_edges, index_endpoints, sort_order
from spinney.limits import get_max_task_rows
from spinney.operators.forest import (
    EDGE_ORDER,
    contract_graph,
    encode_integer_graph,
    find_lightest_links,
)
from spinney.operators.grouping import (
    DATASET,
    Columns,
    Keys,
    apply_per_salted_cogroup,
    split_by_size,
    take,
    union_all,
)
from spinney.operators.lookup import Lookup
from spinney.scratch import drop_materialized, materialize_split, materialized

HEAVIEST_EDGE_COLUMNS = tuple(f"path_{name}" for name in EDGE_ORDER)


@materialized
def path_maxima(pairs: DataFrame, edges: DataFrame, by: Keys = DATASET) -> DataFrame:
    """Add the heaviest edge on the minimum spanning forest path between each pair of distinct vertices.

    Its weight ``path_w`` is also the minimax path weight over ``edges``, which may contain cycles. Its
    endpoints are ``path_p1x`` to ``path_p2y``. All are null if no path exists. ``pairs`` need not be
    materialized; its extra columns are passed through and must be numeric and non-null.
    """
    groups = split_by_size(edges.select(*by, *EDGE_COLUMNS), by)
    if groups.large is None:
        return _search_in_tasks(
            pairs, groups.small, by, START_COLUMNS, END_COLUMNS, EDGE_ORDER
        )
    large_groups = Lookup.of(
        groups.large.selectExpr(*by, "true AS _large").distinct(), by
    )
    large_pairs, small_pairs = materialize_split(
        large_groups.join(pairs, "left"), "_large"
    )
    small_result = _search_in_tasks(
        small_pairs.drop("_large"),
        groups.small,
        by,
        START_COLUMNS,
        END_COLUMNS,
        EDGE_ORDER,
    )
    return small_result.unionByName(
        _search_by_contraction(large_pairs.drop("_large"), groups.large, by)
    )


def _search_in_tasks(
    pairs: DataFrame, edges: DataFrame, by: Keys, src: Keys, dst: Keys, order: Keys
) -> DataFrame:
    """Query graphs that fit in one task, for any number of pairs. Empty graphs get a placeholder self-loop."""
    columns = list(dict.fromkeys([*src, *dst, *order]))
    edges, self_loop = edges.select(*by, *columns), dict.fromkeys(columns, lit(0))
    fields = [(name, dtype) for name, dtype in pairs.dtypes if name not in by]
    fields += [(f"path_{name}", dict(edges.dtypes)[name]) for name in order]
    kernel = partial(_find_path_maxima, src=src, dst=dst, order=order)
    schema = ", ".join(map(" ".join, fields))
    return apply_per_salted_cogroup(
        pairs,
        edges,
        by,
        kernel,
        schema,
        get_max_task_rows(pairs.sparkSession),
        filler=self_loop,
    )


def _find_path_maxima(
    pairs: Columns, edges: Columns, src: Keys, dst: Keys, order: Keys
) -> list[Columns]:
    edges, num_edges = take(edges, sort_order(*(edges[name] for name in order))), len(
        edges[order[0]]
    )
    endpoints = (
        [np.append(edges[name], pairs[name]) for name in columns]
        for columns in (src, dst)
    )
    n, u, v = index_endpoints(*endpoints)
    heaviest = find_bottleneck_edges(
        n, u[:num_edges], v[:num_edges], u[num_edges:], v[num_edges:]
    )
    is_connected = heaviest < num_edges
    path_columns = {
        f"path_{name}": edges[name][heaviest[is_connected]] for name in order
    }
    return [take(pairs, is_connected) | path_columns, take(pairs, ~is_connected)]


def _search_by_contraction(pairs: DataFrame, edges: DataFrame, by: Keys) -> DataFrame:
    """Contract each graph until it fits in one task. ``top`` tracks the highest rank selected by either endpoint."""
    ranked, vertices, links = encode_integer_graph(
        edges, by, START_COLUMNS, END_COLUMNS, EDGE_ORDER
    )
    pending = pairs.selectExpr("*", "-1L AS top")
    num_vertices = vertices.count()
    for columns, name in ((START_COLUMNS, "src"), (END_COLUMNS, "dst")):
        pending = Lookup(
            vertices.toDF(*by, *columns, name), [*by, *columns], num_vertices
        ).join(pending, "left")

    groups, results = split_by_size(links, by), []
    pending, resolved = materialize_split(pending, "src != dst")
    while True:
        results.append(
            resolved.selectExpr(*pairs.columns, "if(src = dst, top, NULL) AS rank")
        )
        if groups.large is None:
            break
        selected_links, components, contracted = contract_graph(groups.rows, by)
        mapping = components.join(find_lightest_links(groups.rows), "id").select(
            "id", "component", "rank"
        )
        previous = pending
        component_lookup = Lookup.of(mapping, ["id"])
        pending, resolved = materialize_split(
            _map_endpoints_to_components(pending, component_lookup), "src != dst"
        )
        groups = groups.replaced_by(contracted, by)
        drop_materialized(previous, selected_links, components, component_lookup.table)

    remaining = _search_in_tasks(pending, groups.small, by, ["src"], ["dst"], ["rank"])
    results.append(
        remaining.selectExpr(
            *pairs.columns, "if(path_rank < top, top, path_rank) AS rank"
        )
    )
    connected, disconnected = materialize_split(union_all(results), "rank IS NOT NULL")
    edges_by_rank = ranked.select("rank", *EDGE_ORDER).toDF(
        "rank", *HEAVIEST_EDGE_COLUMNS
    )
    joined = Lookup(edges_by_rank, ["rank"], ranked.count()).join(connected)
    return joined.unionByName(disconnected, allowMissingColumns=True).drop("rank")


def _map_endpoints_to_components(pairs: DataFrame, lookup: Lookup) -> DataFrame:
    """Replace both endpoints with their component ids. An endpoint with no remaining links becomes null."""
    for endpoint in ("src", "dst"):
        joined = Lookup(
            lookup.table.withColumnRenamed("id", endpoint), [endpoint], lookup.size
        ).join(pairs, "left")
        updates = {endpoint: col("component"), "top": greatest("top", "rank")}
        pairs = joined.withColumns(updates).select(*pairs.columns)
    return pairs
