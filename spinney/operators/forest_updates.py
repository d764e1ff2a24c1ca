"""Validate a minimum spanning forest against a graph and compute incremental updates for new edges.

Both rely on the cycle property: an edge enters the forest if and only if it is lighter than the heaviest
edge on the forest path between its endpoints. All edges must be normalized by ``canonicalize_edges``.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, expr, lit

from spinney.functions.geometry import (
    EDGE_COLUMNS,
    EDGE_SCHEMA,
    END_COLUMNS,
    START_COLUMNS,
)
from spinney.kernels.graph import spanning_forest_mask, index_endpoints, sort_order
from spinney.operators.forest import EDGE_ORDER, minimum_spanning_forest
from spinney.operators.grouping import (
    DATASET,
    Columns,
    Keys,
    apply_per_group,
    split_by_size,
    take,
    union_all,
)
from spinney.operators.lookup import Lookup
from spinney.operators.paths import HEAVIEST_EDGE_COLUMNS, path_maxima

# Once new edges reach this fraction of all edges, too many improve the forest for a path search to avoid a recompute.
BULK_UPDATE_FRACTION = 1 / 16


def compute_forest_changes(
    forest: DataFrame, edges: DataFrame, by: Keys = DATASET
) -> DataFrame:
    """Return the forest edges added or removed by inserting ``edges``, distinguished by the ``added`` flag.

    For large groups, a path maxima query first filters out new edges that change nothing. A single
    remaining edge replaces the heaviest edge on its path. If several remain, they may replace each other,
    so the forest is recomputed. Bulk updates skip the query and recompute the forest directly.
    """
    groups = split_by_size(_union_with_added_flag(forest, edges, by), by)
    changes = [
        apply_per_group(
            groups.small,
            by,
            _compute_local_changes,
            f"{EDGE_SCHEMA}, added boolean",
            groups.small_rows,
        )
    ]
    if groups.large is None:
        return changes[0]

    forest, edges = (
        groups.large.filter(condition).select(*by, *EDGE_COLUMNS)
        for condition in ("NOT added", "added")
    )
    if edges.count() >= BULK_UPDATE_FRACTION * groups.large_rows:
        return changes[0].unionByName(recompute_forest_changes(forest, edges, by))
    is_lighter = array(*EDGE_ORDER) < array(*HEAVIEST_EDGE_COLUMNS)
    improving_edges = path_maxima(edges, forest, by).filter(
        col("path_w").isNull() | is_lighter
    )
    recompute_groups = Lookup.of(
        improving_edges.groupBy(*by).count().filter("count > 1"), by
    )
    single_inserts = recompute_groups.join(improving_edges, "left_anti")
    replaced = (
        single_inserts.filter("path_w IS NOT NULL")
        .select(*by, *HEAVIEST_EDGE_COLUMNS)
        .toDF(*by, *EDGE_ORDER)
    )
    changes.append(_union_with_added_flag(replaced, single_inserts, by))
    if recompute_groups.size:
        existing_edges, candidate_edges = (
            recompute_groups.join(df, "left_semi") for df in (forest, improving_edges)
        )
        changes.append(recompute_forest_changes(existing_edges, candidate_edges, by))
    return union_all(changes)


def recompute_forest_changes(
    existing_edges: DataFrame, edges: DataFrame, by: Keys = DATASET
) -> DataFrame:
    """Return the same changes as ``compute_forest_changes`` by recomputing the forest from scratch.

    ``existing_edges`` must be distinct but may contain cycles.
    """
    new_forest = minimum_spanning_forest(
        _union_with_added_flag(existing_edges, edges, by), by
    )
    grouped = _union_with_added_flag(existing_edges, new_forest, by).groupBy(
        *by, *EDGE_COLUMNS
    )
    edge_counts = grouped.agg(expr("every(added) AS added"), expr("count(*) AS sides"))
    return edge_counts.filter("sides = 1").drop("sides")


def validate_forest_edges(
    graph: DataFrame, forest: DataFrame, by: Keys = DATASET
) -> DataFrame:
    """Return a ``verdict`` for each vertex pair with an edge in the graph or its saved forest.

    Each pair has its minimum weight in the graph (``w``) and in the forest (``saved_w``), plus ``path_w`` from
    ``path_maxima`` over the forest; each is null if missing. The verdict is "foreign" if the graph has no edge
    as light as the saved one, "unlinked" if the forest has no path, "improves" if ``w < path_w``, or else "ok".
    """
    sentinel = "double('inf')"
    conditions = {"w": "added", "saved_w": "NOT added"}
    min_aggs = (
        expr(f"min(if({condition}, w, {sentinel})) AS {name}")
        for name, condition in conditions.items()
    )
    pairs = (
        _union_with_added_flag(forest, graph, by)
        .groupBy(*by, *START_COLUMNS, *END_COLUMNS)
        .agg(*min_aggs)
    )
    weights = (f"nullif({name}, {sentinel}) AS {name}" for name in conditions)
    return (
        path_maxima(pairs, forest, by)
        .selectExpr(*by, *START_COLUMNS, *END_COLUMNS, *weights, "path_w")
        .selectExpr(
            "*",
            """CASE WHEN w IS NULL OR saved_w < w THEN 'foreign' WHEN path_w IS NULL THEN 'unlinked'
                WHEN w < path_w THEN 'improves' ELSE 'ok' END AS verdict""",
        )
    )


def _union_with_added_flag(
    old_edges: DataFrame, new_edges: DataFrame, by: Keys
) -> DataFrame:
    edges_by_flag = {False: old_edges, True: new_edges}
    return union_all(
        df.select(*by, *EDGE_COLUMNS, lit(added).alias("added"))
        for added, df in edges_by_flag.items()
    )


def _compute_local_changes(edges: Columns) -> Columns:
    """Compute one group's forest changes. Existing edges sort before their duplicates, so inserts are idempotent."""
    edges = take(edges, sort_order(*(edges[name] for name in (*EDGE_ORDER, "added"))))
    n, src_ids, dst_ids = index_endpoints(
        [edges[name] for name in START_COLUMNS], [edges[name] for name in END_COLUMNS]
    )
    return take(edges, spanning_forest_mask(n, src_ids, dst_ids) == edges["added"])
