"""Connected components of graphs of any size and diameter."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from spinney.kernels.graph import label_components
from spinney.kernels.means import uniform
from spinney.operators.grouping import (
    DATASET,
    Columns,
    Keys,
    SizedGroups,
    apply_per_group,
    apply_per_slice,
    split_by_size,
)
from spinney.operators.lookup import Lookup, lookup_join
from spinney.scratch import drop_materialized, materialize

LABEL_SCHEMA = "id bigint, component bigint, size bigint"


def connected_components(
    edges: DataFrame, vertices: DataFrame | None = None, by: Keys = DATASET
) -> DataFrame:
    """Label each vertex ``id`` with the minimum id in its component and the component's ``size``.

    ``edges`` has integer endpoints ``src`` and ``dst``; ``vertices`` adds ids that may be isolated. A
    graph too large for one task is contracted level by level. On average, each level retains at most
    three quarters of the vertices, and far fewer when neighbors have similar ids.
    """
    links = edges.select(*by, "src", "dst")
    if vertices is not None:
        links = links.union(vertices.select(*by, "id", "id"))
    groups = split_by_size(links, by)
    labels = apply_per_group(
        groups.small, by, _label_components, LABEL_SCHEMA, groups.small_rows
    )
    if groups.large is None:
        return labels
    members = _find_component_leaders(groups, by, level=0)
    component_stats = members.groupBy(*by, "leader").agg(
        expr("min(id) AS component"), expr("count(*) AS size")
    )
    return labels.unionByName(
        lookup_join(members, component_stats, [*by, "leader"]).drop("leader")
    )


def _label_components(edges: Columns) -> Columns:
    ids, endpoints = np.unique(
        np.concatenate([edges["src"], edges["dst"]]), return_inverse=True
    )
    labels = label_components(len(ids), *np.split(endpoints, 2))
    return {"id": ids, "component": ids[labels], "size": np.bincount(labels)[labels]}


def _find_component_leaders(groups: SizedGroups, by: Keys, level: int) -> DataFrame:
    """Assign a common ``leader`` to all vertices of each component in the large graphs.

    Each slice of the edges is contracted into star graphs around randomly ranked roots. Roots that
    share a vertex are linked, and the resulting smaller graph is processed at the next level.
    """

    def contract_slice(edges: Columns) -> Columns:
        ids, endpoints = np.unique(
            np.concatenate([edges["src"], edges["dst"]]), return_inverse=True
        )
        permutation = np.argsort(uniform(ids.astype(np.int64), level))
        roots = label_components(
            len(ids), *np.split(np.argsort(permutation)[endpoints], 2)
        )
        return {"id": ids[permutation], "root": ids[permutation[roots]]}

    edges = groups.large.drop("group_rows")
    stars = materialize(
        apply_per_slice(
            edges,
            by,
            ("src", "dst"),
            contract_slice,
            "id bigint, root bigint",
            groups.large_rows,
        )
    )
    min_roots = materialize(stars.groupBy(*by, "id").agg(expr("min(root) AS home")))
    root_links = stars.join(min_roots, [*by, "id"]).filter("root != home")
    coarse = split_by_size(
        root_links.selectExpr(*by, "home AS src", "root AS dst").distinct(), by
    )
    drop_materialized(stars)

    root_labels = apply_per_group(
        coarse.small, by, _label_components, LABEL_SCHEMA, coarse.small_rows
    ).drop("size")
    if coarse.large is not None:
        root_labels = root_labels.union(_find_component_leaders(coarse, by, level + 1))
    leaders = Lookup.of(root_labels.toDF(*by, "home", "leader"), [*by, "home"])
    joined = leaders.join(min_roots, "left")
    members = materialize(
        joined.selectExpr(*by, "id", "coalesce(leader, home) AS leader")
    )
    drop_materialized(min_roots, leaders.table, *coarse.stored)
    return members
