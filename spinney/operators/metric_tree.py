"""A ball tree over vectors of any dimension, in which each leaf fits in one task.

A cell is partitioned around a few of its own vectors, the pivots, and each child is a ball around its pivot.
By the triangle inequality, no vector in a ball is closer than the distance to its pivot minus its radius.
"""

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, expr, xxhash64

from spinney.functions.geometry import vector_distance_sql
from spinney.kernels.distance import find_nearest
from spinney.kernels.means import Race
from spinney.limits import DIMS_PER_ROW
from spinney.operators.grouping import (
    Columns,
    Keys,
    SizedGroups,
    apply_per_group,
    apply_per_salted_cogroup,
    split_by_size,
    union_all,
)
from spinney.operators.lookup import Lookup
from spinney.operators.ordering import top_n_per_group
from spinney.scratch import materialize, materialize_with_aggregate

# Each level appends a digit to the cell id: a lowercase letter for its pivot, or uppercase for an outer shell.
CELL_ID_DIGITS = np.array([*"abcdefghijklmnopABCDEFGHIJKLMNOP"], dtype=object)
MAX_PIVOTS = len(CELL_ID_DIGITS) // 2
# Vectors sampled per cell for pivot selection, and the target child size as a fraction of the task row limit.
SAMPLE_ROWS, FILL = 256, 0.25
# Relative error tolerance for distances to pivots.
DISTANCE_TOLERANCE = 1e-8


@dataclass(frozen=True)
class MetricTree:
    """A ball tree: the ``vectors`` with their leaf ``cell``, and the ``pivot`` and ``radius`` of all ``balls``.

    A cell id has every ancestor's id as a prefix, and is at most ``depth`` digits long.
    """

    by: list[str]
    vectors: DataFrame
    balls: DataFrame
    depth: int

    def foreign_search(self, members: DataFrame) -> "ForeignSearch":
        """Prepare a cross-component search from each vector's ``component`` and ``cell``."""
        keys = [*self.by, "cell"]
        min_max_aggs = [expr("min(low) AS low"), expr("max(high) AS high")]
        leaves = (
            members.selectExpr(*keys, "component AS low", "low AS high")
            .groupBy(*keys)
            .agg(*min_max_aggs)
        )
        cell_prefixes = expr(
            "explode(transform(sequence(1, length(cell)), digits -> left(cell, digits)))"
        )
        balls = self.balls.join(
            leaves.withColumn("cell", cell_prefixes).groupBy(*keys).agg(*min_max_aggs),
            keys,
        )
        parents = balls.groupBy(
            *self.by, expr("left(cell, length(cell) - 1) AS parent")
        ).agg(
            expr(
                "collect_list(struct(cell, pivot, radius, if(low = high, low, NULL) AS sole)) AS parts"
            )
        )
        size = f"sum(size(parts) * ceil(size(parts[0].pivot) / {DIMS_PER_ROW}))"
        table, size = materialize_with_aggregate(
            parents.withColumnRenamed("parent", "cell"), size
        )
        return ForeignSearch(Lookup(table, keys, size), self.depth)


@dataclass(frozen=True)
class ForeignSearch:
    """Tree traversals that prune balls lying entirely within the query vector's own ``component``."""

    children: Lookup
    depth: int

    def nearest_leaf(self, vectors: DataFrame) -> DataFrame:
        """Assign each vector the leaf ``cell`` reached by greedily following the nearest pivot."""
        return self._descend(vectors, "array_min(parts).cell")

    def leaves_in_reach(self, vectors: DataFrame) -> DataFrame:
        """Pair each vector with every leaf ``cell`` that may contain a vector within distance ``reach``."""
        in_range_sql = f"least(part.gap, 1E150) <= (reach + part.radius) * {1 + DISTANCE_TOLERANCE}D + 1E-150"
        candidates_sql = f"filter(parts, part -> {in_range_sql})"
        return self._descend(vectors, f"explode({candidates_sql}.cell)")

    def _descend(self, vectors: DataFrame, next_cell_sql: str) -> DataFrame:
        distance_sql = vector_distance_sql("coords", "part.pivot")
        children_sql = f"""coalesce(
            transform(filter(parts, part -> NOT part.sole <=> component),
                      part -> struct({distance_sql} AS gap, part.cell AS cell, part.radius AS radius)),
            array(struct(0D AS gap, cell, 0D AS radius))) AS parts"""
        frontier = vectors.selectExpr("*", "'' AS cell")
        for _ in range(self.depth):
            candidates = self.children.join(frontier, "left").selectExpr(
                *vectors.columns, children_sql
            )
            frontier = candidates.selectExpr(
                *vectors.columns, f"{next_cell_sql} AS cell"
            )
        return frontier


def build_metric_tree(groups: SizedGroups, by: Keys) -> MetricTree:
    """Partition the large groups of distinct ``coords`` with an ``id`` until every cell fits in one task."""
    keys = [*by, "cell"]
    limit = groups.limit
    leaves = []
    balls = []

    def select_pivots(sample: Columns) -> Columns:
        pivot_count = min(
            MAX_PIVOTS, math.ceil(sample["group_rows"][0] / (FILL * limit))
        )
        sampler = Race.start(
            sample["coords"], np.ones(len(sample["id"])), sample["id"].astype(np.int64)
        )
        indices = [index for index, *_ in sampler.picks(pivot_count)]
        return {"number": np.arange(len(indices)), "pivot": sample["coords"][indices]}

    pending = groups.large.selectExpr("*", "'' AS cell")
    while pending is not None:
        sample = top_n_per_group(
            pending, keys, [xxhash64("id", "cell")], min(limit, SAMPLE_ROWS), "place"
        )
        pivots = materialize(
            apply_per_group(
                sample, keys, select_pivots, "number int, pivot array<double>"
            )
        )
        schema = "id bigint, coords array<double>, number int, gap double, digit string"
        assigned = apply_per_salted_cogroup(
            pending.select(*keys, "id", "coords"),
            pivots,
            keys,
            _assign_to_pivots,
            schema,
            limit,
        )
        labeled = assigned.withColumns(
            {"parent": col("cell"), "cell": concat("cell", "digit")}
        )
        children = split_by_size(labeled, keys)
        radii = children.rows.groupBy(*keys, "parent", "number").agg(
            expr("max(gap) AS radius")
        )
        child_balls = radii.join(
            pivots.withColumnRenamed("cell", "parent"), [*by, "parent", "number"]
        )
        balls.append(child_balls.select(*keys, "pivot", "radius"))
        leaves.append(children.small.select(*keys, "id", "coords"))
        pending = children.large
    return MetricTree(
        list(by), union_all(leaves), materialize(union_all(balls)), len(leaves)
    )


def _assign_to_pivots(vectors: Columns, pivots: Columns) -> Columns:
    """Assign each vector to its nearest pivot.

    If a pivot gets more than half of the vectors, the excess forms an outer shell so that cells shrink.
    """
    pivot_indices, distances = find_nearest(
        vectors["coords"], pivots["pivot"][np.argsort(pivots["number"])], squared=False
    )
    order = np.lexsort((vectors["id"], distances, pivot_indices))
    is_outer = np.empty(len(order), dtype=bool)
    is_outer[order] = (
        np.arange(len(order))
        - np.searchsorted(pivot_indices[order], pivot_indices[order])
        >= len(order) / 2
    )
    return vectors | {
        "number": pivot_indices,
        "gap": distances,
        "digit": CELL_ID_DIGITS[pivot_indices + MAX_PIVOTS * is_outer],
    }
