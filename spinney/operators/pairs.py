"""All-pairs operators: complete graphs and distance tables.

No other operator depends on these pairs: trees, nearest sites and clusters are computed directly
from the points. Pairs are generated by an equi-join on a block grid, which distributes a large group
across many tasks without broadcasting either side.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from spinney.functions.geometry import (
    END_COLUMNS,
    POINT_COLUMNS,
    START_COLUMNS,
    distance,
)
from spinney.limits import get_pair_block_rows
from spinney.operators.grouping import DATASET, Keys, repartition_by_group
from spinney.operators.lookup import Lookup
from spinney.operators.ordering import number_rows
from spinney.operators.points import tagged_union
from spinney.scratch import materialize, materialize_with_aggregate

# Number of pairs that cost about as much to process as one row in the other operators.
PAIRS_PER_ROW = 16
# Maximum factor by which a block may exceed the target size when the other side is small.
EXPANSION_FACTOR = 4
SIDE_PAIRS = (("left", "right"), ("right", "left"))


@dataclass(frozen=True)
class BlockGrid:
    """Two DataFrames co-partitioned on ``keys``, pairing every left block with every right block."""

    left: DataFrame
    right: DataFrame
    keys: list[str]

    def upper_half(self) -> "BlockGrid":
        """Return the upper triangle of the grid, so a self-join processes each block pair once."""
        condition = "left_block <= right_block"
        return BlockGrid(
            self.left.filter(condition), self.right.filter(condition), self.keys
        )


def build_block_grid(
    left: DataFrame,
    right: DataFrame,
    by: Keys,
    block_rows: int,
    row_number_col: str | None = None,
) -> BlockGrid:
    """Hash each group into blocks and replicate them across the grid. Both inputs need the same columns.

    If ``row_number_col`` names a 1-based row number within each group, blocks hold consecutive rows instead.
    Also adds ``left_blocks`` and ``right_blocks``, the block counts of each row's group.
    """
    df = materialize(
        tagged_union(both=left)
        if left is right
        else tagged_union(left=left, right=right)
    )
    row_counts = [
        expr(f"count_if(set_type != '{other}') AS {side}_rows")
        for side, other in SIDE_PAIRS
    ]
    block_counts = [
        f"""ceil({side}_rows / {block_rows} * least(1, greatest({other}_rows / {block_rows}, 1 / {EXPANSION_FACTOR})))
            AS {side}_blocks"""
        for side, other in SIDE_PAIRS
    ]
    sizes = (
        df.groupBy(*by)
        .agg(*row_counts)
        .filter("left_rows > 0 AND right_rows > 0")
        .selectExpr("*", *block_counts)
    )
    cost_sql = f"sum(left_rows + right_rows + left_rows / {PAIRS_PER_ROW} * right_rows)"
    sizes, (num_groups, cost) = materialize_with_aggregate(
        sizes, f"struct(count(*), coalesce({cost_sql}, 0))"
    )
    df, keys = Lookup(sizes, list(by), num_groups).join(df), [
        *by,
        "left_block",
        "right_block",
    ]

    def replicate_blocks(side: str, other: str) -> DataFrame:
        hash_sql = f"pmod(xxhash64({', '.join(left.columns)}), {side}_blocks)"
        block_sql = (
            f"({row_number_col} - 1) * {side}_blocks div {side}_rows"
            if row_number_col
            else hash_sql
        )
        replicated = df.filter(f"set_type != '{other}'").selectExpr(
            *left.columns,
            "left_blocks",
            "right_blocks",
            f"{block_sql} AS {side}_block",
            f"explode(sequence(0L, {other}_blocks - 1)) AS {other}_block",
        )
        return repartition_by_group(replicated, keys, cost)

    return BlockGrid(
        replicate_blocks("left", "right"), replicate_blocks("right", "left"), keys
    )


def complete_graph(
    points: DataFrame, key: str, by: Keys = DATASET, clustered: bool = False
) -> DataFrame:
    """Return one edge per pair of rows at different positions, directed from the smaller (x, y).

    ``clustered`` sorts the points first. The edges are the same, but similar ones are adjacent and compress well.
    """
    less_than = "({0}x < {1}x OR ({0}x = {1}x AND {0}y < {1}y))"
    df = _select_keyed_points(points, key, by)
    row_number_col = "place" if clustered else None
    if row_number_col:
        df = number_rows(df, by, [*POINT_COLUMNS, "id"], row_number_col)
    return _self_join_pairs(
        df,
        by,
        less_than.format("p1", "p2"),
        less_than.format("p2", "p1"),
        row_number_col,
    )


def pairwise_distances(points: DataFrame, key: str, by: Keys = DATASET) -> DataFrame:
    """Return one edge per pair of rows, directed from the lower ``key``. Coincident points get weight 0."""
    return _self_join_pairs(
        _select_keyed_points(points, key, by), by, "src < dst", "src > dst"
    )


def cross_distances(
    left: DataFrame, right: DataFrame, left_key: str, right_key: str, by: Keys = DATASET
) -> DataFrame:
    """Compute the ``distance`` from every ``left`` row to every ``right`` row in the same group."""
    pairs = _merge_join_grid(
        _build_pair_grid(
            _select_keyed_points(left, left_key, by),
            _select_keyed_points(right, right_key, by),
            by,
        )
    )
    return pairs.select(*by, "src", "dst", distance()).toDF(
        *by, left_key, right_key, "distance"
    )


def _select_keyed_points(points: DataFrame, key: str, by: Keys) -> DataFrame:
    return points.selectExpr(*by, f"{key} AS id", *POINT_COLUMNS)


def _self_join_pairs(
    points: DataFrame,
    by: Keys,
    forward_sql: str,
    reverse_sql: str,
    row_number_col: str | None = None,
) -> DataFrame:
    """Join the grid's upper triangle. Cross-block pairs appear only once, so swap the endpoints of reversed ones."""
    pairs = _merge_join_grid(
        _build_pair_grid(points, points, by, row_number_col).upper_half()
    )
    unique_pairs = pairs.filter(
        f"{forward_sql} OR (left_block < right_block AND {reverse_sql})"
    )
    column_swaps = zip(
        ("src", "dst", *START_COLUMNS, *END_COLUMNS),
        ("dst", "src", *END_COLUMNS, *START_COLUMNS),
    )
    oriented_cols = (
        expr(f"if({forward_sql}, {name}, {swapped}) AS {name}")
        for name, swapped in column_swaps
    )
    return unique_pairs.select(*by, *oriented_cols, distance().alias("w"))


def _build_pair_grid(
    left: DataFrame, right: DataFrame, by: Keys, row_number_col: str | None = None
) -> BlockGrid:
    return build_block_grid(
        left, right, by, get_pair_block_rows(left.sparkSession) // 4, row_number_col
    )


def _merge_join_grid(grid: BlockGrid) -> DataFrame:
    """Sort-merge join the grid. Output is ordered by group, so a write by group avoids a sort and spill."""
    left = grid.left.select(*grid.keys, "id", *POINT_COLUMNS).toDF(
        *grid.keys, "src", *START_COLUMNS
    )
    right = grid.right.select(*grid.keys, "id", *POINT_COLUMNS).toDF(
        *grid.keys, "dst", *END_COLUMNS
    )
    return left.join(right.hint("merge"), grid.keys)
