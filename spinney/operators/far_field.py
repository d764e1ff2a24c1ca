"""Sum pairwise distances between large point sets with near-linear compute and shuffle cost.

Points are partitioned into spatial blocks. A quadtree is built per block, and blocks are merged bottom-up
into larger cells, each stored as one far-field expansion. A top-down traversal then selects, for each
block, the largest well-separated cells and the remaining near-field leaves.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, shiftright

from spinney.kernels.far_field import LEAF_POINTS, Cell, sum_pairwise_distances
from spinney.limits import HEAVY_WORK_FACTOR
from spinney.operators.boxes import LEVEL_BITS, count_levels, assign_spatial_blocks
from spinney.operators.grouping import (
    DATASET,
    Columns,
    apply_per_group,
    apply_per_salted_cogroup,
    union_all,
)
from spinney.operators.tiling import bounding_box_aggs
from spinney.scratch import materialize, materialize_with_aggregate, materialized

BLOCKS_PER_TASK = 4
BLOCK_KEYS = ["dataset", "block"]
# A box is (west, south, east, north). Cells inside a block also store their parent's box.
CELL_SCHEMA = (
    "box array<double>, points binary, parent_box array<double>, is_leaf boolean"
)


@materialized
def far_field_sum(rows: DataFrame, block_rows: int) -> DataFrame:
    """Compute each dataset's ``distance_sum`` between rows with ``set_type`` "left" and "right".

    Rows of any other type belong to both sides. ``rows`` must be materialized and include ``copies`` and
    ``group_rows``. If all rows belong to both sides, each pair is computed once and counted twice.
    """
    with_blocks = assign_spatial_blocks(
        rows, DATASET, col("x"), col("y"), f"group_rows / {block_rows}"
    )
    stats_sql = "array(count(*), max(block), count_if(set_type IN ('left', 'right')))"
    with_blocks, (num_rows, max_block_id, num_one_sided) = materialize_with_aggregate(
        with_blocks.drop("group_rows"), stats_sql
    )
    targets, sources = (
        with_blocks.filter(f"set_type != '{side}'").drop("set_type")
        for side in ("right", "left")
    )

    cells = materialize(
        apply_per_group(sources, BLOCK_KEYS, _build_block_cells, CELL_SCHEMA, num_rows)
    )
    levels = [cells.filter("parent_box IS NULL")]
    for _ in range(count_levels(max_block_id) - 1):
        siblings = levels[-1].select(
            "dataset", _parent_block_id().alias("block"), "points"
        )
        levels.append(
            materialize(
                apply_per_group(
                    siblings,
                    BLOCK_KEYS,
                    lambda group: _serialize_root_cell(_deserialize_cells(group)),
                    CELL_SCHEMA,
                )
            )
        )

    interactions = _build_interaction_lists(
        targets,
        levels,
        cells.filter("parent_box IS NOT NULL"),
        mirrored=not num_one_sided,
    )
    rows_per_salt = max(BLOCKS_PER_TASK * block_rows // LEAF_POINTS, BLOCKS_PER_TASK)
    totals = apply_per_salted_cogroup(
        interactions, targets, BLOCK_KEYS, _add_up, "total double", rows_per_salt
    )
    if not num_one_sided:
        intra_block = apply_per_group(
            targets,
            BLOCK_KEYS,
            _sum_intra_block_distances,
            "total double",
            HEAVY_WORK_FACTOR * num_rows,
        )
        totals = totals.withColumn("total", 2 * col("total")).unionByName(intra_block)
    return totals.groupBy("dataset").agg(
        expr("nanvl(sum(total), double('inf')) AS distance_sum")
    )


def _build_interaction_lists(
    targets: DataFrame, levels: list[DataFrame], inner_cells: DataFrame, mirrored: bool
) -> DataFrame:
    """For each target block, return the ``points`` of cells that cover every source exactly once.

    If both sides are identical (``mirrored``), only sources in blocks with lower ids are covered.
    """
    boxes = materialize(
        targets.groupBy(*BLOCK_KEYS)
        .agg(*bounding_box_aggs())
        .withColumnRenamed("block", "target")
    )
    frontier = boxes.selectExpr("*", "0L AS block")
    interactions = []
    for height, level in reversed(list(enumerate(levels))):
        children = level.withColumns(
            {"part": col("block"), "block": _parent_block_id()}
        )
        pairs = frontier.join(children.select(*BLOCK_KEYS, "part", "box"), BLOCK_KEYS)
        pairs = materialize(
            pairs.filter(f"shiftleft(part, {height * LEVEL_BITS}) < target")
            if mirrored
            else pairs
        )
        interactions.append(
            pairs.filter(_well_separated_sql("box")).join(children, ["dataset", "part"])
        )
        frontier = pairs.filter(f"NOT {_well_separated_sql('box')}").selectExpr(
            *boxes.columns, "part AS block"
        )
    is_largest_usable = f"(is_leaf OR {_well_separated_sql('box')}) AND NOT {_well_separated_sql('parent_box')}"
    interactions.append(
        frontier.join(inner_cells, BLOCK_KEYS).filter(is_largest_usable)
    )
    return union_all(
        cells.selectExpr("dataset", "target AS block", "points")
        for cells in interactions
    )


def _well_separated_sql(box: str) -> str:
    """Build a SQL predicate testing whether a cell's distance to the target is at least its longer side.

    The children of a well-separated cell are also well separated.
    """
    west, south, east, north = (f"{box}[{i}]" for i in range(4))
    distance = f"hypot(greatest({west} - east, west - {east}, 0D), greatest({south} - north, south - {north}, 0D))"
    return f"(greatest({east} - {west}, {north} - {south}) <= {distance})"


def _parent_block_id() -> Column:
    return shiftright("block", LEVEL_BITS)


def _build_cell(points: Columns) -> Cell:
    return Cell(np.column_stack([points["x"], points["y"], points["copies"]]))


def _deserialize_cells(cells: Columns) -> Cell:
    return Cell(np.frombuffer(b"".join(cells["points"])).reshape(-1, 3))


def _serialize_root_cell(cell: Cell) -> Columns:
    return {"box": list(cell.box), "points": cell.expansion().tobytes()}


def _build_block_cells(points: Columns) -> list[Columns]:
    """Build a block's root cell and its descendants. Leaves store their points; other cells store expansions."""
    root = _build_cell(points)
    parents, cells = zip(*(list(root.descendants()) or [(root, root)]))
    serialized_points = [
        (cell.seen_from(0.0) if cell.is_leaf else cell.expansion()).tobytes()
        for cell in cells
    ]
    inner_cells = {
        "box": np.array([cell.box for cell in cells]),
        "points": np.array(serialized_points, dtype=object),
        "parent_box": np.array([parent.box for parent in parents]),
        "is_leaf": np.array([cell.is_leaf for cell in cells]),
    }
    return [_serialize_root_cell(root), inner_cells]


def _add_up(cells: Columns, targets: Columns) -> Columns:
    return {
        "total": sum_pairwise_distances(_build_cell(targets), _deserialize_cells(cells))
    }


def _sum_intra_block_distances(points: Columns) -> Columns:
    block = _build_cell(points)
    return {"total": sum_pairwise_distances(block, block)}
