"""Partition large groups into rectangular blocks of equal row count, Z-ordered to nest like a quadtree."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, shiftright, xxhash64

from spinney.operators.grouping import Keys
from spinney.operators.lookup import Lookup
from spinney.operators.ordering import number_rows

BOX_COLUMNS = ("west", "south", "east", "north")
BOX_SCHEMA = ", ".join(f"{side} double" for side in BOX_COLUMNS)
# Blocks whose ids differ only in this many low-order bits share a parent.
LEVEL_BITS = 4


def z_order_sql(x_index: str, y_index: str) -> str:
    """Build SQL for a cell's Z-order index. Parsing binary digits as base 4 spreads the bits for interleaving."""
    return (
        f"2 * bigint(conv(bin({x_index}), 4, 10)) + bigint(conv(bin({y_index}), 4, 10))"
    )


def decode_z_order(block: int) -> tuple[int, int]:
    """Return a block's strip index and its position within the strip, both zero-based."""
    bits = f"{block:064b}"
    return int(bits[::2], 2), int(bits[1::2], 2)


def assign_spatial_blocks(
    df: DataFrame, by: Keys, x: Column, y: Column, num_blocks_sql: str
) -> DataFrame:
    """Assign each row a ``block`` by splitting its group into strips by x rank, then each strip by y rank.

    ``df`` must be materialized and include ``group_rows``. Each group's block count is ``num_blocks_sql``
    rounded up to a perfect square. Splitting by rank keeps blocks balanced despite outliers and ties.
    """
    grid_size = f"ceil(sqrt({num_blocks_sql}))"
    tiebreaker = xxhash64(*df.columns)
    strips = number_rows(df, by, [x, y, tiebreaker], "place")
    strips = strips.selectExpr(
        *df.columns, f"(place - 1) * {grid_size} DIV group_rows AS strip"
    )
    cells = number_rows(strips, [*by, "strip"], [y, x, tiebreaker], "place")
    block_sql = z_order_sql(
        "strip", f"(place - 1) * {grid_size} DIV ceil(group_rows / {grid_size})"
    )
    return cells.selectExpr(*df.columns, f"{block_sql} AS block")


def count_levels(max_block_id: int) -> int:
    """Return the number of tree levels from the blocks up to the children of the root."""
    return max(1, -(-max_block_id.bit_length() // LEVEL_BITS))


def find_blocks_in_range(
    sites: DataFrame, boxes: Lookup, max_block_id: int
) -> DataFrame:
    """Pair each site with every ``block`` whose bounding box is within that block's ``reach``, a squared distance.

    Boxes span the first and last axes of ``coords``. The tree is traversed top-down, so a site is compared
    only with the children of nodes in range rather than with every block.
    """
    by = boxes.keys
    frontier = sites.selectExpr("*", "0L AS block")
    dx = "greatest(west - coords[0], coords[0] - east, 0D)"
    dy = "greatest(south - y, y - north, 0D)"
    box_aggs = [
        expr(f"{'min' if name in BOX_COLUMNS[:2] else 'max'}({name}) AS {name}")
        for name in (*BOX_COLUMNS, "reach")
    ]
    for level in reversed(range(count_levels(max_block_id))):
        nodes = boxes.table.groupBy(
            *by, shiftright("block", level * LEVEL_BITS).alias("part")
        ).agg(*box_aggs)
        nodes = nodes.withColumn("block", shiftright("part", LEVEL_BITS))
        children = Lookup(nodes, [*by, "block"], boxes.size)
        candidates = children.join(
            frontier.selectExpr("*", "element_at(coords, -1) AS y")
        )
        in_range = candidates.filter(f"{dx} * {dx} + {dy} * {dy} <= reach * (1 + 1E-8)")
        frontier = in_range.selectExpr(*sites.columns, "part AS block")
    return frontier
