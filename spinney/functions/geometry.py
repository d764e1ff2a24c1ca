"""Column expressions for 2D coordinates, edges and distances."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr, sqrt

POINT_COLUMNS = ("x", "y")
START_COLUMNS = ("p1x", "p1y")
END_COLUMNS = ("p2x", "p2y")
EDGE_COLUMNS = (*START_COLUMNS, *END_COLUMNS, "w")
# Bucketing column for Parquet datasets: the hash of a point, or of an edge's first endpoint.
VERTEX_HASH = "vertex_hash"
POINT_SCHEMA = "x double, y double"
EDGE_SCHEMA = "p1x double, p1y double, p2x double, p2y double, w double"


def is_finite(*col_names: str) -> Column:
    """Return true where none of the columns is null, NaN or infinite. The result is never null.

    ``abs`` prevents predicate pushdown of the range check, because Parquet statistics exclude NaN.
    """
    conditions = (
        f"{col_name} IS NOT NULL AND abs({col_name}) < double('inf')"
        for col_name in col_names
    )
    return expr(" AND ".join(conditions))


def is_finite_vector(col_name: str, length: int) -> Column:
    """Return true where the array has ``length`` elements and all of them are finite."""
    non_finite_predicate = "value -> value IS NULL OR NOT abs(value) < double('inf')"
    return expr(
        f"array_size({col_name}) <=> {length} AND NOT exists({col_name}, {non_finite_predicate})"
    )


def normalize_negative_zero(*col_names: str) -> dict[str, Column]:
    """Return a ``withColumns`` mapping that normalizes -0.0 to 0.0."""
    return {col_name: expr(f"{col_name} + 0D") for col_name in col_names}


def squared_distance(left_cols: Sequence[str], right_cols: Sequence[str]) -> Column:
    """Return ``dx*dx + dy*dy`` for two points given by their column names."""
    return expr(
        " + ".join(f"({a} - {b}) * ({a} - {b})" for a, b in zip(left_cols, right_cols))
    )


def distance(
    left_cols: Sequence[str] = START_COLUMNS, right_cols: Sequence[str] = END_COLUMNS
) -> Column:
    """Return the Euclidean distance. Avoids ``hypot``, which rounds differently from the NumPy kernels."""
    return sqrt(squared_distance(left_cols, right_cols))


def vector_distance_sql(left: str, right: str) -> str:
    """Build a SQL expression for the Euclidean distance between two arrays of any length."""
    squared_diffs = (
        f"zip_with({left}, {right}, (here, there) -> (here - there) * (here - there))"
    )
    return f"sqrt(aggregate({squared_diffs}, 0D, (total, square) -> total + square))"


def canonicalize_endpoints() -> dict[str, Column]:
    """Return a ``withColumns`` mapping that makes p1 the smaller endpoint, ordered by x and then y."""
    needs_swap = "p1x > p2x OR (p1x = p2x AND p1y > p2y)"
    col_pairs = zip((*START_COLUMNS, *END_COLUMNS), (*END_COLUMNS, *START_COLUMNS))
    return {
        col_name: expr(f"if({needs_swap}, {swap_col}, {col_name})")
        for col_name, swap_col in col_pairs
    }
