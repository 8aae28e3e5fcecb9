"""Numeric and map geometry expressions. Coordinates and radii are in centimetres."""

from pyspark.sql import Column
from pyspark.sql import functions as F

CM_PER_METRE = 100

_MAX_BUCKET_INDEX = 2**62


def finite_or_null_sql(expr: str) -> str:
    """Build SQL that replaces NaN and infinite values with null."""
    return f"CASE WHEN abs({expr}) < double('inf') THEN {expr} END"


def finite_or_null(path: str) -> Column:
    """Return the number at `path`, or null if it is NaN or infinite."""
    return F.expr(finite_or_null_sql(path))


def all_finite(*paths: str) -> Column:
    """Return a filter condition that requires all the given columns to be non-null and finite."""
    return F.expr(" AND ".join(f"abs({path}) < double('inf')" for path in paths))


def bucket_index(value: Column | str, width: Column | float) -> Column:
    """Return the fixed-width bucket index of a non-null value, clamped so that adjacent indices cannot overflow."""
    value = F.col(value) if isinstance(value, str) else value
    return F.greatest(
        F.least(F.floor(value / width), F.lit(_MAX_BUCKET_INDEX)),
        F.lit(-_MAX_BUCKET_INDEX),
    )


def euclidean_distance(*axes: tuple[str, str]) -> Column:
    """Return the Euclidean distance between two points, given one pair of column paths per axis."""
    return F.expr(
        "sqrt({})".format(" + ".join(f"({a} - {b}) * ({a} - {b})" for a, b in axes))
    )


def sum_or_zero(column: str, where: Column | None = None) -> Column:
    """Sum a column, optionally filtered by `where`. Return 0 instead of null when there are no values to sum."""
    value = F.col(column) if where is None else F.when(where, F.col(column))
    return F.coalesce(F.sum(value), F.lit(0))
