"""Window computations over groups that are too large for one task.

A regular window processes a whole group, such as a lobby that is open all month, in one task. Here each group is
range-partitioned into slices. A small table with one row per slice computes the aggregate of all preceding slices,
which is prepended to each slice as a carry-in row. The results are identical to those of a regular window.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Ordering:
    """A window specification: partition by `keys` and sort ascending by `slices`, then by `order`.

    `slices` are usually buckets of the sort key, such as its hour, listed from coarsest to finest. One level is
    enough unless the sort key is so sparse that even the list of slices could be too large for one task.
    """

    keys: Sequence[str]
    order: Sequence[str]
    slices: Sequence[Column]


def with_preceding_aggregate(
    df: DataFrame,
    ordering: Ordering,
    agg_func: Callable[[str], Column],
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add `agg_func` (`F.sum`, `F.max` or `F.min`) of `value` over the group's preceding rows; null if none."""
    slice_exprs = {
        f"_slice{level}": expression for level, expression in enumerate(ordering.slices)
    }
    sliced_df = df.withColumns({**slice_exprs, output_col: value})
    return _aggregate_preceding(
        sliced_df,
        ordering.keys,
        list(slice_exprs),
        ordering.order,
        agg_func,
        output_col,
    ).drop(*slice_exprs)


def with_previous(df: DataFrame, ordering: Ordering, *columns: str) -> DataFrame:
    """Add a `previous` struct with the sort columns and `columns` lagged by one row; null in a group's first row."""
    return with_preceding_aggregate(
        df, ordering, F.max, F.struct(*ordering.order, *columns), "previous"
    )


def with_row_number(df: DataFrame, ordering: Ordering, output_col: str) -> DataFrame:
    """Add a 1-based row number within each group."""
    counted_df = with_preceding_aggregate(
        df, ordering, F.sum, F.lit(1).cast("bigint"), output_col
    )
    return counted_df.withColumn(output_col, F.expr(f"coalesce({output_col}, 0) + 1"))


def exact_median(
    df: DataFrame, keys: Sequence[str], value_col: str, slice_expr: Column
) -> DataFrame:
    """Compute the exact `median` of a non-null column by `keys`, without holding any group's values in memory.

    `slice_expr` must be monotonically non-decreasing in the value. A histogram over it locates the one or two slices
    containing each group's median, and only their distinct values are sorted.
    """
    value_counts = df.groupBy(
        F.struct(*keys).alias("group"), slice_expr.alias("slice"), value_col
    ).count()
    group_window = Window.partitionBy("group")
    contains_median = "through >= (size + 1) DIV 2 AND through - count <= size DIV 2"
    median_slices = (
        value_counts.groupBy("group", "slice")
        .agg(F.sum("count").alias("count"))
        .withColumns(
            {
                "through": F.sum("count").over(group_window.orderBy("slice")),
                "size": F.sum("count").over(group_window),
            }
        )
        .filter(contains_median)
        .selectExpr("group", "slice", "size", "through - count AS before")
    )
    cumulative_count = F.col("before") + F.sum("count").over(
        Window.partitionBy("group", "slice").orderBy(value_col)
    )
    return (
        value_counts.join(median_slices, ["group", "slice"])
        .withColumn("through", cumulative_count)
        .filter(contains_median)
        .groupBy("group")
        .agg(F.avg(value_col).alias("median"))
        .select("group.*", "median")
    )


def _aggregate_preceding(
    df: DataFrame,
    keys: Sequence[str],
    slice_cols: list[str],
    order_cols: Sequence[str],
    agg_func: Callable,
    value_col: str,
) -> DataFrame:
    if slice_cols:
        slice_aggregates = _aggregate_slices(
            df, [*keys, *slice_cols], agg_func(value_col).alias(value_col)
        )
        carry_in_df = _aggregate_preceding(
            slice_aggregates,
            keys,
            slice_cols[:-1],
            slice_cols[-1:],
            agg_func,
            value_col,
        ).filter(f"{value_col} IS NOT NULL")
        df = df.withColumn("_own", F.lit(True)).unionByName(
            carry_in_df, allowMissingColumns=True
        )
        order_cols = ["_own", *order_cols]
    preceding_window = (
        Window.partitionBy(*keys, *slice_cols)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    aggregated_df = df.withColumn(value_col, agg_func(value_col).over(preceding_window))
    return aggregated_df.filter("_own").drop("_own") if slice_cols else aggregated_df


def _aggregate_slices(
    df: DataFrame, slice_keys: Sequence[str], agg_expr: Column
) -> DataFrame:
    # Duplicates do not affect `max`, so Spark would optimize away a `distinct` in `df` and scan the source again.
    # Depending on a count keeps the `distinct` in the plan, so the shuffle that `df` already needs is reused.
    return (
        df.groupBy(*slice_keys)
        .agg(agg_expr, F.count("*").alias("_rows"))
        .filter("_rows > 0")
        .drop("_rows")
    )
