"""Window functions that avoid sorting a hot key in a single task.

A window partitioned by key sends all rows of a key to one task. Here, long sequences are split into slices that
are windowed independently. One summary row per slice then propagates values across slice boundaries.
"""

import itertools
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    expr,
    greatest,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from staffweave.functions.columns import ColumnOrName, as_column
from staffweave.operators.skew import hot_keys
from staffweave.storage import materialize

# Keys with fewer rows than this are sorted without slicing.
LONG_SEQUENCE_ROWS = 50_000

# Number of low bits of `monotonically_increasing_id` that hold the row index. The upper bits hold the partition ID.
ROW_BITS = 33


@dataclass(frozen=True)
class WindowMeasure:
    """A window calculation, its per-slice summary, and a function to combine within- and cross-slice results."""

    value: Column
    over: Callable[[Column, WindowSpec], Column]
    summary: Callable[[Column, Column], Column]
    combine: Callable[[Column, Column], Column]


def lag_value(value: ColumnOrName) -> WindowMeasure:
    """Return a measure for the previous row's value (null for the first row)."""
    return WindowMeasure(
        _wrap_in_struct(value),
        lambda col, window: lag(col).over(window),
        max_by,
        _unwrap_nearest,
    )


def lead_value(value: ColumnOrName) -> WindowMeasure:
    """Return a measure for the next row's value (null for the last row)."""
    return WindowMeasure(
        _wrap_in_struct(value),
        lambda col, window: lead(col).over(window),
        min_by,
        _unwrap_nearest,
    )


def sum_before(value: ColumnOrName) -> WindowMeasure:
    """Return a measure for the running sum over all preceding rows (0 for the first row)."""
    return _running_aggregate(
        F.sum, value, lambda near, far: zeroifnull(near) + zeroifnull(far)
    )


def max_before(value: ColumnOrName) -> WindowMeasure:
    """Return a measure for the running maximum over all preceding rows (null for the first row)."""
    return _running_aggregate(F.max, value, greatest)


def slice_skewed_keys(
    df: DataFrame, key: str, slice_id: Column, min_rows: int = LONG_SEQUENCE_ROWS
) -> Column | None:
    """Return a `slice_id` for `with_window_measures` that slices only skewed keys, or None if `df` has none."""
    skewed_keys = [value for value in hot_keys(df, key, min_rows) if value is not None]
    return when(F.col(key).isin(skewed_keys), slice_id) if skewed_keys else None


def with_window_measures(
    df: DataFrame,
    key: str,
    order: str,
    slice_id: Column | None,
    **measures: WindowMeasure,
) -> DataFrame:
    """Add one column per measure, computed over the rows of each non-null key sorted by `order`.

    `order` must be unique within a key; nulls sort first. `slice_id` numbers the slices of a key and must be
    non-decreasing in `order`. It is null for all rows of a key that needs no slicing, and None if no key does.
    With slicing, `df` is scanned twice.
    """
    if slice_id is None:
        key_window = Window.partitionBy(key).orderBy(order)
        return df.withColumns(
            {
                name: m.combine(m.over(m.value, key_window), lit(None))
                for name, m in measures.items()
            }
        )

    sliced_df = df.withColumn("_slice", slice_id)
    summary_cols = {name: f"_{name}_from_other_slices" for name in measures}
    cross_slice_window = Window.partitionBy(key).orderBy("_slice")
    summary_df = (
        sliced_df.filter(F.col("_slice").isNotNull())
        .groupBy(key, "_slice")
        .agg(
            *(
                m.summary(m.value, struct(order)).alias(summary_cols[name])
                for name, m in measures.items()
            )
        )
        .withColumns(
            {
                summary_cols[name]: m.over(
                    F.col(summary_cols[name]), cross_slice_window
                )
                for name, m in measures.items()
            }
        )
    )
    slice_window = Window.partitionBy(key, "_slice").orderBy(order)
    return (
        sliced_df.join(summary_df, [key, "_slice"], "left")
        .withColumns(
            {
                name: m.combine(
                    m.over(m.value, slice_window), F.col(summary_cols[name])
                )
                for name, m in measures.items()
            }
        )
        .drop("_slice", *summary_cols.values())
    )


def numbered(df: DataFrame, index_col: str, *order: ColumnOrName) -> DataFrame:
    """Materialize `df` and add a zero-based global row index sorted by `order`. Ties are broken arbitrarily.

    Each task sorts one range partition, and only the partition sizes are collected to the driver. `df` is scanned
    twice, the first time to sample the range boundaries.
    """
    # Using the input partition ID as the last sort key spreads tied rows across range partitions too.
    sorted_df = df.withColumn(index_col, spark_partition_id()).orderBy(
        *order, index_col
    )
    materialized_df = materialize(
        sorted_df.withColumn(index_col, monotonically_increasing_id())
    )
    partition_id = shiftright(index_col, ROW_BITS).cast("int")
    row_counts = dict(materialized_df.groupBy(partition_id).count().collect())
    start_indices = itertools.accumulate(
        (row_counts.get(i, 0) for i in range(max(row_counts, default=0))), initial=0
    )
    offsets_sql = ", ".join(
        f"{start - (i << ROW_BITS)}L" for i, start in enumerate(start_indices)
    )
    return materialized_df.withColumn(
        index_col, F.col(index_col) + expr(f"array({offsets_sql})")[partition_id]
    )


def _running_aggregate(
    agg_func: Callable, value: ColumnOrName, combine: Callable[[Column, Column], Column]
) -> WindowMeasure:
    return WindowMeasure(
        as_column(value),
        lambda col, window: agg_func(col).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        ),
        lambda col, _order: agg_func(col),
        combine,
    )


def _wrap_in_struct(value: ColumnOrName) -> Column:
    """Wrap `value` in a struct to distinguish a null value in the adjacent row from a missing row."""
    return struct(as_column(value).alias("value"))


def _unwrap_nearest(near: Column, far: Column) -> Column:
    return coalesce(near, far)["value"]
