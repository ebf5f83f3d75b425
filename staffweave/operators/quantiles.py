"""Compute exact quantiles for groups of any size."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    floor,
    least,
    lit,
    log1p,
    signum,
    when,
)

from staffweave.operators.sequences import with_window_measures, sum_before
from staffweave.operators.skew import hot_keys, salted_lookup

# Log-scale slices have a relative width of 0.1%, so 1.5 million of them cover the full range of doubles.
_SLICES_PER_LOG_UNIT = 1_000


def value_counts(df: DataFrame, group_col: str, value_col: str) -> DataFrame:
    """Count the occurrences of each value per group as `rows`, excluding null groups and values."""
    return (
        df.dropna(subset=[group_col, value_col])
        .groupBy(group_col, value_col)
        .agg(count("*").alias("rows"))
    )


def exact_quantiles(
    counts_df: DataFrame,
    group_col: str,
    value_col: str,
    probabilities: Mapping[str, float],
) -> DataFrame:
    """Return each group's `size` and named, linearly interpolated quantiles from the output of `value_counts`.

    Spark's `percentile` collects all distinct values of a group in one task. This ranks them in slices instead.
    """
    value = col(value_col)
    slice_id = floor(
        signum(value) * least(log1p(F.abs(value)), lit(1e3)) * _SLICES_PER_LOG_UNIT
    )
    ranked_df = with_window_measures(
        counts_df, group_col, value_col, slice_id, below=sum_before("rows")
    )
    group_sizes_df = counts_df.groupBy(group_col).agg(F.sum("rows").alias("size"))
    joined_df = salted_lookup(
        ranked_df, group_sizes_df, group_col, hot=hot_keys(counts_df, group_col)
    )

    def get_value_at_rank(rank: Column) -> Column:
        return F.max(
            when((col("below") <= rank) & (rank < col("below") + col("rows")), value)
        )

    def compute_quantile(probability: float) -> Column:
        position = (col("size") - 1) * probability
        lower = get_value_at_rank(floor(position))
        upper = get_value_at_rank(ceil(position))
        return when(lower == upper, lower).otherwise(
            lower + (upper - lower) * (position - floor(position))
        )

    return joined_df.groupBy(group_col, "size").agg(
        *(compute_quantile(p).alias(name) for name, p in probabilities.items())
    )
