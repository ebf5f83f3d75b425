"""Helpers to union, filter and repartition DataFrames."""

import functools
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from staffweave.storage import is_input_smaller_than

# Minimum file split size that Spark assigns to a task.
_MIN_SPLIT_BYTES = 4 << 20


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union all DataFrames, matching columns by position."""
    return functools.reduce(DataFrame.union, dfs)


def drop_null_rows(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows where any of the given computed columns is null.

    Spark would push a plain filter below the projection and evaluate the cleaning expression more than once.
    Exploding an array of at most one value drops the same rows and also blocks pushdown of later filters on the column.
    """
    for name in columns:
        df = df.withColumn(
            name, expr(f"explode(if({name} IS NULL, NULL, array({name})))")
        )
    return df


def repartition_if_small(df: DataFrame, key: str) -> DataFrame:
    """Repartition by a unique `key` if the input files are too small to split across cores; otherwise return `df`."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores, key)
        if is_input_smaller_than(df, num_cores, num_cores * _MIN_SPLIT_BYTES)
        else df
    )
