"""Skew-resistant joins that keep work evenly distributed when one key holds a large share of the rows."""

import math
from collections.abc import Mapping, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from staffweave.functions.columns import ColumnOrName, as_column, as_list, quoted
from staffweave.session import run_concurrently

# Minimum row count at which a lookup salts a key.
HOT_ROWS = 20_000
# Minimum row count at which a key is tiled, and roughly how many rows from each side a task joins.
TILE_ROWS = 2_000

_DEFAULT_MAX_HOT_KEYS = 5_000
_HOT_KEYS_PER_TASK = 4
# A tiled join uses at most this multiple of the session's shuffle partitions.
_TASK_GROWTH = 256
_PROBES_PER_HOT_KEY = 50
# Salts and tiles are hash-partitioned, so the load is balanced only if there are several per task.
_SALTS_PER_TASK = 8
_BANDS_PER_TASK = 4

HotKeys = Mapping[Any, int]


def hot_keys(
    df: DataFrame, key: ColumnOrName, min_rows: int = HOT_ROWS
) -> dict[Any, int]:
    """Estimate which keys have at least `min_rows` rows and return their approximate row counts.

    The result affects only partitioning, never correctness, so it is enough to sample and keep the largest keys. The
    limit is at least four keys per shuffle partition, so a key beyond it has under a quarter of an average task's rows.
    """
    fraction = min(1.0, _PROBES_PER_HOT_KEY / min_rows)
    counts_df = df.sample(fraction, seed=0).groupBy(as_column(key).alias("key")).count()
    return {
        value: math.ceil(count / fraction)
        for value, count in largest_keys(counts_df, min_rows * fraction).items()
    }


def largest_keys(counts_df: DataFrame, min_rows: float) -> dict[Any, int]:
    """Like `hot_keys`, but take a two-column DataFrame of keys and their row counts."""
    max_keys = max(
        _DEFAULT_MAX_HOT_KEYS,
        _HOT_KEYS_PER_TASK * _get_shuffle_partitions(counts_df.sparkSession),
    )
    return dict(
        counts_df.toDF("key", "count")
        .where(col("count") >= min_rows)
        .orderBy(desc("count"))
        .take(max_keys)
    )


def lookup(
    rows: DataFrame, table: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `rows` to a lookup table with one row per key, using null-safe equality.

    Only `rows` can be skewed, and adaptive query execution (AQE) splits large skewed partitions. It does so only if
    both sides come directly from a shuffle; the null-safe condition ensures that even when `table` was just
    aggregated by the same key.
    """
    aliases = {key: f"_{key}_looked_up" for key in as_list(on)}
    join_condition = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return rows.join(table.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def salted_lookup(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    how: str = "left",
    *,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Run a salted `lookup` on a key expected to be skewed, such as a pooled account, mailbox or default manager.

    The rows of each hot key are distributed evenly across salts, and its row in `table` is replicated for each salt.
    Unless `hot` is provided, detecting hot keys requires a second scan of the keys in `rows`.
    """
    num_salts = _SALTS_PER_TASK * _get_shuffle_partitions(rows.sparkSession)
    # Skip keys with fewer rows than salts, where replication would cost more than it saves.
    keys_to_salt = {
        value
        for value, size in (hot_keys(rows, key) if hot is None else hot).items()
        if size >= num_salts
    }
    if not keys_to_salt:
        return lookup(rows, table, key, how)
    is_hot = when(col(key).isNull(), None in keys_to_salt).otherwise(
        col(key).isin(list(keys_to_salt - {None}))
    )
    salt_count = when(is_hot, num_salts).otherwise(1)
    salted_df = rows.withColumn("_salt", _deterministic_salt(salt_count, rows))
    replicated_df = table.withColumn("_salt", _explode_salts(salt_count))
    return lookup(salted_df, replicated_df, [key, "_salt"], how).drop("_salt")


def lookup_in_place(
    rows: DataFrame, table: DataFrame, key: str, *, hot: HotKeys
) -> DataFrame:
    """Run a left `lookup` without shuffling `table`, which must be bucketed by a non-null `key`.

    Only rows with non-hot keys are shuffled to their bucket. Rows with `hot` keys are broadcast-joined to the matching
    rows of `table`. If there are hot keys, `rows` is scanned twice, so materialize it first.
    """
    if not hot:
        return rows.join(table, key, "left")
    is_hot = col(key).isin(list(hot))
    hot_joined_df = rows.where(is_hot).join(broadcast(table.where(is_hot)), key, "left")
    return rows.where(~is_hot).join(table, key, "left").union(hot_joined_df)


def tiled_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    how: str = "inner",
    *,
    hot: Sequence[HotKeys] | None = None,
    tile_rows: int = TILE_ROWS,
    min_tasks: int = 0,
) -> DataFrame:
    """Run a skew-resistant many-to-many equi-join, either inner or left.

    A key repeated on both sides has a small input but a large output, so AQE does not detect the skew. Its row pairs
    are split into a grid instead: each row is assigned one band on its own side and replicated across the bands of the
    other, so every pair lands in exactly one tile. `hot` provides the `hot_keys` of both sides if already known.
    `min_tasks` raises the number of shuffle partitions for inputs that are much larger than the session's others.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"A tiled join is 'inner' or 'left', not {how!r}")
    spark = left.sparkSession
    left_hot, right_hot = hot or run_concurrently(
        spark,
        lambda: hot_keys(left, key, tile_rows),
        lambda: hot_keys(right, key, tile_rows),
    )
    sizes = {
        value: (left_hot.get(value, 1), right_hot.get(value, 1))
        for value in {*left_hot, *right_hot} - {None}
    }
    num_full_tiles = sum(math.prod(size) for size in sizes.values()) // tile_rows**2
    default_partitions = _get_shuffle_partitions(spark)
    target_partitions = min(
        max(min_tasks, num_full_tiles), _TASK_GROWTH * default_partitions
    )
    if not sizes:
        if target_partitions > default_partitions:
            left, right = left.repartition(target_partitions, key), right.repartition(
                target_partitions, key
            )
        return left.join(right, key, how)

    grids_df = broadcast(
        _build_tile_grids(
            spark, left.schema[key], sizes, math.ceil(tile_rows / _BANDS_PER_TASK)
        )
    )
    join_keys = [key, "_left_band", "_right_band"]

    def assign_tiles(df: DataFrame, side: str, other_side: str) -> DataFrame:
        return (
            df.join(grids_df, key, "left")
            .withColumn(f"{side}_band", _deterministic_salt(_bands(side), df))
            .withColumn(f"{other_side}_band", _explode_salts(_bands(other_side)))
            .drop(f"{side}_bands")
            .repartition(max(target_partitions, default_partitions), *join_keys)
        )

    tiled_right_df = assign_tiles(right, "_right", "_left").withColumn(
        "_matched", lit(True)
    )
    joined_df = (
        assign_tiles(left, "_left", "_right")
        .hint("merge")
        .join(tiled_right_df, join_keys, how)
    )
    # A left row is replicated only if its key has matches, so unmatched replicas from empty tiles can be dropped.
    return joined_df.where(col("_matched") | (_bands("_right") == 1)).drop(
        "_left_band", "_right_band", "_left_bands", "_right_bands", "_matched"
    )


def _build_tile_grids(
    spark: SparkSession,
    key: StructField,
    sizes: Mapping[Any, tuple[int, int]],
    band_rows: int,
) -> DataFrame:
    """Return each side's band count per hot key. `hot_keys` caps the number of keys, so it is safe to broadcast."""
    schema = (
        StructType([key]).add("_left_bands", "integer").add("_right_bands", "integer")
    )
    band_counts = (
        [math.ceil(size[side] / band_rows) for size in sizes.values()]
        for side in (0, 1)
    )
    return spark.createDataFrame(
        pa.table([list(sizes), *band_counts], schema=to_arrow_schema(schema)), schema
    )


def _bands(side: str) -> Column:
    return coalesce(f"{side}_bands", lit(1))


def _deterministic_salt(salt_count: Column, df: DataFrame) -> Column:
    """Return a salt in [0, `salt_count`) from a hash of the row, so task retries assign the same salt."""
    row_hash = expr(f"xxhash64(string(struct({', '.join(map(quoted, df.columns))})))")
    return when(salt_count > 1, pmod(row_hash, salt_count).cast("int")).otherwise(0)


def _explode_salts(salt_count: Column) -> Column:
    return explode(sequence(lit(0), salt_count - 1))


def _get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
