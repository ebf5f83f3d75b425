"""An exact similarity join on names.

To avoid an all-pairs comparison, even within a block, names are compared only if they share a key that similar names
are guaranteed to share. For short names, the keys are character-class signatures. Each name has dozens of signatures
and is smaller than any two of them, so the name itself is shuffled: once if its block is a small part of the workload,
otherwise to each of its few cells. Signature generation, filtering and scoring happen after the shuffle. Long names
are joined on their rarest q-grams. That join carries only numeric columns, and the text is joined back for scoring
only for IDs that pass its filters. Records are joined last, so a name shared by many records is compared only once.
"""

import math
from collections import Counter
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_if,
    expr,
    greatest,
    inline_outer,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from staffweave.functions.signatures import (
    max_edit_ratio,
    letter_bitmask,
    name_buckets,
    candidate_lengths,
    min_long_name_length,
)
from staffweave.functions.similarity import similarity
from staffweave.operators.cell_search import ALL_CELLS, search_cells
from staffweave.operators.gram_prefixes import GramPrefixFilter
from staffweave.operators.pick import first_per_key
from staffweave.operators.rows import union_all
from staffweave.operators.skew import (
    HOT_ROWS,
    TILE_ROWS,
    HotKeys,
    hot_keys,
    largest_keys,
    tiled_join,
)
from staffweave.storage import materialize, materialize_with_metrics

_PROBES_PER_TILE = 20
_DEFAULT_CELLS = 7
_TASKS_PER_CORE = 2
# Cells are grouped into buckets that are hash-partitioned, which balances load only with many buckets per task.
_BUCKETS_PER_TASK = 64


@dataclass(frozen=True)
class NameJoinTuning:
    """Partitioning settings for the name join. They affect performance only, never the result.

    Signatures keep one extra character class once a block reaches `crowded_block` names, and another each time it
    grows by a factor of `growth_per_class`. Each task searches about `names_per_task` short names, and larger cells
    are split into tiles.
    """

    crowded_block: int = 40_000
    growth_per_class: int = 25
    records_per_tile: int = TILE_ROWS
    signatures_per_tile: int = 10_000
    names_per_task: int = 400_000


def find_similar_names(
    left: DataFrame,
    right: DataFrame | None = None,
    *,
    threshold: float,
    best_only: bool = False,
    tuning: NameJoinTuning | None = None,
) -> DataFrame:
    """Return all pairs of names in the same block whose `similarity` is at least `threshold`.

    The inputs need the columns `block` and `name`; null blocks and null or empty names never match. The result has
    `block`, `name_1`, `name_2` and `score`. If `right` is given, `name_1` comes from `left` and `name_2` from `right`.
    Otherwise each unordered pair is returned once, and a name that is duplicated within a block pairs with itself.

    `best_only` keeps only the best match in `right` for each name in `left`, breaking ties by name.
    """
    if best_only and right is None:
        raise ValueError("The best partners are chosen from a second table")
    return NameJoin(left, right, threshold, tuning or NameJoinTuning()).name_pairs(
        best_only
    )


def find_similar_records(
    left: DataFrame,
    right: DataFrame | None = None,
    *,
    threshold: float,
    tuning: NameJoinTuning | None = None,
) -> DataFrame:
    """Return pairs of records with similar names, as `record_1`, `record_2` and `score`.

    Works like `find_similar_names`, but the inputs also need a `record` column that is unique within each block.
    They are read more than once, so they should be materialized.
    """
    return NameJoin(left, right, threshold, tuning or NameJoinTuning()).record_pairs()


class NameJoin:
    """A similarity join over the distinct `names` of the inputs, each with an `id` and a record count per side.

    A self-join has one side and any other join has two, so `[0]` is always the left side and `[-1]` the right.
    """

    def __init__(
        self,
        left: DataFrame,
        right: DataFrame | None,
        threshold: float,
        tuning: NameJoinTuning,
    ):
        self.sides = [
            side.filter("block IS NOT NULL AND name != ''")
            for side in (left, right)
            if side is not None
        ]
        self.counts = [f"records_{i}" for i in range(len(self.sides))]
        self.is_self_join = right is None
        self.threshold = threshold
        self.tuning = tuning
        self.share = max_edit_ratio(threshold)
        self.is_long = F.length("name") >= min_long_name_length(self.share)

        tagged = union_all(
            side.select("block", "name", lit(i).alias("side"))
            for i, side in enumerate(self.sides)
        )
        record_counts = (
            count_if(col("side") == i).alias(count_col)
            for i, count_col in enumerate(self.counts)
        )
        self.names, self.totals = materialize_with_metrics(
            tagged.groupBy("block", "name")
            .agg(*record_counts)
            .withColumn("id", monotonically_increasing_id()),
            names=F.count("*"),
            long_names=count_if(self.is_long),
            most_records=zeroifnull(F.max(greatest(self.counts[0], self.counts[-1]))),
        )
        min_size = min(tuning.crowded_block // 2, tuning.signatures_per_tile)
        may_be_large = self.totals["names"] >= min_size
        self.large_blocks = [
            hot_keys(names, "block", min_size) if may_be_large else {}
            for names in self._of_sides()
        ]

    def name_pairs(self, best_only: bool = False) -> DataFrame:
        pairs = search_cells(
            self._in_tasks(), self.threshold, self.is_self_join, best_only
        )
        if self.totals["long_names"] > 1:
            pairs = pairs.union(self._long_pairs())
        if self.is_self_join:
            pairs = pairs.withColumns(
                {
                    "name_1": least("name_1", "name_2"),
                    "name_2": greatest("name_1", "name_2"),
                }
            )
        has_exact_match = least(self.counts[0], self.counts[-1]) > int(
            self.is_self_join
        )
        exact_matches = self.names.filter(has_exact_match).select(
            "block", "name", "name", lit(100.0)
        )
        if best_only:
            return first_per_key(
                pairs.union(exact_matches),
                ["block", "name_1"],
                [-col("score"), "name_2"],
            )
        # Prevent a broadcast join: Spark wrongly estimates the pairs to be no larger than the input names.
        return pairs.distinct().union(exact_matches).hint("merge")

    def record_pairs(self) -> DataFrame:
        tile_rows = self.tuning.records_per_tile
        keyed = [
            side.select(_name_key("name").alias("key"), "record") for side in self.sides
        ]
        left = keyed[0].toDF("key_1", "record_1")
        right = keyed[-1].toDF("key_2", "record_2")
        pairs = self.name_pairs().select(
            *(_name_key(f"name_{side}").alias(f"key_{side}") for side in "12"), "score"
        )
        if self.totals["most_records"] >= tile_rows:
            hot_names = largest_keys(
                self.names.select(_name_key("name"), self.counts[0]), tile_rows
            )
            left_matches = materialize(
                tiled_join(
                    pairs, left, "key_1", hot=({}, hot_names), tile_rows=tile_rows
                )
            )
            matches = tiled_join(left_matches, right, "key_2", tile_rows=tile_rows)
        else:
            matches = pairs.join(left, "key_1").join(right, "key_2")
        if self.is_self_join:
            matches = matches.filter("key_1 != key_2 OR record_1 < record_2")
        return matches.select("record_1", "record_2", "score")

    def candidates(self) -> DataFrame:
        """Return the candidate pairs of distinct long names to score, as `id_1` and `id_2`."""
        min_edits = expr(
            "greatest(bit_count(low_1 ^ low_2) + bit_count(high_1 ^ high_2), abs(size_1 - size_2))"
        )
        within_edit_limit = min_edits <= expr("size_1 + size_2") * self.share
        is_distinct_pair = expr("id_1 < id_2" if self.is_self_join else "id_1 != id_2")
        return (
            self._met_by_grams()
            .filter(is_distinct_pair & within_edit_limit)
            .select("id_1", "id_2")
            .distinct()
        )

    def class_keys(self, names: DataFrame) -> DataFrame:
        """Return one row per name and cell, keyed by `signature`, for names that are short or can match a short name."""
        length_limit = candidate_lengths(
            min_long_name_length(self.share) - 1, self.share
        ).stop
        eligible = names.filter(F.length("name") < length_limit).withColumn(
            "kept", self._kept()
        )
        split_blocks = list(self._cut_blocks())
        is_split = col("block").isin(split_blocks) if split_blocks else lit(False)
        df = eligible.filter(~is_split).selectExpr(
            "*", f"{ALL_CELLS} AS edits", f"{ALL_CELLS} AS lead", "0L AS key"
        )
        if split_blocks:
            cells = inline_outer(name_buckets("name", "kept", self.threshold))
            df = df.union(
                eligible.filter(is_split).select("*", cells).filter("key IS NOT NULL")
            )
        return df.withColumn("signature", xxhash64("block", "key")).drop("key")

    def gram_keys(self) -> DataFrame:
        """Return one row per prefix q-gram of each long name, with its join key as `signature`."""
        long_names = self.names.filter(self.is_long)
        prefixes = GramPrefixFilter(self.threshold).of(
            long_names, None if self.totals["long_names"] >= HOT_ROWS else {}
        )
        return _with_block_signature(
            prefixes.join(self._outlines(long_names), "id"), "gram"
        )

    def _cut_blocks(self) -> Mapping[Any, int]:
        """Return the sizes of the blocks that are too large for one task and must be split into cells."""
        task_size = max(
            self.totals["names"] // self._busy_tasks(), self.tuning.signatures_per_tile
        )
        sizes = sum(map(Counter, self.large_blocks), Counter())
        return {
            block: size
            for block, size in sizes.items()
            if size > min(task_size, self.tuning.names_per_task)
        }

    def _busy_tasks(self) -> int:
        return _TASKS_PER_CORE * self.names.sparkSession.sparkContext.defaultParallelism

    def _in_tasks(self) -> DataFrame:
        """Repartition the `class_keys` by cell. Skewed cells are split into bands, with one tile per pair of bands."""
        limit = self.tuning.names_per_task
        split_sizes = self._cut_blocks().values()
        num_rows = self.totals["names"] + (_DEFAULT_CELLS - 1) * sum(split_sizes)
        df, tile_cols = self.class_keys(self.names), []
        if max(split_sizes, default=0) > limit and (
            hot := self._hot_signatures(self.names, self.class_keys, limit)
        ):
            band_counts = {
                signature: math.ceil(2 * size / limit)
                for signature, size in hot.items()
            }
            num_rows += sum(
                size * (band_counts[signature] - 2) for signature, size in hot.items()
            )
            bands_df = self.names.sparkSession.createDataFrame(
                list(band_counts.items()), "signature long, bands int"
            )
            df = (
                df.join(broadcast(bands_df), "signature", "left")
                .withColumn("band", expr("pmod(xxhash64(name), bands)"))
                .withColumn(
                    "other_band",
                    expr("explode_outer(array_remove(sequence(0L, bands - 1), band))"),
                )
            )
            tile_cols = [least("band", "other_band"), greatest("band", "other_band")]
        num_tasks = max(
            1,
            math.ceil(num_rows / limit),
            min(self._busy_tasks(), num_rows // self.tuning.signatures_per_tile),
        )
        bucket = pmod(
            xxhash64("signature", *tile_cols), lit(_BUCKETS_PER_TASK * num_tasks)
        ).alias("lot")
        flags = (col(self.counts[0]) > 0).alias("is_left"), (
            col(self.counts[-1]) > 0
        ).alias("is_right")
        return (
            df.select("block", "kept", "edits", "lead", *flags, bucket, "name")
            .repartition(num_tasks, "lot")
            .drop("lot")
        )

    def _long_pairs(self) -> DataFrame:
        long_names = self.names.filter(self.is_long).select("id", "block", "name")
        left, right = (_add_column_suffix(long_names, side) for side in "12")
        # The join keys are hashes and can collide, so block equality must be verified here.
        candidate_pairs = (
            self.candidates()
            .join(left, "id_1")
            .join(right, "id_2")
            .filter("block_1 = block_2")
        )
        score = similarity("name_1", "name_2", evaluate_once=True).alias("score")
        pairs = candidate_pairs.select(
            col("block_1").alias("block"), "name_1", "name_2", score
        )
        return pairs.filter(col("score") >= self.threshold)

    def _met_by_grams(self) -> DataFrame:
        may_be_skewed = self.totals["long_names"] >= 2 * self.tuning.signatures_per_tile
        sides = self._of_sides(
            materialize(self.gram_keys()) if may_be_skewed else self.gram_keys()
        )
        tile_rows = self.tuning.signatures_per_tile
        hot_by_side = [
            (
                self._hot_signatures(side, lambda df: df, tile_rows)
                if may_be_skewed
                else {}
            )
            for side in sides
        ]
        return self._meetings(sides, hot_by_side).filter(
            GramPrefixFilter(self.threshold).can_be_first_kept()
        )

    def _meetings(self, keyed_sides: list[DataFrame], hot: list[HotKeys]) -> DataFrame:
        left, right = (
            _add_column_suffix(df.drop(*self.counts), side).withColumnRenamed(
                f"signature_{side}", "signature"
            )
            for df, side in ((keyed_sides[0], "1"), (keyed_sides[-1], "2"))
        )
        # Prevent a broadcast join: Spark's size estimate does not account for exploding names into keys.
        return tiled_join(
            left.hint("merge"),
            right,
            "signature",
            hot=(hot[0], hot[-1]),
            tile_rows=self.tuning.signatures_per_tile,
        )

    def _of_sides(self, df: DataFrame | None = None) -> list[DataFrame]:
        """Filter `names`, or a DataFrame derived from it, to the rows present on each side of the join."""
        return [
            (self.names if df is None else df).filter(col(count_col) > 0)
            for count_col in self.counts
        ]

    def _outlines(self, names: DataFrame) -> DataFrame:
        """Return the numeric features (length and letter bitmask) that represent each name in the join."""
        length = F.length("name").alias("size")
        bitmask = letter_bitmask("name").alias("letters")
        features = names.select("id", "block", *self.counts, length, bitmask)
        return features.select("*", "letters.*").drop("letters")

    def _kept(self) -> Column:
        classes_by_block = {
            block: self._kept_classes(block) for block in self.large_blocks[0]
        }
        num_classes_expr = lit(1)
        for num_classes in sorted(set(classes_by_block.values()) - {1}):
            blocks = [
                block
                for block in classes_by_block
                if classes_by_block[block] == num_classes
            ]
            num_classes_expr = when(col("block").isin(blocks), num_classes).otherwise(
                num_classes_expr
            )
        return num_classes_expr

    def _kept_classes(self, block) -> int:
        """Return the number of character classes to keep in the signatures for `block`.

        Comparisons grow with the product of the side sizes and signatures with their sum, so this uses their ratio.
        """
        left_size = self.large_blocks[0].get(block, 0)
        right_size = self.large_blocks[-1].get(block, 0)
        load_factor = (
            2
            * left_size
            * right_size
            / (left_size + right_size)
            / self.tuning.crowded_block
        )
        return (
            1
            if load_factor < 1
            else 2 + int(math.log(load_factor, self.tuning.growth_per_class))
        )

    def _hot_signatures(
        self, df: DataFrame, key_fn: Callable[[DataFrame], DataFrame], tile_rows: int
    ) -> HotKeys:
        fraction = min(1.0, _PROBES_PER_TILE / tile_rows)
        sample_counts = hot_keys(
            key_fn(df.sample(fraction, seed=0)),
            "signature",
            math.ceil(tile_rows * fraction),
        )
        return {
            signature: math.ceil(count / fraction)
            for signature, count in sample_counts.items()
        }


def _with_block_signature(df: DataFrame, key: str) -> DataFrame:
    return df.withColumn("signature", xxhash64("block", key)).drop("block", key)


def _add_column_suffix(df: DataFrame, suffix: str) -> DataFrame:
    return df.toDF(*(f"{column}_{suffix}" for column in df.columns))


def _name_key(name_col: str) -> Column:
    return struct("block", col(name_col).alias("name"))
