"""Build a generalized suffix array by distributed prefix doubling, and use it to find repeated substrings.

Each suffix is a row with an orderable `sequence`, an `offset` into it and the sequence's `length`. A suffix's `rank` is
the number of suffixes that sort before it, and `ties` is the number that share that rank. Each round sorts tied
suffixes by the rank of the suffix after the prefix compared so far (Manber and Myers, 1993), which doubles the prefix
length. Since ranks are positions in the final array (Larsson and Sadakane, 2007), a sequence can be dropped once it is
fully compared: a sequence of n symbols takes part in log2(n) rounds, regardless of the longest sequence's length.
"""

from dataclasses import dataclass
from typing import Self

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    expr,
    lead,
    lit,
    nvl2,
    row_number,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from staffweave.llm.corpus import rows_per_task
from staffweave.operators.rows import union_all
from staffweave.session import register_pickle_by_value
from staffweave.storage import materialize, materialize_with_metrics

register_pickle_by_value(__name__)

# Approximate maximum number of suffixes sorted or scanned in one slice.
SLICE_ROWS = 100_000

_SUFFIX_COLUMNS = ["sequence", "offset", "length"]
_LEVELS_PER_PROBE = 5
_SLICES_PER_MERGE = 1024


@dataclass(frozen=True)
class SuffixArray:
    """`levels[k]` ranks suffixes by their first 2**k symbols, for sequences of at least 2**(k - 1) symbols."""

    levels: list[DataFrame]
    size: int
    slice_rows: int

    @classmethod
    def build(cls, suffixes: DataFrame, slice_rows: int = SLICE_ROWS) -> Self:
        """Sort all suffixes, given their `rank` and `ties` by the first symbol. Every round is materialized."""
        level, input_metrics = materialize_with_metrics(
            suffixes, size=count("*"), longest=F.max("length"), ties=F.max("ties")
        )
        levels = [level]
        level_metrics = input_metrics
        max_group_rows = rows_per_task(
            suffixes.sparkSession, input_metrics["size"], slice_rows
        )
        while (prefix_length := 2 ** (len(levels) - 1)) < (
            input_metrics["longest"] or 0
        ):
            rank_pairs = _with_rank_at_offset(
                level.filter(col("length") >= prefix_length), prefix_length
            )
            refined = (
                _refine_ranks_in_slices(rank_pairs, max_group_rows)
                if level_metrics["ties"] > max_group_rows
                else _refine_ranks(rank_pairs)
            )
            level, level_metrics = materialize_with_metrics(refined, ties=F.max("ties"))
            levels.append(level)
        return cls(levels, input_metrics["size"], slice_rows)

    def ranks(self) -> DataFrame:
        """Return the final `rank` of every suffix. Only identical suffixes share a rank."""
        finished = [
            level.filter(col("length") < 2**k)
            for k, level in enumerate(self.levels[:-1])
        ]
        return union_all(
            level.select(*_SUFFIX_COLUMNS, "rank")
            for level in (*finished, self.levels[-1])
        )

    def common_prefixes(self) -> DataFrame:
        """Return the LCP array: the `rank`, first occurrence (`place`) and `lcp` of each distinct suffix.

        `lcp` is the length of the longest common prefix with the preceding suffix in sort order. Equal ranks at level k
        mean 2**k equal symbols, so adjacent suffixes are compared in long strides first, then in strides 32 times
        shorter from the first mismatch.
        """
        first_occurrence = F.min(struct(*_SUFFIX_COLUMNS)).alias("place")
        distinct = materialize(
            self.ranks().groupBy("rank").agg(first_occurrence, count("*").alias("ties"))
        )
        pairs = distinct.join(
            distinct.selectExpr("rank + ties AS rank", "place AS before"),
            "rank",
            "left",
        )
        pairs = pairs.selectExpr("rank", "place", "before", "0 AS lcp")
        for k in reversed(range(0, len(self.levels), _LEVELS_PER_PROBE)):
            pairs = _extend_lcp(pairs, self.levels[k], stride=2**k)
        return pairs.drop("before")

    def longest_earlier_matches(self) -> DataFrame:
        """Return the input rows with `match`: the length of the suffix's longest prefix that also starts earlier.

        This is the longest previous factor (LPF) array. Suffixes with a common prefix form an LCP interval. Intervals
        are merged bottom-up, and each propagates only its earliest suffix; the others get the interval's LCP as their
        `match`. Slices of the array are processed in parallel, and the few intervals still open at slice boundaries
        carry over to a round with wider slices.
        """
        position_window = Window.partitionBy("slice").orderBy("place")
        unresolved = self.common_prefixes()
        slice_width = self.slice_rows
        resolved = []
        while True:
            is_last_round = slice_width >= self.size
            sliced = unresolved.selectExpr(
                "rank",
                "place",
                "lcp",
                f"rank div {slice_width} AS slice",
                "int(NULL) AS match",
            )
            sliced = sliced.withColumns(
                {
                    "turn": row_number().over(position_window),
                    "is_whole": lit(is_last_round),
                }
            )
            merged = materialize(
                sliced.groupBy("slice").applyInArrow(
                    _merge_lcp_intervals, sliced.schema
                )
            )
            resolved.append(
                merged.filter("match IS NOT NULL").select(
                    "place.sequence", "place.offset", "match"
                )
            )
            if is_last_round:
                break
            unresolved = merged.filter("match IS NULL")
            slice_width = slice_width * _SLICES_PER_MERGE
        matched = self.levels[0].join(
            union_all(resolved), ["sequence", "offset"], "left"
        )
        return matched.withColumn("match", expr("coalesce(match, length - offset)"))


def _with_rank_at_offset(level: DataFrame, distance: int) -> DataFrame:
    """Add the rank and ties of the suffix `distance` symbols ahead. The end of a sequence sorts before every symbol."""
    sequence_window = Window.partitionBy("sequence").orderBy("offset")
    return level.withColumns(
        {
            "next": lead("rank", distance, -1).over(sequence_window),
            "next_ties": lead("ties", distance).over(sequence_window),
        }
    )


def _refine_ranks(rank_pairs: DataFrame) -> DataFrame:
    rank = col("rank") + F.rank().over(Window.partitionBy("rank").orderBy("next")) - 1
    return rank_pairs.select(
        *_SUFFIX_COLUMNS,
        rank.alias("rank"),
        count("*").over(Window.partitionBy("rank", "next")).alias("ties"),
    )


def _refine_ranks_in_slices(rank_pairs: DataFrame, slice_rows: int) -> DataFrame:
    """Compute the same ranks as `_refine_ranks`, splitting skewed groups into separately sorted ranges of `next`.

    A range of `slice_rows` ranks holds about that many suffixes, unless it ends in a large group. That group gets its
    own slice, in which all rows tie, so it can be salted across `shares` buckets.
    """
    is_large = col("ties") > slice_rows
    is_tied_slice = is_large & (
        col("next_ties").isNull() | (col("next_ties") > slice_rows)
    )
    slice_start = (
        when(is_tied_slice, col("next"))
        .when(is_large, col("next") - col("next") % slice_rows)
        .otherwise(0)
    )
    sliced = rank_pairs.withColumns(
        {
            "slice": slice_start,
            "shares": when(is_tied_slice, ceil(col("ties") / slice_rows)),
        }
    )

    preceding_window = (
        Window.partitionBy("rank")
        .orderBy("slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    slice_counts = (
        sliced.filter(is_large)
        .groupBy("rank", "slice", "shares")
        .count()
        .withColumn("before", F.sum("count").over(preceding_window))
        .selectExpr(
            "rank",
            "slice",
            "count",
            "before",
            "explode(sequence(0, coalesce(shares, 1) - 1)) AS share",
        )
    )
    partition_keys = ["rank", "slice", "share"]
    salted = sliced.withColumn(
        "share", expr("pmod(xxhash64(sequence, offset), coalesce(shares, 1))")
    )
    rank = (
        col("rank")
        + zeroifnull("before")
        + F.rank().over(Window.partitionBy(*partition_keys).orderBy("next"))
        - 1
    )
    ties = nvl2(
        "shares", "count", count("*").over(Window.partitionBy(*partition_keys, "next"))
    )
    return salted.join(slice_counts, partition_keys, "left").select(
        *_SUFFIX_COLUMNS, rank.alias("rank"), ties.alias("ties")
    )


def _extend_lcp(pairs: DataFrame, level: DataFrame, stride: int) -> DataFrame:
    """Extend each `lcp` by whole strides for as long as the ranks of both suffixes match.

    Ranks that are one stride apart are collected into short chunks (the `ladder` column). Chunks overlap by half, so a
    probe from any offset reads only one of them, regardless of the sequence length.
    """
    probe_length = 2**_LEVELS_PER_PROBE
    chunk_index = f"offset div {stride * probe_length}"
    chunk_entries = level.filter(f"offset <= length - {stride}").selectExpr(
        "*",
        f"offset % {stride} AS foot",
        f"explode(sequence(greatest({chunk_index} - 1, 0), {chunk_index})) AS height",
    )
    ranks_by_offset = sort_array(collect_list(struct("offset", "rank")))["rank"]
    chunks = chunk_entries.groupBy("sequence", "foot", "height").agg(
        ranks_by_offset.alias("ladder")
    )
    for side in ("place", "before"):
        start = f"({side}.offset + lcp)"
        join_condition = f"{side}.sequence = sequence AND {start} % {stride} = foot AND {start} div {stride * probe_length} = height"
        probed_ranks = expr(
            f"slice(ladder, int({start} div {stride} % {probe_length}) + 1, {probe_length})"
        )
        pairs = (
            pairs.join(chunks, expr(join_condition), "left")
            .withColumn(f"{side}_rungs", probed_ranks)
            .drop(*chunks.columns)
        )
    rank_matches = "zip_with(place_rungs, before_rungs, (one, other) -> one <=> other)"
    matching_strides = (
        f"coalesce(array_position(array_append({rank_matches}, false), false) - 1, 0)"
    )
    return pairs.selectExpr(
        "rank", "place", "before", f"int(lcp + {stride} * {matching_strides}) AS lcp"
    )


def _merge_lcp_intervals(rows: pa.Table) -> pa.Table:
    """Merge adjacent suffixes whose LCP is a local maximum, setting `match` on the one that occurs later."""
    rows = rows.sort_by("rank")
    lcp = rows["lcp"].to_pylist()
    position_order = rows["turn"].to_pylist()
    match = [None] * len(rows)
    stack = []

    def close_intervals(min_lcp: int) -> None:
        while len(stack) > 1 and lcp[stack[-1]] >= max(min_lcp, lcp[stack[-2]]):
            right, left = stack.pop(), stack.pop()
            earlier, later = (
                (left, right)
                if position_order[left] < position_order[right]
                else (right, left)
            )
            match[later], lcp[earlier] = lcp[right], lcp[left]
            stack.append(earlier)

    for row in range(len(rows)):
        close_intervals(lcp[row])
        stack.append(row)
    if rows["is_whole"][0].as_py():
        close_intervals(0)
        match[stack[0]] = 0
    updated_columns = {
        "lcp": pa.array(lcp, pa.int32()),
        "match": pa.array(match, pa.int32()),
    }
    return pa.table(
        {name: updated_columns.get(name, rows[name]) for name in rows.column_names}
    )
