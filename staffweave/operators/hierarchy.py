"""Traversal of parent-child hierarchies of any depth, including those with missing parents or cycles."""

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, expr, floor, lit

from staffweave.operators.sequences import (
    LONG_SEQUENCE_ROWS,
    with_window_measures,
    max_before,
)
from staffweave.operators.skew import HOT_ROWS, HotKeys, hot_keys, salted_lookup
from staffweave.storage import materialize, materialize_with_metrics


class Hierarchy:
    """An adjacency list with a unique, non-null `node` and its `parent`. A null or unknown parent marks a root.

    Traversal uses pointer jumping: iteration k finds each node's ancestor 2^k steps up, so depth d takes log d joins
    and the transitive closure is never built. Only non-leaf nodes take part. The input is read several times, so it
    should be materialized. Each root's `label` column is propagated to its descendants.
    """

    def __init__(self, edges: DataFrame, label: str = "parent"):
        self._links = edges
        self._label = label

    def tops(self) -> DataFrame:
        """Return the input rows with `top`, `top_label`, `depth` and `in_cycle` added.

        `top` is the node's root and `depth` is the distance to it. If the path leads into a cycle, `top` is the
        cycle's smallest node, and `depth` and `top_label` are null.
        """
        parents = self._jumps[-1].selectExpr(
            "node AS parent", "ahead", "ahead_label", "steps", "cycle"
        )
        resolved = salted_lookup(self._links, parents, "parent", hot=self._hot_parents)
        return resolved.join(
            self._cycles.select("node", "position"), "node", "left"
        ).selectExpr(
            *self._links.columns,
            "coalesce(cycle, ahead, node) AS top",
            f"CASE WHEN cycle IS NULL THEN if(ahead IS NULL, {self._label}, ahead_label) END AS top_label",
            "CASE WHEN cycle IS NULL THEN coalesce(steps + 1, 0) END AS depth",
            "position IS NOT NULL AS in_cycle",
        )

    def totals_below(self, amount_col: str) -> DataFrame:
        """Roll up `children`, `descendants`, `levels` and the summed `amount` for each node that has descendants.

        A node is never its own descendant. A cycle member counts every other node that reaches the cycle once.
        """
        edges = self._links.select(
            "node", "parent", coalesce(amount_col, lit(0.0)).alias("own")
        )
        totals = edges.groupBy(col("parent").alias("node")).agg(
            count_if(col("node") != col("parent")).alias("children"),
            count("*").alias("descendants"),
            lit(1).cast("long").alias("levels"),
            F.sum("own").alias("amount"),
        )
        # In iteration k, each node holds the totals for 2^k levels and propagates them to its ancestor 2^k steps up.
        for k, jumps in enumerate(self._jumps[:-1]):
            ancestors = jumps.filter(f"steps = {2**k} AND cycle IS NULL").select(
                "node", "ahead"
            )
            totals = (
                totals.join(ancestors, "node", "left")
                .selectExpr(
                    f"stack(2, node, children, levels, ahead, 0L, levels + {2**k}) AS (node, children, levels)",
                    "descendants",
                    "amount",
                )
                .filter("node IS NOT NULL")
                .groupBy("node")
                .agg(
                    *(
                        F.sum(name).alias(name)
                        for name in ("children", "descendants", "amount")
                    ),
                    _max_levels(),
                )
            )
        nodes = edges.join(totals, "node", "left").join(self._cycles, "node", "left")
        nodes = materialize(
            nodes.fillna(0, ["children", "descendants", "levels", "amount"])
        )
        columns = ["node", "children", "descendants", "levels", "amount"]
        tree_totals = nodes.filter("cycle IS NULL").select(columns)
        return tree_totals.union(_compute_cycle_totals(nodes).select(columns)).filter(
            "descendants > 0"
        )

    @cached_property
    def _hot_parents(self) -> HotKeys:
        return hot_keys(self._links, "parent")

    @cached_property
    def _jumps(self) -> list[DataFrame]:
        """One jump table per iteration: each node's ancestor (`ahead`), its distance (`steps`) and the path's `lowest` node.

        A path is resolved once it has `ended` or its `cycle` is known. If two consecutive path segments have the same
        minimum node, that node lies on a cycle that the segments fully cover, so it is the cycle's smallest node.
        """
        edges = self._links.selectExpr("node", "parent", f"{self._label} AS label")
        internal_nodes = edges.join(
            edges.selectExpr("parent AS node").distinct(), "node", "left_semi"
        )
        parents = edges.selectExpr(
            "node AS parent", "node AS known", "label AS known_label"
        )
        state = salted_lookup(
            internal_nodes, parents, "parent", hot=self._hot_parents
        ).selectExpr(
            "node",
            "coalesce(known, node) AS ahead",
            "if(known IS NULL, label, known_label) AS ahead_label",
            "if(known IS NULL, 0L, 1L) AS steps",
            "known AS lowest",
            "1L AS steps_to_lowest",
            "known IS NULL AS ended",
            "if(known = node, node, NULL) AS cycle",
        )
        jump_tables = []
        while True:
            state, metrics = materialize_with_metrics(
                state,
                moving=expr("count_if(NOT ended)"),
                open=expr("count_if(NOT ended AND cycle IS NULL)"),
            )
            jump_tables.append(state)
            if not metrics["open"]:
                return jump_tables
            # Converging paths make the join key increasingly skewed. Skip skew detection if few paths remain active.
            hot_ancestors = None if metrics["moving"] >= HOT_ROWS else {}
            ancestors = state.selectExpr("node AS ahead", "struct(*) AS next")
            joined = salted_lookup(
                state.filter("NOT ended"), ancestors, "ahead", hot=hot_ancestors
            )
            state = joined.selectExpr(
                "node",
                "next.ahead",
                "next.ahead_label",
                "steps + next.steps AS steps",
                "least(lowest, next.lowest) AS lowest",
                "if(next.lowest < lowest, steps + next.steps_to_lowest, steps_to_lowest) AS steps_to_lowest",
                "next.ended",
                "coalesce(cycle, next.cycle, if(lowest = next.lowest, lowest, NULL)) AS cycle",
            ).union(state.filter("ended"))

    @cached_property
    def _cycles(self) -> DataFrame:
        """The members of each `cycle`, with the distance to its smallest node as `position` (1 to the cycle length).

        All non-terminating paths have jumped the same distance and landed on their cycle. Such a jump only permutes
        the cycle's members, so the jump targets are exactly those members.
        """
        cyclic_paths = self._jumps[-1].filter("cycle IS NOT NULL")
        members = cyclic_paths.selectExpr("ahead AS node").distinct()
        return cyclic_paths.join(members, "node", "left_semi").selectExpr(
            "node", "cycle", "steps_to_lowest AS position"
        )


def _compute_cycle_totals(nodes: DataFrame) -> DataFrame:
    """Compute totals for cycle members from the subtrees attached to each member."""
    members = nodes.filter("cycle IS NOT NULL").select(
        "node", "cycle", "position", "children", "own"
    )
    subtree_totals = (
        nodes.filter("cycle IS NULL")
        .selectExpr("parent", "descendants + 1", "levels + 1", "amount + own")
        .toDF("node", "descendants", "levels", "amount")
        .groupBy("node")
        .agg(
            F.sum("descendants").alias("descendants"),
            F.sum("amount").alias("amount"),
            _max_levels(),
        )
    )
    # `reach` is the distance from the deepest node in a member's subtree to the cycle's smallest node.
    members = materialize(
        members.join(subtree_totals, "node", "left")
        .fillna(0, ["descendants", "levels", "amount"])
        .withColumn("reach", expr("levels + position"))
    )
    cycle_totals = members.groupBy("cycle").agg(
        count("*").alias("length"),
        expr("sum(descendants + 1) AS everyone"),
        expr("sum(amount + own) AS whole_amount"),
        F.max("reach").alias("longest_reach"),
    )
    slice_id = floor(col("position") / LONG_SEQUENCE_ROWS)
    windowed = with_window_measures(
        members, "cycle", "position", slice_id, reach_from_ahead=max_before("reach")
    )
    # A path that enters the cycle downstream of a member must wrap around past the smallest node to reach it.
    return salted_lookup(
        windowed, cycle_totals, "cycle", hot=hot_keys(members, "cycle")
    ).selectExpr(
        "node",
        "children",
        "everyone - 1 AS descendants",
        "greatest(longest_reach, reach_from_ahead + length) - position AS levels",
        "whole_amount - own AS amount",
    )


def _max_levels() -> Column:
    return F.max("levels").alias("levels")
