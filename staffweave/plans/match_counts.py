"""Count the pairs `find_same_month_matches` would return from equivalence class sizes, without enumerating them.

A class groups employees with the same name and hire day, so a name has at most 31 classes per month. Two classes with
similar names contribute the product of their sizes if their hire days are within the match window.

Individual records only matter at the window boundary. The day difference between two hires is measured from the
smaller id to the larger and rounded down. A pair that exceeds the window by a fraction of a day therefore matches
if and only if the later hire has the smaller id. `count_dominated_pairs` counts those pairs.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    lit,
    lower,
    stack,
    struct,
    when,
    zeroifnull,
)

from staffweave.functions.dates import (
    MICROSECONDS_PER_DAY,
    day_number,
    month_number,
    time_of_day,
)
from staffweave.functions.ids import id_sort_keys
from staffweave.functions.names import display_name
from staffweave.operators.dominance import count_dominated_pairs
from staffweave.operators.name_join import find_similar_names
from staffweave.operators.skew import tiled_join
from staffweave.rules import DEFAULT_RULES, Rules
from staffweave.storage import (
    materialize,
    materialize_with_metrics,
    scoped_intermediates,
)


def count_same_month_matches(employees: DataFrame, rules: Rules = DEFAULT_RULES) -> int:
    """Return the row count of `find_same_month_matches`. Cost scales with employees and distinct name pairs."""
    window_days = rules.match_window_days
    with scoped_intermediates():
        hires = materialize(
            employees.select(
                month_number("hire_date").alias("block"),
                lower(display_name()).alias("name"),
                day_number("hire_date").alias("day"),
                time_of_day("hire_date").alias("time"),
                "employee_id",
            )
        )
        pairs_in_window = (
            when(
                col("earlier.class") == col("later.class"),
                expr("later.size * (later.size - 1) DIV 2"),
            )
            .when(
                expr("days = 0 AND earlier.class > later.class")
                | (col("days") > window_days),
                0,
            )
            .otherwise(expr("earlier.size * later.size"))
        )
        is_at_boundary = expr(
            f"days = {window_days} AND later.last_time > earlier.first_time"
            f" OR days = {window_days + 1} AND earlier.last_time > later.first_time"
        )
        class_pairs, metrics = materialize_with_metrics(
            _find_class_pairs(hires, rules).withColumn("is_at_edge", is_at_boundary),
            pairs=zeroifnull(F.sum(pairs_in_window)),
            at_edge=count_if("is_at_edge"),
        )
        if not metrics["at_edge"]:
            return metrics["pairs"]
        return metrics["pairs"] + _boundary_correction(
            class_pairs.filter("is_at_edge"), hires, window_days
        )


def _find_class_pairs(hires: DataFrame, rules: Rules) -> DataFrame:
    """Pair similarly named `earlier` and `later` classes, with the gap in `days`. Same-day pairs appear in both orders."""
    classes = hires.groupBy("block", "name", "day").agg(
        struct(
            struct("block", "name", "day").alias("class"),
            count("*").alias("size"),
            F.min("time").alias("first_time"),
            F.max("time").alias("last_time"),
        ).alias("summary")
    )
    symmetric_pairs = "inline(array_distinct(array(struct(name_1, name_2), struct(name_2 AS name_1, name_1 AS name_2))))"
    return (
        find_similar_names(hires, threshold=rules.match_threshold)
        .selectExpr("block", symmetric_pairs)
        .join(
            classes.selectExpr("block", "name AS name_1", "summary AS earlier"),
            ["block", "name_1"],
        )
        .join(
            classes.selectExpr("block", "name AS name_2", "summary AS later"),
            ["block", "name_2"],
        )
        .selectExpr("earlier", "later", "later.class.day - earlier.class.day AS days")
        .filter(col("days").between(0, rules.match_window_days + 1))
    )


def _boundary_correction(
    boundary_pairs: DataFrame, hires: DataFrame, window_days: int
) -> int:
    """Count the matching pairs one day past the window, minus the non-matching pairs on its last day."""
    exceeds_window = col("days") > window_days
    key = struct(
        exceeds_window.alias("is_beyond"),
        col("earlier.class").alias("one"),
        col("later.class").alias("two"),
    )
    pair_sides = stack(
        lit(2),
        col("earlier.class"),
        exceeds_window,
        col("later.class"),
        ~exceeds_window,
    )
    members = hires.select(
        struct("block", "name", "day"), "time", struct(*id_sort_keys())
    ).toDF("class", "x", "y")
    points = materialize(
        tiled_join(
            boundary_pairs.select(key, pair_sides).toDF("key", "class", "is_upper"),
            members,
            "class",
        )
    )
    counts = count_dominated_pairs(points, MICROSECONDS_PER_DAY.bit_length())
    return counts.selectExpr(
        "coalesce(sum(if(key.is_beyond, pairs, -pairs)), 0)"
    ).first()[0]
