"""Tests that skew-aware operators match their plain equivalents and distribute hot keys across partitions."""

import random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    floor,
    input_file_name,
    lag,
    lead,
    spark_partition_id,
    zeroifnull,
)

from staffweave.operators import skew
from staffweave.operators.checks import Checks
from staffweave.operators.pick import first_per_key, last_per_key
from staffweave.operators.quantiles import exact_quantiles, value_counts
from staffweave.operators.sequences import (
    with_window_measures,
    lead_value,
    max_before,
    numbered,
    lag_value,
    slice_skewed_keys,
    sum_before,
)
from staffweave.operators.skew import hot_keys, lookup, salted_lookup, tiled_join
from staffweave.plans import identities, matching, org
from staffweave.session import session_settings
from tests.support import (
    assert_same_rows,
    get_executed_plan,
    collect_sorted_rows,
    table,
)

STATIC_SHUFFLE_CONF = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def test_detects_hot_keys_with_approximate_counts(spark):
    df = spark.range(90_000).selectExpr("if(id % 3 = 0, -1, id) AS key")
    assert hot_keys(df, "key", 5_000) == {-1: pytest.approx(30_000, rel=0.2)}


def test_hot_key_limit_scales_with_shuffle_partitions(spark):
    df = spark.range(0, 12_000, 1, 1).selectExpr("id % 6000 AS key")
    assert len(hot_keys(df, "key", 2)) == 5_000
    with session_settings(spark, {"spark.sql.shuffle.partitions": "1500"}):
        assert len(hot_keys(df, "key", 2)) == 6_000


def test_lookup_is_null_safe(spark):
    df = table(spark, "key string, n int", [("a", 1), (None, 2), ("b", 3), ("", 4)])
    joined_df = lookup(
        df,
        table(spark, "key string, label string", [("a", "A"), (None, "none")]),
        "key",
    )
    assert collect_sorted_rows(joined_df, "n", "label") == [
        (1, "A"),
        (2, "none"),
        (3, None),
        (4, None),
    ]


def test_lookup_against_aggregate_allows_aqe_skew_join(spark):
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.shuffle.partitions": "50",
    }
    with session_settings(spark, skew_join_conf):
        df = spark.range(0, 60_000, 1, 8).selectExpr(
            "id", "if(id % 3 = 0, 'hot', string(id)) AS key"
        )
        assert "skew=true" in get_executed_plan(
            lookup(df, df.groupBy("key").count(), "key")
        )


@pytest.mark.parametrize("how", ["left", "inner", "left_anti"])
def test_salted_lookup_equals_plain_lookup(spark, how):
    keys = ("hot", None, "unmatched", "cold")
    df = table(
        spark, "key string, n int", [(key, n) for key in keys for n in range(40)]
    )
    labels_df = table(
        spark, "key string, label int", [("hot", 1), (None, 2), ("cold", 3)]
    )
    salted_df = salted_lookup(
        df, labels_df, "key", how, hot={"hot": 40, None: 40, "unmatched": 40}
    )
    assert collect_sorted_rows(salted_df) == collect_sorted_rows(
        lookup(df, labels_df, "key", how)
    )


def test_salting_distributes_hot_null_key(spark):
    shuffle_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with session_settings(spark, shuffle_conf):
        df = spark.range(90_000).selectExpr("id", "if(id % 2 = 0, NULL, id) AS key")
        joined_df = salted_lookup(
            df, df.groupBy("key").agg(F.count("*").alias("size")), "key", "inner"
        )
        assert (
            max(n for _, n in joined_df.groupBy(spark_partition_id()).count().collect())
            < 0.4 * 90_000
        )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_tiled_join_equals_plain_join(spark, how):
    sizes = {
        "both": (23, 17),
        "left": (30, 1),
        "right": (2, 6),
        "unmatched": (12, 0),
        "orphan": (0, 9),
        None: (7, 7),
    }
    left_df, right_df = (
        table(
            spark,
            f"key string, {side} int",
            [(key, n) for key, size in sizes.items() for n in range(size[i])],
        )
        for i, side in enumerate(("l", "r"))
    )
    tiled_df = tiled_join(left_df, right_df, "key", how, tile_rows=2)
    assert tiled_df.columns == ["key", "l", "r"]
    assert collect_sorted_rows(tiled_df) == collect_sorted_rows(
        left_df.join(right_df, "key", how)
    )


def test_tiled_join_distributes_hot_key_across_partitions(spark):
    left_df, right_df = (
        table(spark, f"key string, {side} int", [("hot", n) for n in range(200)])
        for side in ("l", "r")
    )
    pairs_df = tiled_join(left_df, right_df, "key", tile_rows=40)
    partition_sizes = [
        n for _, n in pairs_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 200 * 200
    assert max(partition_sizes) < sum(partition_sizes) / 4


@pytest.mark.parametrize("counted", [False, True])
def test_first_and_last_per_key_return_whole_rows_and_sort_nulls_first(spark, counted):
    rows = [("k", 2, 1, None), ("k", None, 2, "x"), (None, 1, 3, "y")]
    df = table(spark, "key string, day int, n int, `a.b` string", rows)
    aggs = {"size": F.count("*")} if counted else {}
    columns = ("key", "n", "`a.b`")
    assert collect_sorted_rows(
        first_per_key(df, "key", ["day", "n"], **aggs), *columns
    ) == [(None, 3, "y"), ("k", 2, "x")]
    assert collect_sorted_rows(
        last_per_key(df, "key", ["day", "n"], **aggs), *columns
    ) == [(None, 3, "y"), ("k", 1, None)]


def test_sliced_window_measures_equal_plain_window(spark):
    rng = random.Random(1)
    lengths = {"long": 200, "longer": 300, "short": 5, "single": 1}
    df = table(
        spark,
        "key string, at int, value int",
        [
            (key, pos, rng.choice([None, *range(9)]))
            for key, length in lengths.items()
            for pos in rng.sample(range(900), length)
        ],
    )
    slices = slice_skewed_keys(df, "key", floor(col("at") / 7), min_rows=50)
    measures = {
        "a": lag_value("value"),
        "b": lead_value("value"),
        "c": sum_before("value"),
        "d": max_before("value"),
    }
    key_window = Window.partitionBy("key").orderBy("at")
    preceding_window = key_window.rowsBetween(Window.unboundedPreceding, -1)
    expected_cols = (
        lag("value").over(key_window),
        lead("value").over(key_window),
        zeroifnull(F.sum("value").over(preceding_window)),
    )
    expected = collect_sorted_rows(
        df.select("*", *expected_cols, F.max("value").over(preceding_window))
    )
    assert slices is not None
    assert (
        collect_sorted_rows(with_window_measures(df, "key", "at", slices, **measures))
        == expected
    )
    assert (
        collect_sorted_rows(with_window_measures(df, "key", "at", None, **measures))
        == expected
    )


def test_exact_quantiles_equal_numpy(spark):
    rng = random.Random(2)
    groups = {
        "wide": [
            rng.lognormvariate(10, 3) * rng.choice([1, 1, -1]) for _ in range(500)
        ],
        "narrow": [50_000 + rng.randrange(200) / 100 for _ in range(400)],
        "ties": [0.0] * 7 + [5.0] * 3,
        "one": [42.0],
    }
    rows = [(group, value) for group, values in groups.items() for value in values] + [
        (None, 1.0),
        ("one", None),
    ]
    probabilities = {"least": 0.0, "q1": 0.25, "q3": 0.75, "most": 1.0}
    quantiles_df = exact_quantiles(
        value_counts(table(spark, "g string, v double", rows), "g", "v"),
        "g",
        "v",
        probabilities,
    )
    levels = list(probabilities.values())
    expected = [
        (group, len(values), *np.quantile(values, levels).tolist())
        for group, values in groups.items()
    ]
    assert_same_rows(quantiles_df.collect(), expected)


@pytest.fixture
def largest_shares(monkeypatch) -> list[float]:
    """Record the fraction of rows in the largest partition for each large salted lookup in the test."""

    def lookup_spy(*args):
        joined_df = lookup(*args)
        partition_sizes = [
            size
            for _, size in joined_df.groupBy(spark_partition_id()).count().collect()
        ]
        if sum(partition_sizes) > 30_000:
            shares.append(max(partition_sizes) / sum(partition_sizes))
        return joined_df

    shares = []
    monkeypatch.setattr(skew, "lookup", lookup_spy)
    return shares


def test_review_joins_distribute_hot_record_on_either_side(spark, largest_shares):
    reviews_df = spark.range(1, 60_001).selectExpr(
        *(
            "id AS review_id",
            "if(id % 2 = 0, 0, id) AS hris_row_no",
            "if(id % 2 = 1, 0, id) AS acquired_row_no",
        ),
        *("true AS same_person", "timestamp_ntz'2025-10-01' AS reviewed_at"),
    )
    parent_df, acquired_df = (
        spark.range(60_001).selectExpr(
            *(
                "id AS row_no",
                f"'{source}' AS source_system",
                f"'{source}' || id AS employee_id",
            ),
            *("string(id) AS first_name", "string(NULL) AS last_name"),
        )
        for source in ("gt_hris", "ac_hris")
    )
    with session_settings(spark, STATIC_SHUFFLE_CONF):
        joined_df = matching.with_both_records(reviews_df, parent_df, acquired_df)
        assert (
            joined_df.filter(
                "one.name = hris_row_no AND two.name = acquired_row_no"
            ).count()
            == 60_000
        )
        persons_df = identities.resolve_confirmed_persons(
            reviews_df, parent_df.union(acquired_df)
        )
        assert collect_sorted_rows(persons_df.groupBy("person_ids").count()) == [
            (1, 60_000),
            (30_001, 60_002),
        ]
    assert len(largest_shares) >= 4 and max(largest_shares) < 0.42


def test_hot_manager_id_is_distributed_without_broadcast_or_aqe(spark, largest_shares):
    manager_expr = "CASE WHEN id = 1 THEN 0 WHEN id BETWEEN 2 AND 60000 THEN 1 WHEN id > 60000 THEN id - 50000 END"
    roster_df = spark.range(100_000).selectExpr(
        "string(id) AS employee_id", f"string({manager_expr}) AS manager_id"
    )
    golden_df = roster_df.filter("employee_id != '1'")
    with session_settings(spark, STATIC_SHUFFLE_CONF):
        assert collect_sorted_rows(
            org.reporting_lines(roster_df).groupBy("status", "top_id").count()
        ) == [("complete", "0", 100_000)]
        assert (
            org.proposed_managers(golden_df, roster_df)
            .filter("proposed_manager_id = '0'")
            .count()
            == 59_999
        )
        assert (
            Checks(golden_df)
            .foreign_key("manager_id", "employee_id")
            .violations("employee_id")
            .count()
            == 59_999
        )
    assert len(largest_shares) >= 4 and max(largest_shares) < 0.42


def test_global_row_numbering_stays_distributed_when_most_rows_tie(spark):
    values = [None, *random.Random(1).sample(range(1000), 500), *[7] * 1500]
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        numbered_df = numbered(
            table(spark, "value int", zip(values)).repartition(8),
            "place",
            desc("value"),
        )
    assert collect_sorted_rows(numbered_df, "place", "value") == list(
        enumerate([*sorted(values[1:], reverse=True), None])
    )
    assert (
        max(
            count
            for _, count in numbered_df.groupBy(input_file_name()).count().collect()
        )
        < 1000
    )
    assert numbered(table(spark, "value int", []), "place", "value").collect() == []
