"""Test that pair counts derived from group sizes match full pair enumeration. All employee data is synthetic."""

import itertools
import random
from collections import Counter
from datetime import datetime, timedelta

import pytest

from staffweave.operators.dominance import count_dominated_pairs
from staffweave.plans.match_counts import count_same_month_matches
from staffweave.plans.matching import find_same_month_matches
from staffweave.rules import Rules
from tests.support import table

PEOPLE_SCHEMA = (
    "employee_id string, first_name string, last_name string, hire_date timestamp_ntz"
)


def test_dominated_pair_count_matches_brute_force_with_ties(spark):
    rng = random.Random(1)
    xs = [0, 1, 2, 5, 2**40, 2**63 - 1]
    rows = [
        (rng.randrange(3), rng.random() < 0.5, rng.choice(xs), rng.choice("abcdé"))
        for _ in range(300)
    ]
    pairs = itertools.product(
        (row for row in rows if row[1]), (row for row in rows if not row[1])
    )
    expected = Counter(
        upper[0]
        for upper, lower in pairs
        if upper[0] == lower[0] and upper[2] > lower[2] and upper[3] > lower[3]
    )
    counts_df = count_dominated_pairs(
        table(spark, "key int, is_upper boolean, x long, y string", rows)
    )
    assert dict(counts_df.collect()) == expected


@pytest.mark.parametrize("window", [30, 29, 1, 0])
def test_match_count_equals_enumerated_pairs_at_window_boundaries(spark, window):
    rng = random.Random(window)
    names = [
        ("Ann", "Lee"),
        ("ANN", "LEE"),
        ("Anne", "Lee"),
        ("Anna", "Lee"),
        ("Bo", None),
        (None, None),
    ]

    def generate_hire_date() -> datetime:
        day = datetime(rng.choice([1969, 2021]), 3, rng.choice([1, 2, 3, 14, 30, 31]))
        return day + timedelta(
            hours=rng.choice([0, 0, 2, 23]), microseconds=rng.randrange(2)
        )

    people = [(f"GT-{i}", *rng.choice(names), generate_hire_date()) for i in range(400)]
    people += [
        (None, "Ann", "Lee", datetime(2021, 3, 31, 5)),
        ("AC-1", "Ann", "Lee", None),
    ]
    people_df = table(spark, PEOPLE_SCHEMA, people)
    rules = Rules(match_window_days=window)
    assert (
        count_same_month_matches(people_df, rules)
        == find_same_month_matches(people_df, rules).count()
    )


def test_match_count_scales_to_100k_similar_names_without_enumerating_pairs(spark):
    half = 50_000
    similar_names_df = spark.range(2 * half).selectExpr(
        "format_string('GT-%06d', id) AS employee_id",
        "'Ann' AS first_name",
        "if(id % 3 = 0, 'Lee', 'Leek') AS last_name",
        "TIMESTAMP_NTZ '2021-03-01' + make_dt_interval(int(id % 2 * 30), 0, 0, id / 2) AS hire_date",
    )
    # Odd IDs are hired 30 days after even IDs, and the time of day increases with the ID. An odd/even pair
    # exceeds the window and is excluded if and only if the odd ID is the larger one.
    assert (
        count_same_month_matches(similar_names_df)
        == half * (2 * half - 1) - half * (half + 1) // 2
    )


def test_match_count_is_zero_for_empty_input(spark):
    assert count_same_month_matches(table(spark, PEOPLE_SCHEMA, [])) == 0
