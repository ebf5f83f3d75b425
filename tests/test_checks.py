from collections import Counter
from datetime import datetime

import pytest

from staffweave.operators.checks import Checks, QualityGateError, enforce_gate
from tests.support import collect_sorted_rows, table

SCHEMA = "n int, id string, boss string, kind string, pay double, hired string"
ROWS = [
    (1, "a1", None, "x", 10.0, "2020-01-01"),
    (2, "a1", "a1", None, 20.0, "12/31/2020"),
    (3, None, "zz", "q", 20.5, "someday"),
    (4, None, "zz", "x", None, None),
    (5, "b2\n", "a1", "y", 9.0, "2021-01-01"),
    (6, "c3", "c3", "y", 15.0, "2020-06-01"),
]


def build_check_chain(df) -> Checks:
    return (
        Checks(df)
        .unique("id")
        .not_null("id")
        .not_null("n")
        .in_set("kind", {"x", "y"})
        .matches("id", "[a-z][0-9]|never")
        .in_range("pay", 10, 20)
        .date_in_range("hired", datetime(2020, 1, 1), datetime(2020, 12, 31))
        .foreign_key("boss", "id")
    )


@pytest.fixture(scope="module")
def checks(spark) -> Checks:
    return build_check_chain(table(spark, SCHEMA, ROWS))


def test_report_lists_checks_in_order(checks):
    assert [tuple(row) for row in checks.report().drop("description").collect()] == [
        ("unique:id", 6, 2, 4, 33.33, "FAIL"),
        ("not_null:id", 6, 4, 2, 66.67, "FAIL"),
        ("not_null:n", 6, 6, 0, 100.0, "PASS"),
        ("in_set:kind", 6, 5, 1, 83.33, "FAIL"),
        ("regex:id", 6, 3, 3, 50.0, "FAIL"),
        ("range:pay", 6, 4, 2, 66.67, "FAIL"),
        ("date_range:hired", 6, 4, 2, 66.67, "FAIL"),
        ("foreign_key:boss->id", 6, 4, 2, 66.67, "FAIL"),
    ]


def test_violations_match_report_failure_counts(checks):
    violations = collect_sorted_rows(checks.violations("n"))
    failure_counts = dict(
        collect_sorted_rows(checks.report().filter("failed > 0"), "check", "failed")
    )
    assert Counter(check for check, _, _ in violations) == failure_counts
    assert {
        ("unique:id", 3, None),
        ("range:pay", 3, "20.5"),
        ("foreign_key:boss->id", 4, "zz"),
    } <= set(violations)


def test_duplicate_keys_in_reference_table_do_not_multiply_rows(spark):
    reference_df = table(spark, "code string", [("a1",), ("a1",), (None,)])
    report = (
        Checks(table(spark, SCHEMA, ROWS))
        .foreign_key("boss", "code", reference_df, label="codes")
        .report()
    )
    assert collect_sorted_rows(report, "check", "total", "failed") == [
        ("foreign_key:boss->codes", 6, 3)
    ]


def test_empty_table_passes_all_checks(spark):
    assert (
        collect_sorted_rows(
            build_check_chain(table(spark, SCHEMA, [])).report(),
            "total",
            "pass_rate",
            "status",
        )
        == [(0, 100.0, "PASS")] * 8
    )


def test_quality_gate_raises_only_above_failure_limit(spark):
    report = (
        Checks(table(spark, SCHEMA, ROWS))
        .not_null("id")
        .not_null("n")
        .not_null("pay")
        .report()
    )
    assert enforce_gate(report, 2) == ["not_null:id", "not_null:pay"]
    with pytest.raises(QualityGateError, match="2 checks failed where 1 may"):
        enforce_gate(report, 1)
