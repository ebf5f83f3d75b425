import pytest

from staffweave.operators import dedup
from staffweave.operators.taxonomy import Taxonomy
from tests.support import collect_sorted_rows, table


def test_dedup_by_id_prefers_highest_priority_source_and_merges_provenance_in_order(
    spark,
):
    df = table(
        spark,
        "employee_id string, source_system string, row_no int, source_systems string",
        [
            ("a", "fax", 1, "fax"),
            ("a", "payroll", 2, " payroll ,, benefits"),
            ("a", "gt_hris", 9, "gt_hris,benefits"),
            ("b", "fax", 3, "fax"),
            (None, "payroll", 4, "payroll"),
            (None, "ac_hris", 5, "ac_hris"),
        ],
    )
    columns = ("employee_id", "row_no", "source_systems", "row_count", "dedup_method")
    assert collect_sorted_rows(dedup.dedup_by_id(df), *columns) == [
        (None, 5, "ac_hris", 2, "exact_id"),
        ("a", 9, "gt_hris,benefits,payroll,fax", 3, "exact_id"),
        ("b", 3, "fax", 1, "single_source"),
    ]
    fax_first_df = dedup.dedup_by_id(df, priority=["fax"])
    assert collect_sorted_rows(fax_first_df, "employee_id", "row_no") == [
        (None, 4),
        ("a", 1),
        ("b", 3),
    ]


def test_dedup_by_email_keeps_smallest_id_and_collapses_null_emails(spark):
    df = table(
        spark,
        "employee_id string, email string, source_system string",
        [
            (None, "a@x.org", "benefits"),
            ("GT-1", "a@x.org", "gt_hris"),
            ("AC-2", " A@X.org", "ac_hris"),
            ("GT-3", None, "gt_hris"),
            ("AC-4", None, "ac_hris"),
            ("GT-5", " ", "gt_hris"),
            ("GT-6", "", "gt_hris"),
        ],
    )
    assert collect_sorted_rows(
        dedup.dedup_by_email(df),
        "employee_id",
        "email",
        "source_systems",
        "dedup_method",
    ) == [
        ("AC-2", " A@X.org", "ac_hris,gt_hris,benefits", "email_match"),
        ("AC-4", None, "ac_hris", "single_source"),
        ("GT-5", " ", "gt_hris", "email_match"),
    ]


def test_dedup_by_email_is_noop_without_email_column(spark):
    df = table(spark, "employee_id string", [("a",)])
    assert dedup.dedup_by_email(df) is df


def test_missing_provenance_columns_are_derived(spark):
    columns = ("source_system", "source_systems", "dedup_method")
    provenance_df = dedup.with_provenance(
        table(spark, "source_systems string", [("payroll, benefits",)])
    )
    assert collect_sorted_rows(provenance_df, *columns) == [
        ("payroll", "payroll,benefits", "single_source")
    ]
    assert collect_sorted_rows(dedup.with_provenance(spark.range(1)), *columns) == [
        ("unknown", "unknown", "single_source")
    ]


def test_merge_by_email_fills_nulls_and_keeps_rows_without_email(spark):
    employees = [
        ("AC-1", "A@x", None),
        ("GT-2", "a@x ", 5),
        (None, "a@x", 7),
        ("GT-3", None, 1),
        ("GT-4", " ", None),
    ]
    merged_df = dedup.merge_by_email(
        table(spark, "employee_id string, email string, pay int", employees), ["pay"]
    )
    assert collect_sorted_rows(merged_df) == [
        ("AC-1", "A@x", 5, 3),
        ("GT-3", None, 1, 1),
        ("GT-4", " ", None, 1),
    ]


def test_find_duplicates_returns_all_rows_with_duplicate_keys(spark):
    df = table(
        spark, "key string, n int", [("a", 1), ("a", 2), ("b", 3), (None, 4), (None, 5)]
    )
    assert collect_sorted_rows(dedup.find_duplicates(df, "key"), "n") == [
        (1,),
        (2,),
        (4,),
        (5,),
    ]


@pytest.mark.parametrize("max_inline", [10, 1], ids=["inlined", "joined"])
def test_department_codes_match_exactly_and_names_case_insensitively(spark, max_inline):
    aliases = {
        "ENG-01": "Engineering",
        "hr": "Human Resources",
        "HR": "Hardware",
        "legal": "Law",
        "L": "Legal",
    }.items()
    taxonomy = Taxonomy(
        table(spark, "spelling string, department string", aliases), max_inline
    )
    cases = {
        "ENG-01": "Engineering",
        " Hr ": "Human Resources",
        "HR": "Hardware",
        "Human \t Resources": "Human Resources",
        "Legal": "Law",
        **dict.fromkeys(["eng-01", "engineering", "", None]),
    }
    standardized_df = taxonomy.standardize(
        table(spark, "raw string, department string", zip(cases, cases))
    )
    assert dict(standardized_df.collect()) == cases


def test_provenance_supports_many_systems_and_custom_source_column(spark):
    systems = [f"office{number}" for number in range(150)]
    df = table(
        spark,
        "row_no int, origin string, employee_id string",
        [(*row, "a") for row in enumerate(systems)],
    )
    merged_df = dedup.dedup_by_id(df, priority=["office149"], source_col="origin")
    assert collect_sorted_rows(merged_df, "origin", "source_systems") == [
        ("office149", ",".join(systems[-1:] + systems[:-1]))
    ]
