"""Test ties, nulls and boundary values in the cost, accounting and report jobs against hand-computed results.

The company and all its records are synthetic.
"""

from datetime import date, datetime

import pytest

from staffweave.jobs.catalog import all_jobs
from staffweave.plans import reports
from tests.support import collect_sorted_rows, table, write_tables

JOBS = all_jobs()


def make_hris_row(row_no, employee_id, **overrides):
    defaults = {
        "first_name": "Pat",
        "last_name": "abcdefghijklmnop"[row_no] * 8,
        "email": f"{row_no}@example.org",
        "department": "ENG",
        "job_title": "Dev",
        "hire_date": "2025-10-01",
        "country": "US",
        "employment_type": "FT",
    }
    return {"row_no": row_no, "employee_id": employee_id, **defaults, **overrides}


def make_acquired_record(row_no, employee_id, email):
    return {
        "row_no": row_no,
        "employee": {"identifier": employee_id},
        "name": {"first": "PAT", "last": "abcdefghijklmnop"[row_no] * 8},
        "contact": {"email": email},
        "assignment": {
            "department": "OPS",
            "location": "FR",
            "hire_timestamp": "2025-12-01T00:00:01",
        },
    }


def pay(
    row_no,
    employee_id,
    base_salary,
    effective_date,
    source="GT",
    currency="USD",
    bonus=None,
):
    return (
        row_no,
        employee_id,
        base_salary,
        currency,
        "Annual",
        bonus,
        effective_date,
        source,
    )


def make_change_event(change_id, changed_at, change_type, record):
    return {
        **record,
        "change_id": change_id,
        "change_type": change_type,
        "changed_at": changed_at,
        "recorded_at": changed_at,
    }


HRIS_ROWS = [
    make_hris_row(1, "1"),
    make_hris_row(2, "2", hire_date="2025-10-01T17:00:00"),
    make_hris_row(3, "3", hire_date=None, job_title=None),
    make_hris_row(4, "4", department="no such"),
    make_hris_row(5, "5", country=None),
    make_hris_row(6, "1", email="again@example.org"),
    make_hris_row(7, "7"),
    make_hris_row(8, "8", employment_type=None),
]
ACQUIRED_RECORDS = [
    make_acquired_record(7, "1", " 7@EXAMPLE.org"),
    make_acquired_record(9, "8", "9@example.org"),
]
TABLES = {
    "department_aliases": [("ENG", "Engineering"), ("OPS", "Operations")],
    "hris_rows": HRIS_ROWS,
    "acquired_records": ACQUIRED_RECORDS,
    "payroll_rows": [
        pay(1, "1", "50000", "2025-10-01"),
        pay(2, "1", "60000", "2026-01-01"),
        pay(3, "1", "15000", "2026-01-01", bonus=10.0),
        pay(4, "1", "70000", "2026-01-01T00:00:01"),
        pay(5, "2", "2000000", "2025-01-01"),
        pay(6, "2", "90000", "2025-11-15", currency="XXX"),
        pay(7, "3", "15000", "2026-02-01"),
        pay(8, "4", "14999.99", "2025-01-01", source=None),
        pay(9, "8", "2000000.01", "2025-01-01", source="AC"),
        pay(10, "99", "TBD", "2025-01-01"),
        pay(11, None, "30000", "2025-01-01"),
        pay(12, "5", "40000", "soon"),
    ],
    "benefit_enrollments": [
        (1, "1", "Dental", None, "2025-09-30", "1", "10"),
        (2, "1", "Dental", None, "2025-09-30", "-2", "waived"),
        (3, "1", "Dental", None, None, "4", "40"),
        (4, "2", "Dental", None, "2025-10-01", "8", "80"),
        (5, "3", None, None, "2025-10-01", "16", "160"),
        (6, "98", "dental", None, "2025-10-01", None, None),
        (7, None, "Dental", None, "2025-10-01", "32", "320"),
    ],
    "hris_changes": [
        make_change_event(
            1, datetime(2025, 11, 1), "update", make_hris_row(1, "1", department="OPS")
        ),
        make_change_event(2, datetime(2025, 12, 1), "leave", {"employee_id": "7"}),
        make_change_event(3, datetime(2025, 12, 2), "hire", make_hris_row(10, "10")),
    ],
    "later_hris_rows": [
        make_hris_row(1, "001", first_name=" PAT ", job_title="dev"),
        make_hris_row(2, "2", hire_date="2025-03-09T02:30:00.25"),
        *HRIS_ROWS[3:],
        make_hris_row(11, "pending"),
    ],
    "later_acquired_records": ACQUIRED_RECORDS,
    "later_payroll_rows": [pay(50, "1", "TBD", "2025-10-01")],
}


@pytest.fixture(scope="module")
def result(spark, tmp_path_factory):
    data_dir = write_tables(tmp_path_factory.mktemp("company"), **TABLES)
    return lambda job, *columns: collect_sorted_rows(
        JOBS[job](spark, data_dir), *columns
    )


def test_current_pay_uses_last_row_of_latest_effective_date_up_to_midnight(result):
    assert result("current_pay", "employee_id", "row_no", "salary_usd_annual") == [
        ("AC-000008", 9, 2_000_000.01),
        ("GT-000001", 3, 15_000),
        ("GT-000002", 6, None),
        ("GT-000004", 8, 14_999.99),
        ("GT-000099", 10, None),
    ]


def test_pay_periods_keep_future_pay_and_drop_superseded_rows(result):
    assert result("pay_history_periods", "row_no", "valid_to", "previous_salary_usd")[
        :5
    ] == [
        (1, datetime(2026, 1, 1), None),
        (3, datetime(2026, 1, 1, 0, 0, 1), 50_000),
        (4, None, 15_000),
        (5, datetime(2025, 11, 15), None),
        (6, None, 2_000_000),
    ]


def test_outdated_pay_reports_every_cause(result):
    assert result(
        "outdated_golden_pay", "employee_id", "golden_row_no", "current_row_no", "cause"
    ) == [
        ("AC-000008", None, 9, "not_attached"),
        ("GT-000001", 1, 3, "superseded"),
        ("GT-000002", 5, 6, "unconvertible"),
        ("GT-000003", 7, None, "not_in_force"),
        ("GT-000008", 9, None, "other_company"),
    ]


def test_every_pay_record_within_salary_band_gets_an_anomaly_score(result):
    scored = result("payroll_anomaly_scores", "row_no", "anomaly_score", "rank")
    assert [row_no for row_no, _, _ in scored] == [1, 2, 3, 4, 5, 7, 11, 12]
    assert not any(None in row for row in scored)


def test_cost_plan_counts_employees_without_pay_and_ignores_unmatched_payroll(result):
    assert result("day_one_cost_plan") == [
        ("AC", "Operations", "(Unknown)", 2, 1, 2_000_000.01, 0),
        ("GT", "(Unknown)", "Dev", 1, 1, 14_999.99, 0),
        ("GT", "Engineering", "(Unknown)", 1, 0, 0, 0),
        ("GT", "Engineering", "Dev", 5, 1, 15_000, 1_500),
    ]


def test_timeline_counts_employees_active_at_month_start(result):
    timeline = result("workforce_cost_timeline")
    assert [
        (month, *metrics)
        for month, _, department, *metrics in timeline
        if department == "Engineering"
    ] == [
        (date(2025, 10, 1), 4, 1, 50_000),
        (date(2025, 11, 1), 4, 1, 2_000_000),
        (date(2025, 12, 1), 3, 0, 0),
        (date(2026, 1, 1), 4, 0, 0),
    ]
    assert [row for row in timeline if row[2] == "Operations"] == [
        (date(2025, 11, 1), "GT", "Operations", 1, 1, 50_000),
        (date(2025, 12, 1), "GT", "Operations", 1, 1, 50_000),
        (date(2026, 1, 1), "AC", "Operations", 2, 1, 2_000_000.01),
        (date(2026, 1, 1), "GT", "Operations", 1, 1, 15_000),
    ]


def test_migration_status_at_salary_band_boundaries(result):
    assert dict(
        result("payroll_migration_reconciliation", "employee_id", "status")
    ) == {
        **dict.fromkeys(
            ["AC-000001", "GT-000003", "GT-000005", "GT-000007", "GT-000008"], "no_pay"
        ),
        **dict.fromkeys(["AC-000008", "GT-000004"], "out_of_band"),
        "GT-000001": "ready",
        "GT-000002": "unconvertible",
        "GT-000099": "no_employee",
    }


def test_eligibility_compares_calendar_dates(result):
    findings = [
        "before_hire",
        "before_hire",
        "undated",
        "eligible",
        "undated",
        "no_employee",
        "no_id",
    ]
    assert result("benefits_eligibility", "row_no", "finding") == list(
        enumerate(findings, 1)
    )


def test_benefit_costs_deduplicate_enrollments_by_employee_and_plan(result):
    assert result("benefit_cost_by_department") == [
        ("(Unknown)", "dental", 1, 0, 0),
        ("Engineering", "Dental", 2, 6, 80),
    ]


def test_lineage_reports_every_record_outcome(result):
    assert result(
        "record_lineage", "source_system", "row_no", "fate", "golden_employee_id"
    )[4:] == [
        ("gt_hris", 3, "kept", "GT-000003"),
        ("gt_hris", 4, "missing_department", None),
        ("gt_hris", 5, "missing_country", None),
        ("gt_hris", 6, "merged_by_id", "GT-000001"),
        ("gt_hris", 7, "merged_by_email", "AC-000001"),
        ("gt_hris", 8, "kept", "GT-000008"),
    ]


def test_dedup_metrics_account_for_every_row(result):
    assert dict(result("dedup_metrics")) == {
        "unified_rows": 14,
        "missing_department": 1,
        "missing_country": 1,
        "removed_by_id": 5,
        "removed_by_email": 1,
        "golden_rows": 6,
        "duplicate_email_keys": 1,
        "payroll_removed": 4,
        "ghosts": 3,
        "review_pairs": 0,
    }


def test_dedup_prefers_highest_priority_source_and_ranks_change_feed_last(result):
    registry = {
        employee_id: tuple(values)
        for employee_id, *values in result("dedup_by_source_priority")
    }
    assert registry["GT-000001"] == (
        "gt_hris",
        1,
        "gt_hris,payroll,benefits,changes",
        10,
        "exact_id",
    )
    assert registry["GT-000010"] == ("changes", 3, "changes", 1, "single_source")


def test_email_overlap_ignores_case_and_surrounding_whitespace(result):
    assert result("cross_company_overlap") == [
        ("7@example.org", 1, 1, "GT-000007", "AC-000001", 1)
    ]


def test_ghost_employee_costs_are_grouped_by_cause(result):
    assert result("ghost_cost_by_cause") == [
        ("missing_country", 1, 1, 40_000, 40_000),
        ("missing_department", 1, 1, 14_999.99, 14_999.99),
        ("no_record", 1, 0, None, None),
    ]


def test_salary_bands_include_lower_bound_and_last_band_includes_both_bounds(result):
    bands = ("15k_50k", "200k_2m", "50k_100k", "above_range")
    assert result("salary_band_distribution") == [
        ("FR", "none", 2, 1),
        *(("US", band, 1, 0.25) for band in bands),
    ]


def test_enrollment_rates_join_on_id_digits_only(result):
    assert result("enrollment_rate_by_department") == [
        ("Engineering", 3, 4, 0.75),
        ("Operations", 1, 2, 0.5),
    ]


def test_null_employment_type_is_distinct_from_rollup_subtotal(result):
    assert [row for row in result("headcount_by_jurisdiction") if row[1] != "FR"] == [
        (0, None, None, None, 6),
        (1, "US", None, None, 4),
        (2, "US", "GT", None, 4),
        (3, "US", "GT", "(Unknown)", 1),
        (3, "US", "GT", "Full-Time", 3),
    ]


def test_salary_on_iqr_fence_is_a_whisker_not_an_outlier(spark):
    salaries = [("a", salary) for salary in (0.9, 4, 5, 6, 9, None)] + [
        ("b", 1),
        ("b", 2),
        (None, 3),
    ]
    stats = reports.salary_boxplot_stats(
        table(spark, "employment_type string, salary_usd_annual double", salaries)
    )
    assert collect_sorted_rows(stats) == [
        ("a", 5, 4, 5, 6, 4, 9, 1),
        ("b", 2, 1.25, 1.5, 1.75, 1, 2, 0),
    ]


def test_detects_drift_between_change_feed_and_next_export(result):
    assert result("reconcile_change_feed") == [
        ("GT-000001", "differs", "department,role", 1),
        ("GT-000002", "differs", "hire_date", None),
        ("GT-000003", "only_stored", None, None),
        ("GT-000007", "only_exported", None, 2),
        ("GT-000010", "only_stored", None, 3),
    ]


def test_detects_golden_record_changes_between_runs(result):
    nulls = (None,) * 5
    assert result("golden_changes_between_runs") == [
        (None, "added", *nulls),
        ("GT-000001", "changed", "base_salary", None, None, 50_000, None),
        ("GT-000001", "changed", "role", "Dev", "dev", None, None),
        ("GT-000001", "changed", "salary_usd_annual", None, None, 50_000, None),
        (
            "GT-000001",
            "changed",
            "source_systems",
            "gt_hris,payroll,benefits",
            "gt_hris,benefits",
            None,
            None,
        ),
        (
            "GT-000002",
            "changed",
            "hire_date",
            "2025-10-01 17:00:00.000000",
            "2025-03-09 02:30:00.250000",
            None,
            None,
        ),
        ("GT-000003", "removed", *nulls),
    ]
