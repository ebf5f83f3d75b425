"""Test job side outputs, rule overrides and invariants across results."""

from collections import Counter
from pathlib import Path

import pytest

from staffweave.jobs.catalog import all_jobs
from staffweave.jobs.exports import RULES_FILE, Exports
from staffweave.operators.dedup import dedup_by_email
from staffweave.plans.golden import select_email_survivors, select_id_survivors
from staffweave.plans.staging import StagedSources
from tests.odd_rows import make_acquired_record, pay, make_hris_row
from tests.support import collect_sorted_rows, run_job_sql, write_tables

JOBS = all_jobs()


@pytest.mark.parametrize(
    ("job", "output"),
    [
        ("ghost_payroll_report", "ghost_payroll"),
        ("probable_match_review", "review_pairs"),
    ],
)
def test_csv_output_matches_returned_rows(spark, odd_dir, folder, job, output):
    result_df = JOBS[job](spark, odd_dir, folder.path)
    assert folder.read_csv(output).columns == result_df.columns
    assert collect_sorted_rows(
        folder.read_csv(output, result_df.schema).fillna("")
    ) == collect_sorted_rows(result_df.fillna(""))


@pytest.mark.parametrize(
    ("job", "reason"),
    [("dedup_by_id", "Duplicate employee_id"), ("dedup_by_email", "Duplicate email")],
)
def test_dedup_writes_all_duplicate_rows_to_rejects(
    spark, odd_dir, folder, job, reason
):
    JOBS[job](spark, odd_dir, folder.path)
    expected = Counter(
        (row[0], row[1], str(row[2])) for row in run_job_sql("reject_files", odd_dir)[1]
    )
    actual = Counter(
        collect_sorted_rows(
            folder.read_csv("rejects"), "flag_reason", "source_system", "row_no"
        )
    )
    assert actual == {
        record: count for record, count in expected.items() if record[0] == reason
    }


def test_dedup_is_order_independent_and_idempotent(spark, odd_dir, folder):
    staged = Exports(spark, odd_dir).stored(folder)
    source_dfs = staged.employees, staged.payroll, staged.benefits
    shuffled = StagedSources(
        *(df.orderBy("row_no", ascending=False).repartition(7) for df in source_dfs)
    )
    deduped_df = folder.write_table(
        "survivors", select_email_survivors(select_id_survivors(staged))
    )
    assert collect_sorted_rows(
        select_email_survivors(select_id_survivors(shuffled))
    ) == collect_sorted_rows(deduped_df)
    assert collect_sorted_rows(
        dedup_by_email(deduped_df), *deduped_df.columns
    ) == collect_sorted_rows(deduped_df)


def test_rules_file_overrides_rates_dates_priority_and_threshold(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        hris_rows=[
            make_hris_row(1, "1", first_name="abcd", hire_date="2020-01-01"),
            make_hris_row(2, "2", first_name="acbd", hire_date="January 3, 2020"),
            make_hris_row(3, "3", first_name="abcd", hire_date="2020-01-20"),
            make_hris_row(4, None),
        ],
        acquired_records=[make_acquired_record(1, None, "nameless", "n@odd.example")],
        payroll_rows=[pay(1, "1", "100", None)],
        department_aliases=[("ENG-01", "Engineering"), ("legal", "Legal")],
    )
    Path(data_dir, RULES_FILE).write_text(
        "as_of: 2020-01-02\n"
        "exchange_rates_to_usd: {USD: 2}\n"
        "further_date_formats: ['MMMM d, yyyy']\n"
        "dedup: {fuzzy_threshold: 75, hire_date_window_days: 2, source_priority: [ac_hris]}\n"
    )
    columns = (
        "employee_id",
        "company_origin",
        "salary_usd_annual",
        "implausible_hire_date",
        "dedup_method",
    )
    assert collect_sorted_rows(JOBS["golden_employees"](spark, data_dir), *columns) == [
        (None, "AC", None, False, "exact_id"),
        ("GT-000001", "GT", 200.0, False, "fuzzy_name"),
        ("GT-000002", "GT", None, True, "fuzzy_name"),
        ("GT-000003", "GT", None, True, "single_source"),
    ]
