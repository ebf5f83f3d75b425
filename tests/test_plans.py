"""Tests for physical plan structure and for results on empty or zero-variance input."""

import re
from datetime import datetime

import pytest

from staffweave.jobs.catalog import all_jobs
from staffweave.jobs.exports import Exports
from staffweave.plans import reports
from tests.support import get_executed_plan, collect_sorted_rows, table

JOBS = all_jobs()


def test_cleaning_stays_in_the_jvm_and_does_not_shuffle(spark, tiny_dir):
    for job in ("map_departments", "parse_dates", "namespace_ids", "annual_salary_usd"):
        assert not re.search(
            "Python|Exchange|Join", get_executed_plan(JOBS[job](spark, tiny_dir))
        ), job


def test_name_standardization_uses_only_arrow_udfs_and_does_not_shuffle(
    spark, tiny_dir
):
    operators = re.findall(
        r"\w*Python|Exchange|Join",
        get_executed_plan(JOBS["standardize_names"](spark, tiny_dir)),
    )
    assert set(operators) == {"ArrowEvalPython"}


def test_filters_are_pushed_down_when_names_are_selected(spark, tiny_dir):
    assert "IsNotNull(country)" in get_executed_plan(
        Exports(spark, tiny_dir).workforce().select("first_name", "last_name")
    )


def test_headcount_prunes_columns_and_reduces_before_each_shuffle(spark, tiny_dir):
    plan = get_executed_plan(JOBS["headcount_by_department"](spark, tiny_dir))
    assert not re.search("first_name|hire_date|manager_id|base_salary|plan_type", plan)
    assert len(re.findall("WindowGroupLimit .* Partial", plan)) == 2
    assert "IsNotNull(country)" in plan


def test_filtered_date_is_parsed_once(spark, tiny_dir):
    assert get_executed_plan(JOBS["current_pay"](spark, tiny_dir)).count("jan,feb") == 1


@pytest.mark.parametrize(
    "job", ["day_window_matches", "suggest_department_aliases", "match_threshold_curve"]
)
def test_plan_has_no_cartesian_or_nested_loop_join(spark, tiny_dir, job):
    assert not re.search(
        "Cartesian|NestedLoop", get_executed_plan(JOBS[job](spark, tiny_dir))
    )


@pytest.mark.parametrize(
    "job",
    [
        "tenure_histogram",
        "reporting_chains",
        "identity_clusters",
        "predict_department",
        "learn_match_classifier",
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, job):
    assert JOBS[job](spark, empty_dir).collect() == []


@pytest.mark.parametrize(
    ("job", "rows", "count"),
    [
        ("headcount_by_jurisdiction", 1, "headcount"),
        ("conversion_audit", 5, "total"),
        ("dedup_metrics", 10, "value"),
        ("match_threshold_curve", 51, "missed_matches"),
        ("approx_distinct_keys", 5, "distinct_ids"),
    ],
)
def test_fixed_reports_show_zeros_for_empty_tables(spark, empty_dir, job, rows, count):
    assert collect_sorted_rows(JOBS[job](spark, empty_dir), count) == [(0,)] * rows


def test_run_on_empty_tables_writes_only_quality_report(spark, empty_dir):
    counts = dict(JOBS["integration_restart"](spark, empty_dir).collect())
    assert counts.pop("quality") == 15
    assert list(counts.values()) == [0] * 9


def test_identical_tenures_fall_in_middle_bin_of_one_year_range(spark):
    hires_df = table(
        spark,
        "hire_date timestamp_ntz",
        [(datetime(2022, 1, 1),), (datetime(2022, 1, 1),), (None,)],
    )
    bins = collect_sorted_rows(reports.tenure_bins(hires_df, datetime(2026, 1, 1)))
    assert [(bin_number, count) for bin_number, _, _, count in bins if count] == [
        (16, 2)
    ]
    assert (len(bins), bins[0][1], bins[-1][2]) == (30, 3.5, 4.5)
