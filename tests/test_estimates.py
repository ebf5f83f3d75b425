"""Test error bounds of approximate aggregations and model quality on held-out data."""

import functools
import itertools
import json
import statistics
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import expr

from staffweave.functions.ids import company_of_source, namespaced_id
from staffweave.functions.text import email_key
from staffweave.jobs import learning, matching, profiling
from staffweave.jobs.exports import Exports
from staffweave.learning import departments, evidence, linkage, salaries
from staffweave.model import AC_HRIS, GT_HRIS, SOURCES
from tests.support import (
    list_intermediate_tables,
    collect_sorted_rows,
    reference_similarity,
    run_job_sql,
    get_intermediate_inputs,
)


@pytest.fixture(scope="module")
def exports(spark, small_dir) -> Exports:
    return Exports(spark, small_dir)


def collect_column_values(exports: Exports, source: str, column: str) -> list:
    df = exports.aligned(source)
    key_expr = (
        email_key() if column == "email" else namespaced_id(column, company_of_source())
    )
    return (
        [value for (value,) in df.select(key_expr).collect() if value]
        if column in df.columns
        else []
    )


def compute_roc_auc(scored_df) -> float:
    rows = collect_sorted_rows(scored_df, "same_person", "match_probability")
    positives, negatives = (
        [score for label, score in rows if label is target] for target in (True, False)
    )
    return statistics.fmean(
        (pos > neg) + (pos == neg) / 2
        for pos, neg in itertools.product(positives, negatives)
    )


def test_salary_quantile_rank_error_is_within_one_percent(spark, small_dir):
    groups = defaultdict(list)
    for _, _, currency, frequency, _, salary in run_job_sql(
        "annual_salary_usd", small_dir
    )[1]:
        if salary is not None:
            groups[currency, frequency].append(salary)
    estimates = collect_sorted_rows(profiling.approx_salary_quantiles(spark, small_dir))
    assert len(estimates) == 5 * len(groups)
    for currency, frequency, percentile, size, estimate in estimates:
        group = groups[currency, frequency]
        assert size == len(group)
        assert (
            sum(salary < estimate for salary in group)
            <= size * (percentile + 1) / 100 + 1
        )
        assert (
            sum(salary <= estimate for salary in group)
            >= size * (percentile - 1) / 100 - 1
        )


def test_distinct_counts_are_within_five_percent(spark, small_dir, exports):
    keys = ("employee_id", "email")
    exact = {
        source: [set(collect_column_values(exports, source, key)) for key in keys]
        for source in SOURCES
    }
    exact["all"] = [set().union(*sets) for sets in zip(*exact.values())]
    estimates = {
        source: counts
        for source, _, *counts in profiling.approx_distinct_keys(
            spark, small_dir
        ).collect()
    }
    assert estimates == {
        source: pytest.approx(list(map(len, sets)), rel=0.05)
        for source, sets in exact.items()
    }


def test_frequent_keys_include_all_heavy_hitters_and_exclude_rare_keys(
    spark, small_dir, exports
):
    fields = {
        "payroll_id": ("payroll", "employee_id"),
        "benefits_id": ("benefits", "employee_id"),
        "manager_id": ("gt_hris", "manager_id"),
        "email": ("gt_hris", "email"),
    }
    frequent_keys = collect_sorted_rows(
        profiling.approx_frequent_keys(spark, small_dir)
    )
    for field, source_column in fields.items():
        counts = Counter(collect_column_values(exports, *source_column))
        estimates = {
            value: (estimate, total)
            for name, value, estimate, total in frequent_keys
            if name == field
        }
        assert {
            value for value, count in counts.items() if count >= counts.total() / 100
        } <= set(estimates)
        for value, (estimate, total) in estimates.items():
            assert total == counts.total()
            assert abs(estimate - counts[value]) <= total / 200 <= counts[value]


def test_approx_name_matches_equal_brute_force(spark, odd_dir):
    names = {
        row[0]: row[5].lower()
        for row in run_job_sql("employee_roster", odd_dir)[1]
        if row[5]
    }
    gt_names = {
        name for employee_id, name in names.items() if employee_id.startswith("GT")
    }
    ac_names = {key: name for key, name in names.items() if key.startswith("AC")}
    best_scores = {
        key: max(reference_similarity(name, other) for other in gt_names)
        for key, name in ac_names.items()
    }
    matches = collect_sorted_rows(matching.approx_name_matches(spark, odd_dir))
    assert [(key, score) for key, _, score in matches] == sorted(
        item for item in best_scores.items() if item[1] >= 88
    )
    for ac_id, gt_id, score in matches:
        assert (
            gt_id.startswith("GT")
            and reference_similarity(names[ac_id], names[gt_id]) == score
        )


def test_classifier_achieves_and_reports_high_test_auc(
    spark, small_dir, exports, tmp_path
):
    scored_df = learning.learn_match_classifier(spark, small_dir, str(tmp_path))
    auc = compute_roc_auc(
        scored_df.filter("split = 'test'").join(
            exports.tables["match_reviews"], "review_id"
        )
    )
    assert auc >= 0.9
    assert json.loads(Path(tmp_path, learning.MODEL_REPORT).read_text())[
        "test_auc"
    ] == pytest.approx(auc)


def test_classifier_ignores_held_out_labels_and_scores_pairs_without_records(
    spark, odd_dir
):
    edge_cases = Exports(spark, odd_dir)
    reviews_df = edge_cases.tables["match_reviews"]
    hris_dfs = (edge_cases.employees(GT_HRIS), edge_cases.employees(AC_HRIS))
    flipped_df = reviews_df.withColumn(
        "same_person", expr("same_person != (acquired_row_no % 5 = 0)")
    )
    scores, flipped_scores = (
        collect_sorted_rows(linkage.classify_reviews(df, *hris_dfs)[0])
        for df in (reviews_df, flipped_df)
    )
    assert scores == flipped_scores
    assert len(scores) == reviews_df.count() and all(
        0 <= probability <= 1 for *_, probability in scores
    )


def test_unsupervised_matching_achieves_high_auc(spark, small_dir, exports):
    scored_df = learning.learn_matches_without_labels(spark, small_dir)
    assert (
        compute_roc_auc(
            scored_df.join(
                exports.tables["match_reviews"], ["hris_row_no", "acquired_row_no"]
            )
        )
        >= 0.9
    )


def test_department_predictions_are_accurate_without_label_leakage(exports):
    predictions_df, metrics = departments.suggest_departments(exports.roster())
    test_rows = collect_sorted_rows(
        predictions_df.filter("split = 'test'"), "department", "predicted_department"
    )
    assert metrics["test_accuracy"] == pytest.approx(
        statistics.fmean(label == pred for label, pred in test_rows)
    )
    assert metrics["test_accuracy"] > 0.8

    masked_label = expr(
        "if(row_no % 5 = 0 AND department IS NOT NULL, 'Legal', department)"
    )
    masked_predictions_df, _ = departments.suggest_departments(
        exports.roster().withColumn("department", masked_label)
    )
    columns = ("employee_id", "predicted_department")
    assert collect_sorted_rows(masked_predictions_df, *columns) == collect_sorted_rows(
        predictions_df, *columns
    )


def test_salary_estimates_outperform_median_baseline(spark, small_dir):
    rows = collect_sorted_rows(
        learning.estimate_missing_salary(spark, small_dir).drop("employee_id")
    )
    baseline = statistics.median(
        salary for split, salary, _ in rows if split == "train"
    )
    errors = [
        (abs(estimate - salary), abs(baseline - salary))
        for split, salary, estimate in rows
        if split == "test"
    ]
    model_error, baseline_error = map(statistics.median, zip(*errors))
    assert model_error < 0.5 * baseline_error
    assert all(15_000 <= estimate <= 2_000_000 for *_, estimate in rows)


def test_fit_on_aggregated_profiles_matches_row_level_least_squares(spark):
    # Synthetic salaries that the two factors cannot fit exactly, with skewed profile sizes so that weights matter.
    roster_df = spark.range(1, 3001, 1, 2).selectExpr(
        *(
            "5 * id + 1 AS row_no",
            "string(id) AS employee_id",
            "timestamp_ntz'2020-01-01' AS hire_date",
        ),
        *(
            f"string(NULL) AS {name}"
            for name in ("department", "employment_type", "company_origin")
        ),
        *(
            "if(id % 10 = 0, 'chef', 'clerk') AS role",
            "if(id % 7 = 0, 'Peru', 'Chad') AS country",
        ),
        "if(id % 70 = 0, 400000D, 40000D) * (1 + id % 3) AS salary_usd_annual",
    )
    estimates_df, _ = salaries.estimate_salaries(
        roster_df.drop("salary_usd_annual"), roster_df
    )
    rows = estimates_df.selectExpr(
        "int(employee_id)", "salary_usd_annual", "estimated_salary_usd"
    ).collect()
    ids, actuals, estimates = np.array(rows).T
    design = np.column_stack([np.ones(len(ids)), ids % 10 == 0, ids % 7 == 0])
    assert estimates == pytest.approx(
        np.exp(design @ np.linalg.lstsq(design, np.log(actuals))[0]), rel=0.002
    )


@pytest.mark.parametrize(
    "job",
    [
        learning.predict_department,
        learning.estimate_missing_salary,
        learning.payroll_anomaly_scores,
    ],
)
def test_training_retains_only_result_table(spark, tiny_dir, job):
    tables_before = list_intermediate_tables(spark)
    result_df = job(spark, tiny_dir)
    assert (
        list_intermediate_tables(spark) - tables_before
        == get_intermediate_inputs(result_df)
        and result_df.collect()
    )


def test_corrupted_salaries_rank_among_top_anomalies(exports):
    # Inject synthetic anomalies by tripling every 200th salary.
    corrupted_df = exports.dated_pay().withColumn(
        "base_salary", expr("base_salary * if(row_no % 200 = 0, 3, 1)")
    )
    ranked = collect_sorted_rows(
        salaries.pay_anomalies(corrupted_df, exports.roster()),
        "rank",
        "anomaly_score",
        "row_no",
    )
    assert (
        statistics.fmean(
            rank <= 0.03 * len(ranked)
            for rank, _, row_no in ranked
            if row_no % 200 == 0
        )
        > 0.8
    )
    scores = [score for _, score, _ in ranked]
    assert ranked[0][0] == 1 and scores == sorted(scores, reverse=True)


@pytest.mark.parametrize("features", [evidence.NUM_FEATURES, 4096])
def test_rare_token_affects_predictions_with_large_vocabulary(
    spark, monkeypatch, features
):
    for module in (departments, salaries):
        monkeypatch.setattr(
            module,
            "fact_vectorizer",
            functools.partial(evidence.fact_vectorizer, features=features),
        )
    # Synthetic roster: three beekeepers (the first is held out) and clerks whose roles add 5,000 other tokens.
    roster_df = spark.range(0, 30_000, 1, 2).selectExpr(
        *(
            "id AS row_no",
            "string(id) AS employee_id",
            "timestamp_ntz'2020-01-01' AS hire_date",
        ),
        *(
            f"string(NULL) AS {name}"
            for name in ("manager_id", "country", "employment_type", "company_origin")
        ),
        "if(id < 3, 'beekeeper', concat('clerk', id div 6)) AS role",
        "if(id < 3 OR id >= 18000, 'Hives', 'Office') AS department",
        "if(id < 3, 400000D, 50000D) AS salary_usd_annual",
    )
    predictions_df, _ = departments.suggest_departments(roster_df)
    estimates_df, _ = salaries.estimate_salaries(
        roster_df.drop("salary_usd_annual"), roster_df
    )
    assert (
        predictions_df.filter("employee_id = '0'").first().predicted_department
        == "Hives"
    )
    assert (
        estimates_df.filter("employee_id = '0'").first().estimated_salary_usd > 60_000
    )
