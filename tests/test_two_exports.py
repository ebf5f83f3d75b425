"""Test jobs that keep state across two exports against per-run SQL results and Python reference implementations."""

import itertools
import random
import re
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest

from staffweave.jobs.costs import back_pay_adjustments
from staffweave.jobs.exports import TABLE_BY_SOURCE, Exports
from staffweave.jobs.matching import stable_person_keys
from staffweave.jobs.quality import review_worklist
from staffweave.jobs.rehearsals import serve_golden_table
from staffweave.plans.pay import back_pay
from staffweave.plans.person_keys import PersonKeys
from staffweave.plans.worklist import Worklist
from staffweave.rules import INTEGRATION_DATE
from staffweave.sources.tables import LATER_EXPORT_PREFIX
from tests.support import (
    assert_same_rows,
    collect_sorted_rows,
    run_job_sql,
    table,
    write_tables,
)


def get_sql_records(job: str, data_dir: str) -> list[dict]:
    columns, rows = run_job_sql(job, data_dir)
    return [dict(zip(columns, row)) for row in rows]


def load_later_tables(data_dir: str, restating: bool) -> dict[str, list[dict]]:
    """Load the later export, keyed by the first export's table names.

    With `restating`, payroll and benefit rows are carried forward for accounts missing from the later table.
    """

    def read_rows(name: str) -> list[dict]:
        return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()

    def get_account_key(row: dict) -> str | None:
        digits = re.search("[0-9]+", re.sub(r"\s", "", row["employee_id"] or ""))
        return digits and digits[0].zfill(6)

    tables = {
        name: read_rows(LATER_EXPORT_PREFIX + name) for name in TABLE_BY_SOURCE.values()
    }
    tables["payroll_rows"] = [
        row for row in tables["payroll_rows"] if row["employee_id"] is not None
    ]
    for name in ("payroll_rows", "benefit_enrollments") * restating:
        restated_keys = set(map(get_account_key, tables[name]))
        tables[name] += [
            row | {"row_no": row["row_no"] - 10**12}
            for row in read_rows(name)
            if get_account_key(row) not in restated_keys
        ]
    return tables | {"department_aliases": read_rows("department_aliases")}


@pytest.fixture(scope="module")
def runs(odd_dir, tmp_path_factory) -> tuple[str, str]:
    return odd_dir, write_tables(
        tmp_path_factory.mktemp("second_run"),
        **load_later_tables(odd_dir, restating=True),
    )


def test_views_serve_first_run_until_second_is_complete(spark, runs):
    first, later = (get_sql_records("golden_employees", data_dir) for data_dir in runs)
    salaries = defaultdict(list)
    for (attempt, golden), layout in itertools.product(
        enumerate([first, first, later], 1), ["partitioned", "flat"]
    ):
        for row in golden:
            salaries[attempt, layout, row["company_origin"], row["department"]].append(
                row["salary_usd_annual"]
            )
    non_null_salaries = {
        group: [salary for salary in values if salary is not None]
        for group, values in salaries.items()
    }
    expected = [
        (*group, len(salaries[group]), len(values), sum(values) if values else None)
        for group, values in non_null_salaries.items()
    ]
    views_before = spark.catalog.listTables()
    assert_same_rows(serve_golden_table(spark, runs[0]).collect(), expected)
    assert spark.catalog.listTables() == views_before


def test_worklist_contains_findings_from_both_runs(spark, runs):
    def count_findings(data_dir: str) -> Counter:
        return Counter(
            [
                (row["flag_reason"], row["employee_id"], None)
                for row in get_sql_records("reject_files", data_dir)
            ]
            + [
                (row["check"], row["employee_id"], None)
                for row in get_sql_records("quality_violations", data_dir)
            ]
            + [
                ("ghost", row["payroll_employee_id"], None)
                for row in get_sql_records("ghost_payroll_report", data_dir)
            ]
            + [
                ("probable_match", *row[:2])
                for row in run_job_sql("probable_match_review", data_dir)[1]
            ]
        )

    before, after = map(count_findings, runs)
    golden_ids = {
        row["employee_id"] for row in get_sql_records("golden_employees", runs[1])
    }
    status = {
        finding: (
            "new" if finding not in before else "open" if after[finding] else "closed"
        )
        for finding in before + after
    }
    expected = [
        (
            *finding,
            before[finding],
            after[finding],
            status[finding],
            finding[1] in golden_ids,
        )
        for finding in status
    ]
    assert set(status.values()) == {"new", "open", "closed"}
    assert_same_rows(review_worklist(spark, runs[0]).collect(), expected)


def test_closed_finding_is_retained_and_marked_new_on_recurrence(spark, folder):
    worklist = Worklist(folder)
    golden = table(spark, "employee_id string", [(None,)])
    for ids in (["GT-1", "GT-2", None], [None], ["GT-2", None, None]):
        rows = [("ghost", employee_id, None, 1) for employee_id in ids]
        worklist.update(
            table(
                spark,
                "finding string, employee_id string, other_id string, rows long",
                rows,
            ),
            golden,
        )
    assert collect_sorted_rows(worklist.read().drop("finding", "other_id")) == [
        (None, 1, 2, "open", True),
        ("GT-1", 0, 0, "closed", False),
        ("GT-2", 0, 1, "new", False),
    ]


def reference_key_changes(
    old_clusters: list[set[str]], new_clusters: list[set[str]]
) -> list[tuple]:
    old_keys, new_keys, candidates = (
        {employee_id: f"1:{min(ids)}" for ids in old_clusters for employee_id in ids},
        {},
        defaultdict(list),
    )
    for ids in old_clusters:
        if overlaps := [
            (-len(ids & new_ids), min(new_ids))
            for new_ids in new_clusters
            if ids & new_ids
        ]:
            candidates[min(overlaps)[1]].append((min(overlaps)[0], f"1:{min(ids)}"))
    for ids in new_clusters:
        new_keys |= dict.fromkeys(
            ids, min(candidates[min(ids)], default=(0, f"2:{min(ids)}"))[1]
        )
    keys = [
        (employee_id, old_keys.get(employee_id), new_keys.get(employee_id))
        for employee_id in old_keys | new_keys
    ]
    return [
        (
            employee_id,
            old_key,
            new_key,
            (
                "added"
                if not old_key
                else (
                    "removed"
                    if not new_key
                    else "kept" if old_key == new_key else "moved"
                )
            ),
        )
        for employee_id, old_key, new_key in keys
    ]


def test_person_keys_track_identity_clusters_across_exports(spark, runs):
    def get_clusters(data_dir: str) -> list[set[str]]:
        ids_by_cluster = defaultdict(set)
        for row in get_sql_records("identity_clusters", data_dir):
            ids_by_cluster[row["cluster_source_system"], row["cluster_row_no"]] |= {
                row["employee_id"]
            } - {None}
        return [ids for ids in ids_by_cluster.values() if ids]

    assert_same_rows(
        stable_person_keys(spark, runs[0]).collect(),
        reference_key_changes(*map(get_clusters, runs)),
    )


def test_person_keys_are_stable_across_merges_splits_and_reruns(spark, folder):
    rng = random.Random(2)
    person_keys = PersonKeys(folder)
    exports = []
    for _ in range(2):
        ids = [f"GT-{i}" for i in range(400) if rng.random() < 0.9]
        boundaries = sorted({0, len(ids), *rng.sample(range(len(ids)), 150)})
        exports.append(
            [set(ids[start:end]) for start, end in itertools.pairwise(boundaries)]
        )
        rows = [
            (employee_id, min(cluster))
            for cluster in exports[-1]
            for employee_id in cluster
        ]
        person_keys.update(table(spark, "employee_id string, cluster string", rows))
    expected = reference_key_changes(*exports)
    assert_same_rows(person_keys.read().collect(), expected)

    person_keys.update(table(spark, "employee_id string, cluster string", rows))
    assert_same_rows(
        person_keys.read().collect(),
        [(employee_id, key, key, "kept") for employee_id, _, key, _ in expected if key],
    )


def reference_back_pay(first_dir: str, later_dir: str) -> list[tuple]:
    old_history = defaultdict(dict)
    new_history = defaultdict(dict)
    adjustments = []
    for history, data_dir in ((old_history, first_dir), (new_history, later_dir)):
        for row in get_sql_records("pay_history_periods", data_dir):
            history[row["employee_id"]][row["valid_from"]] = row["salary_usd_annual"]

    def get_salary(salary_by_start: dict, as_of: datetime) -> float | None:
        return salary_by_start.get(
            max((start for start in salary_by_start if start <= as_of), default=None),
            0.0,
        )

    for employee_id in new_history:
        timestamps = sorted(
            ts
            for ts in old_history[employee_id] | new_history[employee_id]
            if ts < INTEGRATION_DATE
        )
        groups = itertools.groupby(
            timestamps,
            lambda ts, key=employee_id: (
                get_salary(old_history[key], ts),
                get_salary(new_history[key], ts),
            ),
        )
        change_points = [(next(group), salaries) for salaries, group in groups] + [
            (INTEGRATION_DATE, None)
        ]
        for (start, (old_salary, new_salary)), (end, _) in itertools.pairwise(
            change_points
        ):
            amount_owed = (
                None
                if None in (old_salary, new_salary)
                else (new_salary - old_salary)
                * ((end - start) / timedelta(days=1))
                / 365.25
            )
            adjustments += [
                (employee_id, start, end, old_salary, new_salary, amount_owed)
            ] * (old_salary != new_salary)
    return adjustments


def test_back_pay_matches_reference(spark, small_dir, tmp_path):
    expected = reference_back_pay(
        small_dir,
        write_tables(tmp_path, **load_later_tables(small_dir, restating=False)),
    )
    assert expected
    assert_same_rows(back_pay_adjustments(spark, small_dir).collect(), expected)


def test_back_pay_matches_reference_when_splitting_long_histories_with_gaps_and_duplicates(
    spark, tmp_path
):
    rng = random.Random(4)

    def make_payroll_rows(account_ids: str) -> list[tuple]:
        timestamps = [
            f"{year}-{day}T0{hour}:30:00"
            for year in (2025, 2026)
            for day in ("01-01", "03-09")
            for hour in "025"
        ]
        id_salary_pairs = (
            (rng.choice(account_ids), rng.choice(["0", "10", "10", "20", "TBD"]))
            for _ in range(40)
        )
        return [
            (row_no, *pair, "USD", "Annual", None, rng.choice(timestamps), "GT")
            for row_no, pair in enumerate(id_salary_pairs)
        ]

    data_dirs = [
        write_tables(tmp_path / ids, payroll_rows=make_payroll_rows(ids))
        for ids in ("11112345", "11112346")
    ]
    actual = back_pay(
        *(Exports(spark, data_dir).dated_pay() for data_dir in data_dirs),
        long_history=3,
    )
    assert_same_rows(actual.collect(), reference_back_pay(*data_dirs))


@pytest.mark.parametrize(
    "job",
    [serve_golden_table, review_worklist, stable_person_keys, back_pay_adjustments],
)
def test_empty_exports_produce_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).collect() == []
