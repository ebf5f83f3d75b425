"""Test that each job with reference SQL matches it and retains only the intermediate tables its result reads."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from staffweave.jobs.catalog import all_jobs
from staffweave.jobs.exports import Exports
from staffweave.jobs.sql import list_sql_jobs
from staffweave.model import GT_HRIS
from staffweave.operators.dedup import dedup_by_id
from staffweave.plans import changes, golden, pay
from staffweave.storage import scoped_intermediates
from tests.support import assert_matches_sql, run_job_sql, get_intermediate_inputs


@pytest.fixture(scope="module")
def comparisons(request, spark, odd_dir):
    """Run all selected comparisons concurrently, since a job on tiny tables leaves most cores idle."""

    def compare_with_sql(job: str) -> None:
        with scoped_intermediates() as scope:
            result_df = all_jobs()[job](spark, odd_dir)
            assert_matches_sql(result_df, job, odd_dir)
            assert scope.paths() == get_intermediate_inputs(result_df)

    job_names = [
        item.callspec.params["job"]
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {job: pool.submit(compare_with_sql, job) for job in job_names}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", list_sql_jobs())
def test_job_matches_sql(comparisons, job):
    comparisons[job].result()


def test_generic_dedup_by_id_on_unified_rows_matches_sql(spark, odd_dir):
    valid_df = golden.build_unified(Exports(spark, odd_dir).staged()).filter(
        golden.is_usable()
    )
    columns, _ = run_job_sql("dedup_by_id", odd_dir)
    assert_matches_sql(
        dedup_by_id(valid_df, ["row_no", "benefit_row_no"]).select(columns),
        "dedup_by_id",
        odd_dir,
    )


def test_pay_history_matches_sql_when_long_histories_are_split(spark, odd_dir):
    periods_df = pay.build_pay_periods(
        Exports(spark, odd_dir).dated_pay(), long_history=3
    )
    columns, _ = run_job_sql("pay_history_periods", odd_dir)
    assert_matches_sql(periods_df.select(columns), "pay_history_periods", odd_dir)


def test_employee_history_matches_sql_when_long_histories_are_split(spark, odd_dir):
    exports = Exports(spark, odd_dir)
    history_df = changes.build_history(
        exports.roster(GT_HRIS), exports.changes(), long_history=2
    )
    assert_matches_sql(history_df, "employee_history", odd_dir)
