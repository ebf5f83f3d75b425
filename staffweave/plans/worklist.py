"""A single worklist of findings for HR to review, maintained across runs.

A finding is keyed by its type and the employee ids involved. Row numbers, values and scores are excluded from the key
because they change between exports while the underlying issue stays the same.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from staffweave.operators.rows import union_all
from staffweave.operators.skew import salted_lookup
from staffweave.plans.quality import golden_checks
from staffweave.plans.rejects import ghost_report, count_rejects
from staffweave.plans.staging import StagedSources
from staffweave.rules import DEFAULT_RULES, Rules
from staffweave.sinks.versioned import VersionedTable
from staffweave.storage import materialize, scoped_intermediates

FINDING_KEY = ("finding", "employee_id", "other_id")


def build_run_findings(
    staged: StagedSources,
    golden: DataFrame,
    pairs: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Union a run's rejects, ghost employees, review `pairs` and failed checks as `FINDING_KEY` plus a `rows` count."""
    return union_all(
        [
            pairs.selectExpr("'probable_match'", "record_1_id", "record_2_id", "1L"),
            count_rejects(staged, rules).selectExpr(
                "flag_reason", "employee_id", "NULL", "row_count"
            ),
            ghost_report(staged, rules).selectExpr(
                "'ghost'", "payroll_employee_id", "NULL", "1L"
            ),
            golden_checks(golden, rules)
            .violations("employee_id")
            .selectExpr("check", "employee_id", "NULL", "1L"),
        ]
    ).toDF(*FINDING_KEY, "rows")


class Worklist(VersionedTable):
    """All findings reported by any run, with their row counts in the previous and latest runs.

    `status` is `closed` if the latest run does not report the finding, `new` if the previous run did not, else `open`.
    `in_golden` distinguishes a resolved finding from one whose employee is no longer in the golden table.
    """

    @scoped_intermediates()
    def update(self, findings: DataFrame, golden: DataFrame) -> None:
        """Atomically update the worklist from the next run's `build_run_findings` output and golden table."""
        counts = findings.selectExpr(
            *FINDING_KEY, "0L AS rows_before", "rows AS rows_after"
        )
        if not self.is_empty():
            counts = counts.union(
                self.read().selectExpr(*FINDING_KEY, "rows_after", "0L")
            )
        merged = counts.groupBy(*FINDING_KEY).agg(
            *(F.sum(name).alias(name) for name in ("rows_before", "rows_after"))
        )
        golden_ids = golden.selectExpr("employee_id", "true AS in_golden")
        status = (
            when(col("rows_after") == 0, "closed")
            .when(col("rows_before") == 0, "new")
            .otherwise("open")
        )
        updated = salted_lookup(
            materialize(merged).withColumn("status", status), golden_ids, "employee_id"
        )
        self.publish(updated.fillna(False, ["in_golden"]))
