"""Jobs that run data quality checks on the golden table and the source feeds."""

from pyspark.sql import DataFrame, SparkSession

from staffweave.jobs.exports import Exports, run_on_both_exports, resolve_output_folder
from staffweave.model import GT_HRIS
from staffweave.plans import quality
from staffweave.plans.golden import workforce
from staffweave.plans.integration import RunFolders
from staffweave.plans.matching import find_same_month_matches
from staffweave.plans.staging import StagedSources, with_namespaced_ids
from staffweave.plans.worklist import Worklist, build_run_findings
from staffweave.rules import Rules
from staffweave.sinks.quality import write_quality_report
from staffweave.storage import materialize, releases_intermediates, scoped_intermediates


@releases_intermediates
def quality_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the 15 quality checks on the golden employees and write the report as CSV and HTML."""
    exports = Exports(spark, data_dir)
    employees = materialize(exports.paid_workforce().select(*quality.CHECKED_FIELDS))
    report = materialize(quality.golden_checks(employees, exports.rules).report())
    write_quality_report(report, resolve_output_folder(spark, out_dir, "quality"))
    return report


def quality_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the failed checks for each golden employee, so that the records can be corrected."""
    exports = Exports(spark, data_dir)
    employees = materialize(
        exports.paid_workforce().select(*quality.CHECKED_FIELDS, "company_origin")
    )
    return quality.golden_checks(employees, exports.rules).violations(
        "employee_id", "company_origin", "department"
    )


def review_worklist(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Persist the HR worklist from the first export's findings, update it with the later export's and return it."""
    root = resolve_output_folder(spark, out_dir, "worklist")

    def build_findings(
        staged: StagedSources, _folders: RunFolders, rules: Rules
    ) -> tuple[DataFrame, DataFrame]:
        golden = materialize(
            workforce(staged.employees, staged.payroll, rules).select(
                *quality.CHECKED_FIELDS
            )
        )
        return (
            materialize(
                build_run_findings(
                    staged, golden, find_same_month_matches(golden, rules), rules
                )
            ),
            golden,
        )

    worklist = Worklist(root / "worklist")
    with scoped_intermediates():
        for run_result in run_on_both_exports(data_dir, root, build_findings):
            worklist.update(*run_result)
    return worklist.read()


def validate_hris_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the parent company's raw HRIS export before any cleaning."""
    exports = Exports(spark, data_dir)
    return quality.personnel_feed_checks(
        exports.tables["hris_rows"], exports.rules
    ).report()


def validate_payroll_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the cleaned payroll against the allowed codes, the salary band and the HRIS employee IDs."""
    exports = Exports(spark, data_dir)
    hris_records = with_namespaced_ids(exports.aligned(GT_HRIS))
    return quality.payroll_feed_checks(
        exports.payroll(), hris_records, exports.rules
    ).report()
