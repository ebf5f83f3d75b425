"""Jobs for cost planning, the payroll migration and benefits."""

from pyspark.sql import DataFrame, SparkSession

from staffweave.jobs.exports import Exports
from staffweave.model import GT_HRIS
from staffweave.plans import benefits, pay
from staffweave.plans.changes import TRACKED_FIELDS, build_department_spells
from staffweave.sources.tables import LATER_EXPORT_PREFIX
from staffweave.storage import materialize


def current_pay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pay record effective on the integration date for each employee of either company."""
    return Exports(spark, data_dir).current_pay()


def pay_history_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a contiguous, effective-dated pay history per employee for the payroll migration."""
    exports = Exports(spark, data_dir)
    return pay.build_pay_periods(exports.dated_pay(), exports.rules).select(
        "employee_id",
        "valid_from",
        "valid_to",
        "row_no",
        "salary_usd_annual",
        "previous_salary_usd",
    )


def back_pay_adjustments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute underpayments and overpayments per period for accounts restated by the later payroll export."""
    first_export = Exports(spark, data_dir)
    later_export = Exports(spark, data_dir, LATER_EXPORT_PREFIX)
    return pay.back_pay(
        first_export.dated_pay(), later_export.dated_pay(), first_export.rules
    )


def day_one_cost_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the plan of employees, roles and annual costs for the first day after the merger."""
    exports = Exports(spark, data_dir)
    return pay.build_cost_plan(exports.roster(), exports.current_pay())


def workforce_cost_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute headcount and annual cost by month, company and department."""
    exports = Exports(spark, data_dir)
    roster = materialize(
        exports.roster().select(
            "employee_id", "company_origin", "hire_date", *TRACKED_FIELDS
        )
    )
    pay_periods = pay.build_pay_periods(exports.dated_pay(), exports.rules)
    return pay.compute_monthly_costs(
        build_department_spells(roster, exports.changes()), pay_periods, exports.rules
    )


def payroll_migration_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile HRIS and payroll records in both directions and report each employee's migration readiness."""
    exports = Exports(spark, data_dir)
    return pay.check_migration_status(
        exports.roster(), exports.current_pay(), exports.rules
    )


def outdated_golden_pay(spark: SparkSession, data_dir: str) -> DataFrame:
    """List employees whose golden salary, taken from their first payroll row, differs from their current pay."""
    exports = Exports(spark, data_dir)
    return pay.find_outdated_pay(
        exports.workforce(), exports.payroll(), exports.current_pay(), exports.rules
    )


def benefits_eligibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each benefits enrollment against the parent company's HRIS records and the hire date."""
    exports = Exports(spark, data_dir)
    return benefits.check_eligibility(exports.benefits(), exports.roster(GT_HRIS))


def benefit_cost_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the current employee and employer premiums per department and plan."""
    exports = Exports(spark, data_dir)
    return benefits.compute_premium_totals(exports.benefits(), exports.roster(GT_HRIS))
