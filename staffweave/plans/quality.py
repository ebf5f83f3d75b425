"""Data quality checks for the golden table and its source feeds."""

import functools

from pyspark.sql import DataFrame

from staffweave.functions.codes import EMPLOYMENT_TYPES
from staffweave.functions.dates import MIN_PLAUSIBLE_DATE
from staffweave.functions.ids import ID_PATTERN
from staffweave.functions.money import PERIODS_PER_YEAR
from staffweave.functions.text import EMAIL_PATTERN
from staffweave.operators.checks import Checks
from staffweave.plans.staging import with_annual_salary
from staffweave.rules import DEFAULT_RULES, Rules

REQUIRED_FIELDS = (
    "employee_id",
    "email",
    "first_name",
    "last_name",
    "department",
    "country",
)
CHECKED_FIELDS = (
    *REQUIRED_FIELDS,
    "employment_type",
    "currency",
    "salary_usd_annual",
    "hire_date",
    "manager_id",
)


def golden_checks(employees: DataFrame, rules: Rules = DEFAULT_RULES) -> Checks:
    """Build the 15 checks that determine whether the golden table can be published."""
    return (
        functools.reduce(Checks.not_null, REQUIRED_FIELDS, Checks(employees))
        .unique("employee_id")
        .unique("email")
        .in_set("employment_type", EMPLOYMENT_TYPES)
        .in_set("currency", rules.rates_to_usd)
        .matches("employee_id", ID_PATTERN)
        .matches("email", EMAIL_PATTERN)
        .in_range("salary_usd_annual", rules.salary_min, rules.salary_max)
        .date_in_range("hire_date", MIN_PLAUSIBLE_DATE, rules.as_of)
        .foreign_key("manager_id", "employee_id")
    )


def personnel_feed_checks(raw: DataFrame, rules: Rules = DEFAULT_RULES) -> Checks:
    """Build the checks that measure how much cleaning a raw personnel export needs."""
    return (
        Checks(raw)
        .not_null("employee_id")
        .not_null("country")
        .unique("employee_id")
        .unique("email")
        .in_set("employment_type", EMPLOYMENT_TYPES)
        .matches("email", EMAIL_PATTERN)
        .date_in_range("hire_date", MIN_PLAUSIBLE_DATE, rules.as_of)
        .foreign_key("manager_id", "employee_id")
    )


def payroll_feed_checks(
    payroll: DataFrame, personnel: DataFrame, rules: Rules = DEFAULT_RULES
) -> Checks:
    """Build the pre-migration checks for cleaned payroll. `personnel` provides the known namespaced ids."""
    return (
        Checks(with_annual_salary(payroll, rules))
        .not_null("employee_id")
        .not_null("base_salary")
        .unique("employee_id")
        .in_set("currency", rules.rates_to_usd)
        .in_set("pay_frequency", PERIODS_PER_YEAR)
        .matches("employee_id", ID_PATTERN)
        .in_range("salary_usd_annual", rules.salary_min, rules.salary_max)
        .date_in_range("effective_date", MIN_PLAUSIBLE_DATE, rules.as_of)
        .foreign_key("employee_id", "employee_id", personnel, label="hris_rows")
    )
