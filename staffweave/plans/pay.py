"""Effective-dated pay history for cost planning and the payroll migration.

The golden table takes each id's first payroll row and attributes all pay to the parent company. The functions here
select rows by effective date instead, and attribute each row to the paying company.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    lead,
    least,
    lit,
    sequence,
    struct,
    when,
)

from staffweave.functions.dates import (
    DAYS_PER_YEAR,
    MIN_PLAUSIBLE_DATE,
    day_number,
    elapsed_days,
    moment,
    month_number,
)
from staffweave.functions.ids import namespaced_id
from staffweave.functions.text import null_to_unknown
from staffweave.model import ACQUIRED, PARENT, PAY_FIELDS
from staffweave.operators.pick import first_per_key, last_per_key
from staffweave.operators.rows import drop_null_rows
from staffweave.operators.sequences import (
    LONG_SEQUENCE_ROWS,
    WindowMeasure,
    with_window_measures,
    lead_value,
    max_before,
    lag_value,
    slice_skewed_keys,
)
from staffweave.operators.skew import lookup, salted_lookup
from staffweave.plans.staging import with_annual_salary, cast_columns
from staffweave.rules import DEFAULT_RULES, Rules
from staffweave.storage import materialize, releases_intermediates


def cast_payroll(aligned_payroll: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Cast the payroll columns and namespace each id by the paying company. No rows are dropped."""
    payer = when(col("source") == ACQUIRED, ACQUIRED).otherwise(PARENT)
    pay = cast_columns(aligned_payroll, rules).withColumn(
        "employee_id", namespaced_id("employee_id", payer)
    )
    return pay.select("employee_id", "row_no", *PAY_FIELDS)


def dated_pay(aligned_payroll: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return the `cast_payroll` rows that have both an id and an effective date."""
    return drop_null_rows(
        cast_payroll(aligned_payroll, rules), "employee_id", "effective_date"
    )


def get_current_pay(pay: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return each employee's latest `dated_pay` row as of `rules.as_of`, breaking ties by highest `row_no`."""
    effective_pay = pay.filter(col("effective_date") <= moment(rules.as_of))
    return with_annual_salary(
        last_per_key(effective_pay, "employee_id", ["effective_date", "row_no"]), rules
    )


def build_pay_periods(
    pay: DataFrame, rules: Rules = DEFAULT_RULES, long_history: int = LONG_SEQUENCE_ROWS
) -> DataFrame:
    """Convert `dated_pay` rows to contiguous, non-overlapping periods, each with the previous and next salary."""
    # Detect skew after deduplication: a shared account only has a long history if it has many distinct timestamps.
    starts = materialize(_deduplicate_period_starts(pay, rules))
    return with_window_measures(
        starts,
        "employee_id",
        "valid_from",
        slice_skewed_keys(
            starts, "employee_id", day_number("valid_from"), long_history
        ),
        valid_to=lead_value("valid_from"),
        previous_salary_usd=lag_value("salary_usd_annual"),
        next_salary_usd=lead_value("salary_usd_annual"),
    )


@releases_intermediates
def back_pay(
    paid: DataFrame,
    restated: DataFrame,
    rules: Rules = DEFAULT_RULES,
    long_history: int = LONG_SEQUENCE_ROWS,
) -> DataFrame:
    """Return the periods before `rules.as_of` in which an account's `restated` salary differs from its `paid` salary.

    Both inputs come from `dated_pay`. An account's salary is 0 before its first period. Instead of a range join,
    the period starts of both histories are merged into one timeline and each salary is forward-filled.
    """
    restated = materialize(restated)
    affected_pay = salted_lookup(
        paid, restated.select("employee_id").distinct(), "employee_id", "left_semi"
    )
    sides = ("old", "new")
    start = "struct(valid_from, salary_usd_annual AS salary)"
    starts = _deduplicate_period_starts(affected_pay, rules).selectExpr(
        "employee_id", "valid_from", f"{start} AS old", "NULL AS new"
    )
    starts = starts.union(
        _deduplicate_period_starts(restated, rules).selectExpr(
            "employee_id", "valid_from", "NULL", start
        )
    )
    grouped_starts = starts.filter(col("valid_from") < moment(rules.as_of)).groupBy(
        "employee_id", "valid_from"
    )

    def apply_window(df: DataFrame, **measures: WindowMeasure) -> DataFrame:
        df = materialize(df)
        slices = slice_skewed_keys(
            df, "employee_id", day_number("valid_from"), long_history
        )
        return with_window_measures(df, "employee_id", "valid_from", slices, **measures)

    def get_salary(latest_start: Column) -> Column:
        return when(latest_start.isNull(), 0.0).otherwise(latest_start["salary"])

    latest_starts = {f"{side}_before": max_before(side) for side in sides}
    timeline = apply_window(
        grouped_starts.agg(*(F.max(side).alias(side) for side in sides)),
        **latest_starts,
    )
    before = [
        get_salary(col(f"{side}_before")).alias(f"{side}_salary_usd") for side in sides
    ]
    after = [
        get_salary(coalesce(side, f"{side}_before")).alias(f"{side}_salary_usd")
        for side in sides
    ]
    changes = timeline.filter(~struct(*before).eqNullSafe(struct(*after))).select(
        "employee_id", "valid_from", *after
    )
    periods = apply_window(changes, next_turn=lead_value("valid_from")).filter(
        "NOT old_salary_usd <=> new_salary_usd"
    )
    valid_to = coalesce("next_turn", moment(rules.as_of))
    adjustment = (
        expr("new_salary_usd - old_salary_usd")
        * elapsed_days(valid_to, "valid_from")
        / DAYS_PER_YEAR
    )
    amounts = "old_salary_usd", "new_salary_usd", adjustment.alias("adjustment_usd")
    return periods.select(
        "employee_id", "valid_from", valid_to.alias("valid_to"), *amounts
    )


def build_cost_plan(roster: DataFrame, current_pay: DataFrame) -> DataFrame:
    """Aggregate headcount, annual salary and target bonus by company, department and role from `get_current_pay`."""
    by_role = roster.join(current_pay.drop("row_no"), "employee_id", "left").groupBy(
        "company_origin",
        null_to_unknown("department").alias("department"),
        null_to_unknown("role").alias("role"),
    )
    return by_role.agg(
        count("*").alias("headcount"),
        count("salary_usd_annual").alias("paid_headcount"),
        expr("coalesce(sum(salary_usd_annual), 0) AS salary_usd_total"),
        expr(
            "coalesce(sum(salary_usd_annual * bonus_target_pct / 100), 0) AS bonus_usd_total"
        ),
    )


def compute_monthly_costs(
    employment_periods: DataFrame, pay_periods: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute month-start headcount and annual salary by company and department, from 1970 to `rules.as_of`.

    Employment periods and `build_pay_periods` rows become month ranges. An employee has at most one of each per month.
    Identical ranges are aggregated before the explode, so the number of rows per month does not grow with headcount.
    """
    group_cols = ["company_origin", "department"]
    employed = _with_month_range(employment_periods, rules).withColumn(
        "department", null_to_unknown("department")
    )
    paid = _with_month_range(
        pay_periods.filter("salary_usd_annual IS NOT NULL"), rules
    ).selectExpr(
        "employee_id", "start AS paid_from", "end AS paid_until", "salary_usd_annual"
    )
    overlaps = employed.join(paid, "employee_id").selectExpr(
        *group_cols,
        "greatest(start, paid_from)",
        "least(end, paid_until)",
        "0L",
        "1L",
        "salary_usd_annual",
    )
    measures = ("headcount", "paid_headcount", "salary_usd_total")
    ranges = (
        employed.selectExpr(*group_cols, "start", "end", "1L", "0L", "0D")
        .union(overlaps)
        .toDF(*group_cols, "start", "end", *measures)
    )
    totals = [F.sum(name).alias(name) for name in measures]

    window = Window.partitionBy(*group_cols, "end").orderBy("start")
    until = coalesce(lead("start").over(window), "end")
    range_totals = (
        ranges.filter("start < end").groupBy(*group_cols, "end", "start").agg(*totals)
    )
    running_totals = range_totals.withColumns(
        {"until": until, **{name: F.sum(name).over(window) for name in measures}}
    )
    months = running_totals.withColumn(
        "number", explode(sequence("start", col("until") - 1))
    )
    month = add_months(lit(MIN_PLAUSIBLE_DATE.date()), col("number"))
    return months.groupBy(month.alias("month"), *group_cols).agg(*totals)


def find_outdated_pay(
    golden: DataFrame,
    payroll: DataFrame,
    current_pay: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Find golden employees whose salary, taken from their first cleaned `payroll` row, differs from `get_current_pay`.

    `cause` is the first that applies: there is no payroll row (`not_attached`), the `other_company` pays it, there
    is no current pay (`not_in_force`), either row is `unconvertible`, or the first row is `superseded`.
    """
    golden_salaries = with_annual_salary(
        first_per_key(payroll, "employee_id", ["row_no"]), rules
    ).selectExpr(
        "employee_id",
        "row_no AS golden_row_no",
        "source",
        "salary_usd_annual AS golden_salary_usd",
    )
    current_salaries = current_pay.selectExpr(
        "employee_id",
        "row_no AS current_row_no",
        "salary_usd_annual AS current_salary_usd",
    )
    employees = golden.select("employee_id", "company_origin")
    joined = lookup(employees, golden_salaries, "employee_id").join(
        current_salaries, "employee_id", "left"
    )
    cause = (
        when(col("golden_row_no").isNull(), "not_attached")
        .when(col("source") == ACQUIRED, "other_company")
        .when(col("current_row_no").isNull(), "not_in_force")
        .when(
            expr("golden_salary_usd IS NULL OR current_salary_usd IS NULL"),
            "unconvertible",
        )
        .otherwise("superseded")
    )
    comparison_cols = (
        "golden_salary_usd",
        "current_salary_usd",
        "golden_row_no",
        "current_row_no",
    )
    mismatches = joined.filter("NOT golden_salary_usd <=> current_salary_usd")
    return mismatches.select(*employees.columns, *comparison_cols, cause.alias("cause"))


def check_migration_status(
    roster: DataFrame, current_pay: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the payroll migration status (`ready` or a blocker) of each id in the roster or in `get_current_pay`."""
    employees = roster.selectExpr(
        "employee_id", "name", "department", "country", "true AS on_roster"
    )
    pay = current_pay.selectExpr(
        "employee_id", "row_no AS payroll_row_no", "salary_usd_annual"
    )
    salary = col("salary_usd_annual")
    status = (
        when(col("on_roster").isNull(), "no_employee")
        .when(col("payroll_row_no").isNull(), "no_pay")
        .when(salary.isNull(), "unconvertible")
        .when(~salary.between(rules.salary_min, rules.salary_max), "out_of_band")
        .otherwise("ready")
    )
    return employees.join(pay, "employee_id", "full").select(
        "employee_id",
        status.alias("status"),
        "name",
        "department",
        "country",
        "payroll_row_no",
        salary,
    )


def _with_month_range(periods: DataFrame, rules: Rules) -> DataFrame:
    """Add the half-open range [`start`, `end`) of months that begin within each period, as offsets from 1970."""
    first_month = month_number(moment(MIN_PLAUSIBLE_DATE))

    def ceil_to_month(col_name: str) -> Column:
        return (
            month_number(col(col_name) - expr("INTERVAL 1 MICROSECOND"))
            + 1
            - first_month
        )

    start = greatest(ceil_to_month("valid_from"), lit(0))
    end = least(
        ceil_to_month("valid_to"), month_number(moment(rules.as_of)) + 1 - first_month
    )
    return periods.withColumns({"start": start, "end": end}).filter("start < end")


def _deduplicate_period_starts(pay: DataFrame, rules: Rules) -> DataFrame:
    """Deduplicate `dated_pay` rows by id and effective date, keeping the highest `row_no`."""
    changes = with_annual_salary(
        last_per_key(pay, ["employee_id", "effective_date"], ["row_no"]), rules
    )
    return changes.selectExpr(
        "employee_id", "effective_date AS valid_from", "row_no", "salary_usd_annual"
    )
