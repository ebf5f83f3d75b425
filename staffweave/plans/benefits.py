"""Validate and aggregate benefits enrollments using the personnel records."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, when

from staffweave.functions.text import null_to_unknown
from staffweave.operators.pick import last_per_key
from staffweave.operators.rows import drop_null_rows
from staffweave.operators.skew import lookup, salted_lookup


def check_eligibility(benefits_df: DataFrame, roster_df: DataFrame) -> DataFrame:
    """Add a `finding` to each cleaned enrollment, stating whether it matches an employee hired by the enrollment date."""
    employees_df = roster_df.selectExpr(
        "employee_id", "hire_date", "employment_type", "true AS on_roster"
    )
    enrollment_date = col("enrollment_date").cast("date")
    hire_date = col("hire_date").cast("date")
    finding = (
        when(col("employee_id").isNull(), "no_id")
        .when(col("on_roster").isNull(), "no_employee")
        .when(enrollment_date < hire_date, "before_hire")
        .when(enrollment_date >= hire_date, "eligible")
        .otherwise("undated")
    )
    enrollments_df = benefits_df.select(
        "row_no", "employee_id", "plan_type", "enrollment_date"
    )
    return (
        salted_lookup(enrollments_df, employees_df, "employee_id")
        .withColumn("finding", finding)
        .drop("on_roster")
    )


def compute_premium_totals(benefits_df: DataFrame, roster_df: DataFrame) -> DataFrame:
    """Total members and monthly premiums by department and plan, using each employee's latest enrollment per plan."""
    key_cols = ["employee_id", "plan_type"]
    latest_df = last_per_key(
        drop_null_rows(benefits_df, *key_cols), key_cols, ["enrollment_date", "row_no"]
    )
    enriched_df = lookup(
        latest_df, roster_df.select("employee_id", "department"), "employee_id"
    )
    return enriched_df.groupBy(
        null_to_unknown("department").alias("department"), "plan_type"
    ).agg(
        count("*").alias("members"),
        expr("coalesce(sum(premium_employee), 0) AS premium_employee_total"),
        expr("coalesce(sum(premium_employer), 0) AS premium_employer_total"),
    )
