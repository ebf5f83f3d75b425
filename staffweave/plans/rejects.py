"""Rows rejected by the integration, each with a `flag_reason`, and payroll rows with no usable personnel record."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    expr,
    lit,
    min_by,
    struct,
    when,
)

from staffweave.functions.ids import id_key
from staffweave.functions.names import display_name
from staffweave.functions.text import email_key
from staffweave.operators.dedup import find_duplicates
from staffweave.operators.skew import hot_keys
from staffweave.plans.golden import (
    JoinFn,
    first_usable_records,
    count_records_by_id,
    is_usable,
    lookup_by_id,
    record_order,
    build_unified,
)
from staffweave.plans.staging import StagedSources, with_annual_salary
from staffweave.rules import DEFAULT_RULES, Rules
from staffweave.storage import materialize

# Values of flag_reason and ghost_flag_reason.
MISSING_ID = "Missing employee_id"
MISSING_DEPARTMENT = "Missing department"
MISSING_COUNTRY = "Missing country"
DUPLICATE_ID = "Duplicate employee_id"
DUPLICATE_EMAIL = "Duplicate email"
GHOST_PAYROLL = "Payroll record with no matching HRIS employee"


def missing_field_reason(
    department: str = MISSING_DEPARTMENT, country: str = MISSING_COUNTRY
) -> Column:
    """Return the reason a record is unusable, or null if it is usable. A missing department takes precedence."""
    return when(col("department").isNull(), department).when(
        col("country").isNull(), country
    )


def find_incomplete_rows(employees: DataFrame) -> DataFrame:
    """Return the rows that are missing a department or country."""
    return employees.filter(~is_usable()).withColumn(
        "flag_reason", missing_field_reason()
    )


def find_duplicate_id_rows(
    staged: StagedSources, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return all usable `build_unified` rows with a duplicate id, including the surviving row."""
    return build_unified(
        staged,
        rules,
        lambda records, attach: _find_flagged_records(
            staged, records.filter(is_usable()), attach
        ),
    )


def find_duplicate_email_rows(survivors: DataFrame) -> DataFrame:
    """Return all `select_id_survivors` rows with a duplicate email, including the row that is kept."""
    duplicates = find_duplicates(survivors.filter("email IS NOT NULL"), email_key())
    return duplicates.withColumn("flag_reason", lit(DUPLICATE_EMAIL))


def build_rejected_rows(
    staged: StagedSources, survivors: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return one row per `build_unified` row and flag reason.

    `survivors` holds the rows from `select_id_survivors`, or only their `address_sharers`.
    """
    return build_unified(
        staged, rules, partial(_find_flagged_records, staged)
    ).unionByName(find_duplicate_email_rows(survivors))


def count_rejects(staged: StagedSources, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Compute the `row_count` of `build_rejected_rows` by `flag_reason` and `employee_id` without building the rows."""
    keyed = staged.employees.withColumn("_id", id_key())
    attach = partial(lookup_by_id, staged, hot=hot_keys(keyed, "_id"))
    flagged = _find_flagged_records(staged, keyed, attach, "_enrollments").groupBy(
        "flag_reason", "employee_id"
    )
    emails = materialize(
        first_usable_records(staged.employees, rules).select("employee_id", "email")
    )
    return flagged.agg(expr("sum(greatest(_enrollments, 1)) AS row_count")).union(
        find_duplicate_email_rows(emails).selectExpr("flag_reason", "employee_id", "1L")
    )


def ghost_report(staged: StagedSources, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Report payroll ids with no usable personnel record, taking the name from a rejected record if one exists."""
    return _find_ghost_payroll(staged, display_name(), rules).select(
        col("employee_id").alias("payroll_employee_id"),
        coalesce("_about", lit("")).alias("name"),
        "salary_usd_annual",
        lit(GHOST_PAYROLL).alias("ghost_flag_reason"),
    )


def compute_ghost_costs(
    staged: StagedSources, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Aggregate ghost employee counts and annual pay by cause: no personnel record, or one rejected as incomplete."""
    ghosts = _find_ghost_payroll(
        staged, missing_field_reason("missing_department", "missing_country"), rules
    )
    return ghosts.groupBy(coalesce("_about", lit("no_record")).alias("cause")).agg(
        count("*").alias("ghosts"),
        count("salary_usd_annual").alias("with_salary"),
        F.sum("salary_usd_annual").alias("salary_usd_total"),
        F.max("salary_usd_annual").alias("salary_usd_max"),
    )


def _find_flagged_records(
    staged: StagedSources, records: DataFrame, attach: JoinFn, *counts: str
) -> DataFrame:
    """Return the personnel records that are incomplete, or whose id has multiple usable records or enrollments.

    Records with a duplicate id also get the `count_records_by_id` columns named in `counts`.
    """
    duplicate_ids = count_records_by_id(staged).filter(
        "greatest(_usable, _enrollments) > 1"
    )
    reason = missing_field_reason().when(col("_repeated"), DUPLICATE_ID)
    joined = attach(
        records, duplicate_ids.selectExpr("_id", "true AS _repeated", *counts)
    )
    return (
        joined.withColumn("flag_reason", reason)
        .filter("flag_reason IS NOT NULL")
        .drop("_repeated")
    )


def _find_ghost_payroll(
    staged: StagedSources, detail: Column, rules: Rules
) -> DataFrame:
    """Return the first payroll row of each id with no usable personnel record.

    `_about` holds `detail` evaluated on the id's first personnel record, if any.
    """
    # A ghost employee has only unusable records, so values from usable records need not be shuffled.
    first_detail = min_by(
        when(~is_usable(), detail), struct(*record_order(rules))
    ).alias("_about")
    records = (
        staged.buckets.records
        if staged.buckets
        else staged.employees.withColumn("_id", id_key())
    )
    id_summary = records.groupBy("_id").agg(
        bool_or(is_usable()).alias("_usable"), first_detail
    )
    return with_annual_salary(
        staged.first_pay()
        .join(id_summary, "_id", "left")
        .filter("_usable IS NOT TRUE"),
        rules,
    )
