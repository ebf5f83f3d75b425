"""Clean each aligned source independently. All cleaning is row-level, so it also works on streaming DataFrames."""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, lit

from staffweave.functions.codes import standard_employment_type
from staffweave.functions.dates import is_implausible, parse_timestamp
from staffweave.functions.ids import company_of_source, id_key, namespaced_id
from staffweave.functions.money import to_annual_usd, parse_amount, parse_number
from staffweave.functions.names import standard_name
from staffweave.model import (
    COLUMN_TYPES,
    DATE_COLUMNS,
    NUMBER_COLUMNS,
    PARENT,
    SINGLE_SOURCE,
)
from staffweave.operators.pick import first_per_key
from staffweave.operators.taxonomy import Taxonomy
from staffweave.rules import DEFAULT_RULES, Rules
from staffweave.sources.deliveries import MISSING_EMPLOYEE_ID


class IdBuckets(NamedTuple):
    """One row per id from each source, bucketed by `_id` so that the three tables join without a shuffle."""

    records: DataFrame
    pay: DataFrame
    enrollments: DataFrame


@dataclass(frozen=True)
class StagedSources:
    """The cleaned sources: the personnel records of both companies, payroll and benefits.

    `buckets` holds each source's per-id table, if these were persisted for reuse across outputs.
    """

    employees: DataFrame
    payroll: DataFrame
    benefits: DataFrame
    buckets: IdBuckets | None = None

    def first_pay(self) -> DataFrame:
        return self.buckets.pay if self.buckets else first_pay_rows(self.payroll)

    def first_enrollments(self) -> DataFrame:
        return (
            self.buckets.enrollments
            if self.buckets
            else first_enrollment_rows(self.benefits)
        )


def first_pay_rows(payroll: DataFrame) -> DataFrame:
    """Return the first cleaned payroll row per id, with its `id_key` as `_id`. No other row is used downstream."""
    return first_per_key(payroll.withColumn("_id", id_key()), "_id", ["row_no"])


def first_enrollment_rows(benefits: DataFrame) -> DataFrame:
    """Return the first enrollment per `_id`, with counts of its rows (`_enrollments`) and non-null plans (`_plans`)."""
    keyed = benefits.withColumn("_id", id_key()).drop(
        "employee_id", "source_system", "source_systems"
    )
    return first_per_key(
        keyed, "_id", ["row_no"], _enrollments=count("*"), _plans=count("plan_type")
    )


def cast_columns(aligned: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Cast the date and numeric columns to their target types. Unparseable strings become null."""

    def cast_column(name: str, dtype: str) -> Column:
        if dtype != "string":
            return col(name).cast(COLUMN_TYPES[name])
        if name in DATE_COLUMNS:
            return parse_timestamp(name, rules.further_date_formats)
        return parse_amount(name) if name == "base_salary" else parse_number(name)

    cols_to_cast = DATE_COLUMNS + NUMBER_COLUMNS
    return aligned.withColumns(
        {
            name: cast_column(name, dtype)
            for name, dtype in aligned.dtypes
            if name in cols_to_cast
        }
    )


def with_namespaced_ids(personnel: DataFrame) -> DataFrame:
    company = company_of_source()
    return personnel.withColumns(
        {name: namespaced_id(name, company) for name in ("employee_id", "manager_id")}
    )


def with_standard_names(personnel: DataFrame) -> DataFrame:
    return personnel.withColumns(
        {name: standard_name(name) for name in ("first_name", "last_name")}
    )


def with_annual_salary(pay: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add `salary_usd_annual` to typed payroll rows, keeping the original amount and codes for audits."""
    return pay.withColumn("salary_usd_annual", to_annual_usd(rules.rates_to_usd))


def clean_personnel(
    aligned: DataFrame, taxonomy: Taxonomy, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Standardize ids, departments, employment types, hire dates and names, and tag the origin. No row is dropped."""
    standardized = cast_columns(
        with_namespaced_ids(taxonomy.standardize(aligned)), rules
    )
    tagged = standardized.withColumns(
        {
            "employment_type": standard_employment_type("employment_type"),
            "company_origin": company_of_source(),
            "source_systems": col("source_system"),
            "dedup_method": lit(SINGLE_SOURCE),
            "implausible_hire_date": is_implausible("hire_date", rules.as_of),
        }
    )
    return with_standard_names(tagged)


def clean_payroll(aligned: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Cast payroll columns and namespace all ids under the parent company. See `payroll_dead_letters` for null ids."""
    return _clean_supplemental_source(aligned.filter("employee_id IS NOT NULL"), rules)


def payroll_dead_letters(aligned: DataFrame) -> DataFrame:
    """Return the payroll rows without an id, in the schema of `Deliveries.dead_letters`."""
    return aligned.filter("employee_id IS NULL").selectExpr(
        "CAST(NULL AS BIGINT) AS file_id",
        "row_no AS record_no",
        "source_system",
        "CAST(NULL AS STRING) AS file_path",
        f"'{MISSING_EMPLOYEE_ID}' AS dead_letter_reason",
        "to_json(struct(*)) AS detail",
    )


def clean_benefits(aligned: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Cast the enrollment columns. Benefits cover only the parent company, and rows without an id are kept."""
    return _clean_supplemental_source(aligned, rules)


def _clean_supplemental_source(aligned: DataFrame, rules: Rules) -> DataFrame:
    identity_cols = {
        "employee_id": namespaced_id("employee_id", PARENT),
        "source_systems": col("source_system"),
    }
    return cast_columns(aligned, rules).withColumns(identity_cols)
