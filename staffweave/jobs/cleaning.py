"""Jobs that apply cleaning rules to the sources, individually or together, and audit the results."""

from pyspark.sql import DataFrame, SparkSession

from staffweave.functions.codes import standard_employment_type
from staffweave.functions.money import to_annual_usd, parse_amount
from staffweave.functions.text import squeezed
from staffweave.jobs.exports import Exports, resolve_output_folder
from staffweave.model import (
    AC_HRIS,
    BENEFITS,
    GT_HRIS,
    PAYROLL,
    PERSONNEL_COLUMNS,
    TAG_COLUMNS,
)
from staffweave.plans import audits, staging
from staffweave.plans.integration import stage_personnel
from staffweave.session import run_concurrently
from staffweave.sinks.review import DEAD_LETTERS

_RECORD_KEY = ("source_system", "row_no")


def align_employee_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union both companies' personnel records in the standard schema, leaving values unchanged."""
    return Exports(spark, data_dir).personnel().select(*_RECORD_KEY, *PERSONNEL_COLUMNS)


def namespace_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert employee and manager staff numbers to namespaced ids that cannot collide across companies."""
    personnel = staging.with_namespaced_ids(Exports(spark, data_dir).personnel())
    return personnel.select(*_RECORD_KEY, "employee_id", "manager_id")


def standardize_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize and recase first and last names."""
    return staging.with_standard_names(Exports(spark, data_dir).personnel()).select(
        *_RECORD_KEY, "first_name", "last_name"
    )


def map_departments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's `cleaned` department value and the standard name it maps to."""
    exports = Exports(spark, data_dir)
    mapped = exports.taxonomy.standardize(
        exports.personnel().withColumn("cleaned", squeezed("department"))
    )
    return mapped.select(*_RECORD_KEY, "cleaned", "department")


def standardize_employment_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each record's employment type to Full-Time, Part-Time or Contractor."""
    employment_type = standard_employment_type("employment_type").alias(
        "employment_type"
    )
    return Exports(spark, data_dir).personnel().select(*_RECORD_KEY, employment_type)


def parse_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the dates in all four sources as UTC timestamps and flag implausible values."""
    exports = Exports(spark, data_dir)
    return audits.parse_source_dates(exports.all_aligned(), exports.rules)


def annual_salary_usd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each payroll row's raw salary, parsed amount and annual USD equivalent."""
    exports = Exports(spark, data_dir)
    raw_salaries = exports.aligned(PAYROLL).select(
        "row_no", "base_salary", "currency", "pay_frequency"
    )
    parsed_salaries = raw_salaries.withColumn("amount", parse_amount("base_salary"))
    return parsed_salaries.withColumn(
        "salary_usd_annual", to_annual_usd(exports.rules.rates_to_usd, "amount")
    )


def stage_employees(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Clean the personnel records and write one Parquet table per company."""
    exports = Exports(spark, data_dir)
    aligned = {source: exports.aligned(source) for source in (GT_HRIS, AC_HRIS)}
    staged = stage_personnel(
        aligned,
        exports.taxonomy,
        resolve_output_folder(spark, out_dir, "stage-employees"),
        exports.rules,
    )
    return staged.select(*_RECORD_KEY, *PERSONNEL_COLUMNS, *TAG_COLUMNS)


def stage_payroll(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Clean the payroll and write it as Parquet, routing rows without an id to the dead-letter output."""
    exports = Exports(spark, data_dir)
    aligned = exports.aligned(PAYROLL)
    folder = resolve_output_folder(spark, out_dir, "stage-payroll")
    staged, _ = run_concurrently(
        spark,
        lambda: folder.write_table(
            PAYROLL, staging.clean_payroll(aligned, exports.rules)
        ),
        lambda: folder.write_csv(DEAD_LETTERS, staging.payroll_dead_letters(aligned)),
    )
    return staged


def stage_benefits(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Clean the benefits enrollments and write them as Parquet."""
    return resolve_output_folder(spark, out_dir, "stage-benefits").write_table(
        BENEFITS, Exports(spark, data_dir).benefits()
    )


def unmapped_values_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List unmapped department and employment type values so that they can be added to the mappings."""
    exports = Exports(spark, data_dir)
    return audits.find_unmapped_values(exports.personnel(), exports.taxonomy)


def suggest_department_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a department for each unmapped value so that its records can be recovered by extending the taxonomy."""
    exports = Exports(spark, data_dir)
    return audits.suggest_aliases(exports.personnel(), exports.taxonomy)


def conversion_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing, unparseable and implausible dates and salaries per source."""
    exports = Exports(spark, data_dir)
    return audits.audit_conversions(exports.all_aligned(), exports.rules)
